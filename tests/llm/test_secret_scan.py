"""Secrets: known shapes against plain patterns, unknown ones by held-out strings."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

import numpy as np
from pyspark.sql import functions as F

from ledgerscope.llm import secret_scan

# All credentials here are made up for the test.
ACCESS_KEY = "AKIA" + "QX7Z" * 4
TOKEN = 'api_key = "Zx9_Qw-81Tz"'


def _plain(text: str) -> list[tuple]:
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
    found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_shapes(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    for row in secret_scan.document_secrets(spark, medium_dir).collect():
        found = _plain(texts[row.doc_id])
        joined = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in found)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for _, k, _ in found) for kind in range(3)]
        assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    for text in ("\u00e9 " + TOKEN, "x" + ACCESS_KEY + "y", "AKIAAKIA" + "B" * 11, "password: short, secret=longenough", "\u212aey \u017fecret=abcdefgh"):
        assert secret_scan.known_secrets(text) == _plain(text)


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(3)
    words = ["account", "balance", "invoice", "ledger", "customer", "payment", "number", "report", "monthly", "total"]

    def identifier():
        return "_".join(rng.choices(words, k=4)) + str(rng.randint(1, 99))

    def noise():
        return "".join(rng.choices(string.ascii_letters + string.digits, k=28)) + "7a"

    samples = [(identifier(), False) for _ in range(400)] + [(noise(), True) for _ in range(400)]
    ratio = secret_scan.train_ratio(spark.createDataFrame(samples, "string string, is_random boolean"))
    held_out = [(identifier(), False) for _ in range(200)] + [(noise(), True) for _ in range(200)]
    right = sum(bool(secret_scan.secrets_in(text, ratio, secret_scan.LEAST_RATIO)) == label for text, label in held_out)
    assert right >= 390


def test_redaction_and_odd_rows(spark):
    rows = [(1, f"a {TOKEN} b {ACCESS_KEY}", "x"), (2, None, "y"), (2, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    ratio = secret_scan.train_ratio(secret_scan.labelled_strings(docs))
    cleaned = secret_scan.find_secrets(docs, ratio, redact="[gone]").orderBy("secrets").collect()
    assert [tuple(r) for r in cleaned] == [(1, 'a [gone]" b [gone]', "x"), (2, None, "y"), (2, "", "z")]
    assert [len(r.secrets) for r in secret_scan.find_secrets(docs, ratio).orderBy("doc_id", F.col("text").desc()).collect()] == [2, 0, 0]
    assert secret_scan.find_secrets(docs.limit(0), secret_scan.ratio_from(docs.limit(0))).count() == 0


def test_long_lists_of_digests():
    """Each digest is a known secret, and every other line also has an unknown one."""
    ratio = np.full(secret_scan.STATES**2, 1.0)
    digests = [hashlib.md5(str(i).encode()).hexdigest() for i in range(60_000)]
    mixed = str.maketrans("0123456789abcdef", "Gh1Jk2Lm3Np4Qr5S")
    text = "\n".join(x if i % 2 else f"{x} {x.translate(mixed)}" for i, x in enumerate(digests))
    start = time.process_time()
    found = secret_scan.secrets_in(text, ratio, 0.2)
    assert time.process_time() - start < 20
    assert [text[a:b] for a, _, b in found] == text.split() and {k for _, k, _ in found} == {2, 3}
