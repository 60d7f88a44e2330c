"""Secrets in texts: known shapes by pattern, unknown ones by character Markov models.

Two models give the likelihood of a string's character pairs, one learnt from
random strings and one from ordinary identifiers.  A string whose
log-likelihood ratio favours randomness is reported too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.rows import by_size
from ledgerscope.session import ship_package

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WORD = re.compile(r"[A-Za-z0-9_-]{6,}")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-."
CODES = np.full(256, len(ALPHABET), np.int64)
CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))
STATES = len(ALPHABET) + 1

# Mean log-likelihood ratio per character pair from which a string counts as random.
LEAST_RATIO = 0.2

SPANS = "array<struct<kind:string,start:int,stop:int>>"


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, stop) of secrets with a known shape, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _pairs(text: str) -> np.ndarray:
    codes = CODES[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]
    return codes[:-1] * STATES + codes[1:]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``string`` and ``is_random``: the values of known secrets, and the ordinary words around them."""
    ship_package(docs.sparkSession)

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                at = 0
                for start, kind, stop in known_secrets(text or ""):
                    rows += [(x, False) for x in WORD.findall(text, at, max(at, start))]
                    value = ASSIGN.match(text, start)[2] if kind == 0 else text[start:stop]
                    rows.append((value, True))
                    at = max(at, stop)
                rows += [(x, False) for x in WORD.findall(text or "", at)]
            strings, labels = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(labels, pa.bool_())], ["string", "is_random"])

    return docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(label, "string string, is_random boolean")


def train_ratio(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of every character pair, random over ordinary.

    ``samples`` has ``string`` and ``is_random``.  Pair counts are summed in
    Spark; only the two tables of at most 69 by 69 pairs reach the driver.
    Without samples of a kind, its pairs are equally likely.
    """
    ship_package(samples.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for kind in (False, True):
                chosen = batch.filter(pa.compute.equal(batch["is_random"], kind))["string"]
                joined = "\n".join(x for x in chosen.to_pylist() if x)
                totals[int(kind)] += np.bincount(_pairs(joined), minlength=STATES * STATES)
        kind, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(pair), pa.array(totals[kind, pair])], ["kind", "pair", "n"])

    rows = samples.mapInArrow(count, "kind long, pair long, n long").groupBy("kind", "pair").agg(F.sum("n").alias("n")).collect()
    counts = np.full((2, STATES, STATES), 0.5)
    for row in rows:
        counts[row.kind, row.pair // STATES, row.pair % STATES] += row.n
    logs = np.log(counts[:, :-1, :-1] / counts[:, :-1, :-1].sum(2, keepdims=True))
    ratio = np.zeros((STATES, STATES))
    ratio[:-1, :-1] = logs[1] - logs[0]
    return ratio.ravel()


def secrets_in(text: str, ratio: np.ndarray, least: float) -> list[tuple[int, int, int]]:
    """Known secrets, and other strings of letters and digits that look random."""
    found = known_secrets(text)
    number, place, reach = len(found), 0, 0
    for match in CANDIDATE.finditer(text):
        string, start, stop = match[0], match.start(), match.end()
        while place < number and found[place][0] < stop:
            reach, place = max(reach, found[place][2]), place + 1
        mixed = re.search("[0-9]", string) and re.search("[A-Za-z]", string)
        if mixed and reach <= start and ratio[_pairs(string)].mean() >= least:
            found.append((start, 3, stop))
    return sorted(found)


def find_secrets(docs: DataFrame, ratio: np.ndarray, least: float = LEAST_RATIO, text_col: str = "text", redact: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, the spans of each text in code points, ordered by start and kind.

    ``ratio`` comes from :func:`train_ratio`; ``least`` is the mean ratio per
    character pair from which a string counts as random.  With ``redact``, that
    text takes the place of every secret in ``text_col`` instead, and no column
    is added; otherwise a column named ``secrets`` is replaced.  Null texts have no secrets and stay null.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("secrets") if redact is None else docs
    names = docs.columns
    field = "secrets" if redact is None else text_col
    schema = docs.withColumn(field, F.lit(None).cast(SPANS if redact is None else "string")).schema

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))
        place = names.index(text_col)
        for batch in by_size(batches, text_col):
            texts = batch[place].to_pylist()
            found = [secrets_in(text or "", ratio, least) for text in texts]
            columns = list(batch.columns)
            if redact is None:
                spans = [[{"kind": KINDS[k], "start": a, "stop": b} for a, k, b in row] for row in found]
                columns.append(pa.array(spans, kind_type))
                yield pa.RecordBatch.from_arrays(columns, [*names, field])
                continue
            columns[place] = pa.array([_redacted(text, row, redact) for text, row in zip(texts, found)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(scan, schema)


def _redacted(text: str | None, found: list[tuple[int, int, int]], mark: str) -> str | None:
    parts, at = [], 0
    for start, _, stop in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, stop)
    return "".join(parts) + text[at:] if found else text


def ratio_from(docs: DataFrame, most: int = 20_000, id_col: str = "doc_id") -> np.ndarray:
    """Train on the labelled strings of about ``most`` documents, chosen by a hash of their id."""
    share = min(1.0, most / max(1, docs.count()))
    chosen = docs.where(F.shiftrightunsigned(F.xxhash64(id_col), 11) < int(share * (1 << 53)))
    return train_ratio(labelled_strings(chosen))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, ratio_from(docs))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined("secrets").alias("spans"))
