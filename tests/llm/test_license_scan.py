"""Licence places against every signature tried on whole texts."""

from __future__ import annotations

import random
import re

from ledgerscope.llm.license_rules import licence_rules
from ledgerscope.llm.license_scan import BLOCK, PHRASES, REACH, document_licences, find_licences

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").translate(LOWER))


def _plain(text: str | None) -> tuple[int, list[tuple]]:
    """Every signature at every keyword, and each place compared with all others."""
    words = _words(text)
    hits = []
    for at, word in enumerate(words):
        for rule in licence_rules():
            if rule.keyword == word:
                low = max(0, at - REACH)
                around = " ".join(["", *words[low:at], "<" + word + ">", *words[at + 1 : at + 1 + REACH], ""])
                match = re.search("(?<= )" + rule.pattern.replace("{" + word + "}", "<" + word + ">") + "(?= )", around)
                if match:
                    start = low + around[: match.start()].count(" ") - 1
                    hits.append((start, start + match[0].count(" ") + 1, rule))
    out = []
    for start, stop, rule in hits:
        def stronger(other):
            a, b, by = other
            more = (by.rank, -(b - a), by.number) < (rule.rank, -(stop - start), rule.number)
            return a <= start and b >= stop and more and (by.rank < rule.rank or by.rank == rule.rank)
        out.append((start, stop, rule.label, rule.kind, rule.pattern, any(stronger(x) for x in hits)))
    return len(words), sorted(out)


def _texts() -> list[str | None]:
    """Texts made up for the test from licence phrases in any order and letter case."""
    rng = random.Random(6)
    phrases = [
        "Released under the MIT License.", "the Apache License, Version 2.0", "GNU Lesser General Public License v2.1", "GNU General Public License, version 3",
        "SPDX-License-Identifier: BSD-3-Clause", "CC BY-NC 4.0", "Redistributions of source code must retain the above copyright notice", "mit\nlicense", "general public",
        "https://www.apache.org/licenses/LICENSE-2.0", "ÉMIT License", "Lizenz", "the software", "word", "und", "42", "All rights reserved.",
    ]
    texts: list[str | None] = [None, "", " .,;\n", "license", "MIT LICENSE", "MIT-License" * 3]
    texts += [rng.choice((" ", ", ", " -- ")).join(rng.choices(phrases, k=rng.randint(1, 25))) for _ in range(150)]
    texts.append("w " * (BLOCK - 1) + "mit license " * 3 + "x " * BLOCK + "general public license")
    return texts


def test_places_match_a_plain_search(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.places]) for r in find_licences(docs).collect()}
    assert got == {i: _plain(text) for i, text in enumerate(texts)}


def test_a_longer_name_suppresses_the_one_inside(spark):
    docs = spark.createDataFrame([(1, "under the GNU Lesser General Public License"), (2, "GNU General Public License")], "doc_id long, text string")
    kept = {r.doc_id: {p.label for p in r.places if not p.suppressed} for r in find_licences(docs).collect()}
    assert kept == {1: {"lgpl"}, 2: {"gpl"}}


def test_odd_rows(spark):
    rows = [(1, "MIT license", 3), (1, "MIT license", 3), (1, "none", 3), (None, "Apache License", 3), (4, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, places int")
    got = sorted((r.doc_id or 0, r.n_words, len(r.places)) for r in find_licences(docs).collect())
    assert got == [(0, 2, 1), (1, 1, 0), (1, 2, 1), (1, 2, 1), (4, 0, 0)]
    assert find_licences(docs.limit(0)).count() == 0


def test_documents(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    got = {r.doc_id: r for r in document_licences(spark, medium_dir).collect()}
    assert got.keys() == texts.keys()
    phrases = {tuple(x.replace("{", "").replace("}", "").split()): label for x, label in PHRASES.items()}
    for doc_id, text in texts.items():
        words, row = _words(text), got[doc_id]
        places = [(i, label) for i in range(len(words)) for phrase, label in phrases.items() if tuple(words[i : i + len(phrase)]) == phrase]
        base = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(base))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert set(base) <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_signatures_are_well_formed():
    for rule in licence_rules():
        assert re.fullmatch(r"[a-z0-9]+", rule.keyword) and len(rule.pattern.split("{")[0].split()) < REACH and len(rule.pattern.split("}")[1].split()) < REACH
        re.compile(rule.pattern.replace("{", "<").replace("}", ">"))
