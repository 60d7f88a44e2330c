"""Near-duplicate groups against all pairs compared on full shingle sets."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from ledgerscope.llm import near_duplicates
from ledgerscope.llm.near_duplicates import drop_near_duplicates, near_duplicate_documents, near_duplicate_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _shingles(text: str | None, size: int) -> frozenset:
    words = WORD.findall((text or "").translate(LOWER))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def _groups(texts: dict[int, str], size: int, percent: int) -> dict[int, tuple]:
    sets = {k: _shingles(t, size) for k, t in texts.items()}
    first: dict[frozenset, int] = {}
    parent = {k: k for k in texts}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k in sorted(texts):
        if sets[k]:
            for other, leader in first.items():
                if 100 * len(other & sets[k]) >= percent * len(other | sets[k]):
                    a, b = sorted((find(leader), find(k)))
                    parent[b] = a
            first.setdefault(sets[k], k)
    return {k: (len(sets[k]), find(k), find(k) == k) for k in texts}


def _drifting_copies(count: int) -> list[str | None]:
    """Texts made up for the test: copies of copies with small edits, among unrelated and odd ones."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgÉ", k=rng.randint(1, 6))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n", "One", "one", "two words", "Two\tWords"]
    family = [rng.choices(vocabulary, k=90)]
    for _ in range(count):
        words = list(rng.choice(family[-25:]))
        words[rng.randrange(len(words))] = rng.choice(vocabulary)
        family.append(words)
        texts.append(" ".join(words))
    for _ in range(count // 2):
        texts.append(" ".join(family[0][:15] + rng.choices(vocabulary, k=rng.randint(1, 80))))
    rng.shuffle(texts)
    return texts


def test_groups_match_all_pairs(spark):
    texts = dict(enumerate(_drifting_copies(400), start=-50))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    for size, percent in ((3, 85), (5, 80)):
        got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_groups(docs, size, percent).collect()}
        assert got == _groups(texts, size, percent)


def test_documents_match_all_pairs(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicate_documents(spark, medium_dir).collect()}
    assert got == _groups(texts, 3, 85)


def test_odd_rows_and_an_empty_table(spark):
    rows = [(1, "a b c d", 7), (1, "a b c d", 7), (1, "x y z", 7), (None, "a b c d", 7), (4, None, 7), (None, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit int")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).fillna(-1).collect())
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (1, 1, 1, True), (-1, 1, 1, False), (4, 0, 4, True), (-1, 0, -1, True)])
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_long_words_of_two_letters_differ(spark):
    """The Thue-Morse word and its complement, whose sums modulo a power of two agree."""
    word = "a"
    for _ in range(11):
        word += word.translate(str.maketrans("ab", "ba"))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba"))), (3, word.upper()), (4, " x " * 20 + word), (5, " x " * 20 + word.upper())]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4}


def test_collisions_counted_list_by_list_equal_all_pairs():
    rng = np.random.default_rng(7)
    for texts, values, threshold in ((1, 3, 1), (2, 1, 8), (60, 3, 5), (90, 2, 6), (200, 5, 4), (40, 1, 8), (50, 40, 1)):
        signatures = rng.integers(-values, values, (texts, 8)).astype(np.int32)
        signatures[texts // 2 :: 3] = signatures[0]
        got = {(k, int(other)) for k, others in near_duplicates._partners(signatures, threshold) for other in others}
        equal = (signatures[:, None] == signatures[None]).sum(2) >= threshold
        assert got == {(a, b) for a in range(texts) for b in range(a + 1, texts) if equal[a, b]}


def test_shingles_of_a_large_cell_take_little_room():
    """Memory beyond the result does not grow with the number of texts compared at once."""
    rng = random.Random(3)
    texts = pa.table({"text": [" ".join(rng.choices("abcdefgh", k=1000)) for _ in range(4000)]})
    tracemalloc.start()
    try:
        hashes, offsets = near_duplicates._cell_shingles(texts, 5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    whole, bounds = near_duplicates.shingle_sets(texts["text"].chunk(0), 5)
    assert (offsets == bounds).all() and (hashes == whole).all()
    assert peak < 2 * hashes.nbytes + 80_000_000


def test_texts_are_not_sorted_to_keep_one_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "a b c d e f"), (3, "other words")], "doc_id long, text string")
    result = drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in result.collect()) == [1, 3]
    plan = result._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
