"""Runs against a plain scan of every period."""

from __future__ import annotations

import random
import re

import numpy as np

from ledgerscope.llm.periodic_runs import WaveletTree, find_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(text: str | None) -> tuple[int, list[tuple], str]:
    words = WORD.findall(text or "")
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                length = i - start
                smaller = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
                if length >= max(6, 4 * period) and not smaller:
                    found.append((start, length, period))
                start = i - period + 1
    gone = {i for s, n, p in found for i in range(s + p, s + n)}
    return len(words), sorted(found), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(count: int) -> list[str | None]:
    """Texts made up for the test: phrases said over and over, also inside one another, and odd ones."""
    rng = random.Random(11)
    texts: list[str | None] = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "a\tb " * 4, "A a " * 40, "\x1c " * 9, "é" * 5000]
    for _ in range(count):
        letters = "ab" if rng.random() < 0.3 else "abcdefghijklmnop"
        words = rng.choices(letters, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(words))
            phrase = rng.choices(letters, k=rng.randint(1, 30))
            words[at:at] = (phrase * 9)[: rng.randint(len(phrase), 9 * len(phrase))]
            if rng.random() < 0.3 and len(words) < 300:
                words = words * rng.randint(2, 6)
        texts.append(rng.choice((" ", "\n", " \t")).join(words))
    return texts


def test_runs_match_a_plain_scan(spark):
    texts = made_up_texts(500)
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "b c " * 9)] * 2, "doc_id long, text string").repartition(3)
    got = find_runs(docs).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        assert (row.n_words, [tuple(x) for x in row.runs], row.collapsed) == plain_runs(row.text)


def test_extra_columns_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "x " * 8, "old", 7)], "doc_id long, body string, runs string, period int")
    row = find_runs(docs, text_col="body").first()
    assert (row.period, row.n_words, [tuple(x) for x in row.runs], row.collapsed) == (7, 8, [(0, 8, 1)], "x")
    assert find_runs(docs.limit(0), text_col="body").count() == 0


def test_successors():
    rng = np.random.default_rng(3)
    values = rng.permutation(1000)
    low, high = np.sort(rng.integers(0, 1001, (2, 500)), axis=0)
    bound = rng.integers(0, 1001, 500)
    expected = [min((int(x) for x in values[a:b] if x >= c), default=-1) for a, b, c in zip(low, high, bound)]
    assert WaveletTree(values).successor(low, high, bound).tolist() == expected
