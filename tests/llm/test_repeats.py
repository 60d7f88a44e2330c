"""Repeated bytes and passages against plain scans over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerscope.llm import passage_automata, repeats, suffix_sorting

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts() -> dict[int, str]:
    """Texts made up for the test: copies, edited copies, shared passages, long runs and odd ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts: list[str | None] = [None, "", "   ", "short", "x" * 400, "ab " * 300, "ab " * 299 + "c"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 120))
        if rng.random() < 0.5:
            words.insert(rng.randint(0, len(words)), passage)
        text = " ".join(words)
        texts.append(text)
        for _ in range(rng.choice((0, 0, 1, 3))):
            edited = text.split(" ")
            if edited and rng.random() < 0.7:
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append(rng.choice((" ", "\n", "  ")).join(edited))
    rng.shuffle(texts)
    return {3 * k - 20: text for k, text in enumerate(texts)}


def _bytes_left(texts: dict[int, str], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(data[i : i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[key] = (len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))), kept)
    return out


def _words_left(texts: dict[int, str], size: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for key in sorted(texts):
        words = WORD.findall(texts[key] or "")
        windows = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {j for i, window in enumerate(windows) if window in seen for j in range(i, i + size)}
        seen.update(windows)
        out[key] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


@pytest.mark.parametrize("large", [1000, 3])
def test_repeated_bytes_match_a_plain_scan(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_sorting.remove_repeated_bytes(docs, 100).collect()}
    assert got == _bytes_left(texts, 100)


def test_long_repeats_match_a_plain_scan(spark):
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_sorting.remove_repeated_bytes(docs, 350).collect()}
    assert got == _bytes_left(texts, 350)


@pytest.mark.parametrize("large", [1000, 3])
def test_repeated_passages_match_a_plain_scan(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE_GROUP", large)
    texts = _made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passage_automata.remove_repeated_passages(docs, 13).collect()}
    assert got == _words_left(texts, 13)


def test_odd_rows_share_or_order_their_results(spark):
    text = "one two three four five " * 30
    rows = [(1, text, "a"), (1, text, "b"), (1, "other", "c"), (None, text, "d"), (2, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, unit string")
    got = suffix_sorting.remove_repeated_bytes(docs).orderBy("doc_id", "n_bytes").collect()
    assert [(r.doc_id, r.n_bytes) for r in got] == [(None, 720), (1, 5), (1, 720), (1, 720), (2, 0)]
    assert got[0].n_removed == 720 and got[2].n_removed == got[3].n_removed < 720
    passages = passage_automata.remove_repeated_passages(docs).where("doc_id is null").collect()
    assert [(r.n_words, r.n_removed, r.kept) for r in passages] == [(150, 150, "")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_sorting.remove_repeated_bytes(docs).count() == 0
    assert passage_automata.remove_repeated_passages(docs).count() == 0


def test_matching_statistics():
    automaton = passage_automata.SuffixAutomaton()
    automaton.add("abcbc")
    automaton.add("bcd")
    assert list(automaton.matches("xabcdbcb")) == [0, 1, 2, 3, 3, 1, 2, 3]


def test_digests_of_the_queries(spark, small_dir):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in suffix_sorting.repeated_byte_removal(spark, small_dir).collect()}
    assert got == {k: (*v[:3], hashlib.sha256(v[3]).hexdigest()) for k, v in _bytes_left(docs, 100).items()}
    got = {r.doc_id: tuple(r)[1:] for r in passage_automata.repeated_passage_removal(spark, small_dir).collect()}
    assert got == {k: (*v[:2], hashlib.sha256(v[2].encode()).hexdigest()) for k, v in _words_left(docs, 13).items()}


@pytest.mark.parametrize("length", [1, 5, 8, 13, 16, 40, 100])
def test_suffixes_are_sorted_and_equal_ones_keep_their_order(length):
    rng = random.Random(length)
    unit = bytes(rng.choices(range(256), k=30))
    parts = [unit * 5, b"ab" * 200, bytes(500), b"\xff" * 150, bytes(rng.choices(b"ab", k=600))]
    for _ in range(40):
        edited = bytearray(unit * 5)
        edited[rng.randrange(len(edited))] = rng.choice((0, 1, 127, 128, 255))
        parts.append(bytes(edited))
    text = b"".join(parts)
    starts = rng.sample(range(len(text) - length + 1), len(text) - length + 1)
    order, new = suffix_sorting.sort_suffixes(np.frombuffer(text, np.uint8), np.array(starts), length)
    strings = [text[i : i + length] for i in starts]
    assert order.tolist() == sorted(range(len(starts)), key=strings.__getitem__)
    assert new.tolist() == [k == 0 or strings[order[k]] != strings[order[k - 1]] for k in range(len(order))]
    assert all(len(x) == 0 for x in suffix_sorting.sort_suffixes(np.zeros(0, np.uint8), np.zeros(0, np.int64), length))
