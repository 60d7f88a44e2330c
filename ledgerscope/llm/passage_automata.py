"""Removal of word passages that earlier documents hold, by suffix automata.

The reference is the corpus itself, cut into shards: the passages that share a
gram of words.  Each shard becomes a suffix automaton, built in document
order, and every passage is streamed through it for its matching statistics,
the length of the longest earlier passage that ends at each word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.arrays import text_buffer, words_of
from ledgerscope.llm.repeats import SPAN_FIELDS, Windows, _batch, covered, repeated_spans
from ledgerscope.llm.rows import by_size, number_texts

KEPT_FIELDS = "unit long, n_words long, n_removed long, kept string"


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: Iterable[int]) -> None:
        following, link, length = self.next, self.link, self.length
        last = 0
        for symbol in sequence:
            known = following[last].get(symbol)
            if known is not None and length[known] == length[last] + 1:
                last = known
                continue
            if known is None:
                state = len(length)
                following.append({})
                link.append(0)
                length.append(length[last] + 1)
                at = last
                while at >= 0 and symbol not in following[at]:
                    following[at][symbol] = state
                    at = link[at]
                if at >= 0:
                    target = following[at][symbol]
                    link[state] = target if length[target] == length[at] + 1 else self._split(at, symbol, target)
                last = state
            else:
                last = self._split(last, symbol, known)

    def _split(self, at: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the shorter substrings that reach it from ``at``."""
        copy = len(self.length)
        self.next.append(dict(self.next[target]))
        self.link.append(self.link[target])
        self.length.append(self.length[at] + 1)
        self.link[target] = copy
        while at >= 0 and self.next[at].get(symbol) == target:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def matches(self, sequence: Iterable[int]) -> Iterator[int]:
        """For each symbol, the length of the longest known substring that ends there."""
        following, link, length = self.next, self.link, self.length
        at = matched = 0
        for symbol in sequence:
            while at and symbol not in following[at]:
                at = link[at]
                matched = length[at]
            target = following[at].get(symbol)
            if target is not None:
                at, matched = target, matched + 1
            yield matched


def _resolver(size: int):
    def earlier(table: pa.Table) -> pa.RecordBatch:
        """Spans of words in windows of ``size`` that a text with a smaller unit holds."""
        grams, units, starts = (table[x].to_pylist() for x in ("gram", "unit", "start"))
        sequences = [np.frombuffer(x, np.uint64).tolist() for x in table["slice"].to_pylist()]
        found: list[tuple[int, int, int]] = []
        shard, gram, waiting = SuffixAutomaton(), None, []
        for k, sequence in enumerate(sequences):
            if grams[k] != gram:
                shard, gram, waiting = SuffixAutomaton(), grams[k], []
            elif waiting and units[waiting[0]] != units[k]:
                for other in {tuple(sequences[x]) for x in waiting}:
                    shard.add(other)
                waiting = []
            waiting.append(k)
            if len(shard.length) > 1:
                ends = [i for i, matched in enumerate(shard.matches(sequence), 1) if matched >= size]
                found += [(units[k], starts[k] + end - size, starts[k] + end) for end in ends]
        unit, start, stop = np.array(found, np.int64).reshape(-1, 3).T
        return _batch(SPAN_FIELDS, pa.nulls(len(unit), pa.int64()), unit, start, stop)

    return earlier


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        data, offsets = text_buffer(batch["text"])
        words = words_of(data, offsets)
        gone = covered(batch["spans"], words.offsets)
        removed = np.concatenate(([0], np.cumsum(gone)))[words.offsets]
        # Each kept word with one space after it, then all but the last space of a text.
        marks = np.zeros(len(data) + 1, np.int8)
        marks[words.starts[~gone]] += 1
        marks[words.ends[~gone]] -= 1
        sizes = (words.ends - words.starts + 1) * ~gone
        ends = np.concatenate(([0], np.cumsum(sizes)))
        text = np.full(int(ends[-1]), 0x20, np.uint8)
        fill = np.ones(len(text), bool)
        fill[ends[1:][~gone] - 1] = False
        text[fill] = data[np.cumsum(marks, dtype=np.int8)[:-1] > 0] if len(data) else []
        # Neighbouring texts can touch without white space, so words are copied by mark, not by run.
        bounds = ends[words.offsets]
        last = bounds[1:][np.diff(bounds) > 0] - 1
        keep = np.ones(len(text), bool)
        keep[last] = False
        cut = np.concatenate(([0], np.cumsum(np.diff(bounds) - (np.diff(bounds) > 0))))
        kept = pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(cut.astype(np.int64)), pa.py_buffer(text[keep])])
        yield _batch(KEPT_FIELDS, batch["unit"], np.diff(words.offsets), np.diff(removed), kept.cast(pa.string()))


def remove_repeated_passages(docs: DataFrame, size: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts in a text with a smaller id.

    Words are runs without ASCII white space, compared unchanged.  Returns
    ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space.

    A null text has no words; texts with fewer than ``size`` words are kept.
    Rows without an id come last, rows that share an id are ordered by their
    text's hash, and rows equal in both count as one text and share one result.
    """
    numbered = number_texts(docs, id_col, text_col)
    windows = Windows(size, gram=max(1, size * 2 // 5), words=True, within=False)
    spans = repeated_spans(numbered.texts, windows, _resolver(size))
    kept = numbered.texts.join(spans, "unit", "left").select("unit", "text", "spans").mapInArrow(_remove, KEPT_FIELDS)
    return numbered.restore(kept, id_col)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without windows of 13 words that an earlier document holds, as counts and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
