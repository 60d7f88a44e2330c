"""Stretches of text that repeat themselves at once, by pattern matching within the text.

A run repeats a phrase of ``period`` words several times in a row.  It holds a
block of words, 4, 8, 16 ... long, that occurs again one period later.  So every
such block that is not unique is looked up in the window that follows it: all
its occurrences are neighbours in the suffix array, and a wavelet tree over that
array gives the next one.  The distance is a candidate period, which then grows
in both directions into the whole run.

Texts are read some at a time, joined by marks that match nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.rows import by_size
from ledgerscope.session import ship_package

LEAST_BLOCK = 4
LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"


class WaveletTree:
    """Answers which of the numbers in any slice of an array is the next above a bound."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(len(values).bit_length())):
            ones = (values >> shift & 1).astype(bool)
            packed = np.zeros(len(values) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)))
            self.levels.append((shift, packed, before, len(values) - int(ones.sum())))
            values = np.concatenate((values[~ones], values[ones]))

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        mask = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & mask)

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each slice ``[low, high)``, the least of its numbers that is at least ``bound``, or -1."""
        left, right, below = low, high, np.zeros(len(low), np.int64)
        for shift, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, left), self._ones(packed, before, right)
            up = (bound >> shift & 1).astype(bool)
            below += np.where(up, (right - b) - (left - a), 0)
            left, right = np.where(up, zeros + a, left - a), np.where(up, zeros + b, right - b)
        found = np.full(len(low), -1, np.int64)
        some = np.flatnonzero(below < high - low)
        left, right, rest, value = low[some], high[some], below[some], np.zeros(len(some), np.int64)
        for shift, packed, before, zeros in self.levels:
            a, b = self._ones(packed, before, left), self._ones(packed, before, right)
            smaller = (right - b) - (left - a)
            up = rest >= smaller
            rest = np.where(up, rest - smaller, rest)
            value |= up.astype(np.int64) << shift
            left, right = np.where(up, zeros + a, left - a), np.where(up, zeros + b, right - b)
        found[some] = value
        return found


def repeated_blocks(codes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``codes``, and the blocks that occur more than once.

    Suffixes are sorted by their first 1, 2, 4 ... symbols, as far as periods of
    up to ``longest`` symbols need.  A block is a column of start, size, and the
    slice of the suffix array that its occurrences fill.  Blocks start every half
    of their size, so a run of enough periods always holds one and its repeat.
    """
    order = np.argsort(codes, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], np.diff(codes[order]) != 0)))
    rank = np.empty(len(codes), np.int64)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, len(codes))))
    size, blocks = 1, [np.zeros((4, 0), np.int64)]
    while True:
        counts = np.bincount(rank, minlength=len(codes))
        if size >= LEAST_BLOCK:
            begin = np.arange(0, len(codes), size // 2)
            begin = begin[counts[rank[begin]] > 1]
            blocks.append(np.stack((begin, np.full(len(begin), size), rank[begin], rank[begin] + counts[rank[begin]])))
        places = np.flatnonzero(counts[rank[order]] > 1)
        if not len(places) or size >= max(longest, LEAST_BLOCK):
            return order, np.concatenate(blocks, axis=1)
        # Symbols that repeat are followed by others of the same text, so there is always a next rank.
        rows = order[places]
        keys = rank[rows] * len(codes) + rank[rows + size]
        by = np.argsort(keys)
        rows, keys = rows[by], keys[by]
        order[places] = rows
        new = np.concatenate(([True], np.diff(keys) != 0))
        rank[rows] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        size *= 2


def _agreeing(codes: np.ndarray, a: int, b: int, step: int) -> int:
    """How many symbols are equal from places ``a`` < ``b`` on, going right (1) or left (-1)."""
    count, size = 0, 32
    while True:
        if step > 0:
            right = codes[b + count : b + count + size]
            left = codes[a + count : a + count + len(right)]
        else:
            left = codes[max(a - count - size + 1, 0) : a - count + 1][::-1]
            right = codes[b - count - len(left) + 1 : b - count + 1][::-1]
        differ = left != right
        if differ.any():
            return count + int(np.argmax(differ))
        count, size = count + len(left), size * 2


def runs_in(codes: np.ndarray, longest: int) -> np.ndarray:
    """Runs as rows of start, length and period, ordered so.

    ``codes`` begins, ends and separates its texts with symbols that occur once.
    """
    order, blocks = repeated_blocks(codes, longest // LEAST_PERIODS)
    begin, size, low, high = blocks
    again = WaveletTree(order).successor(low, high, begin + 1) if len(begin) else begin
    period = again - begin
    usable = (again >= 0) & (period <= size) & ((2 * period > size) | (size == LEAST_BLOCK))
    begin, period = begin[usable], period[usable]
    found, last, end = [], 0, 0
    for k in np.lexsort((begin, period)):
        at, step = int(begin[k]), int(period[k])
        if step == last and at + step < end:
            continue
        start = at - _agreeing(codes, at - 1, at + step - 1, -1)
        last, end = step, at + step + _agreeing(codes, at, at + step, 1)
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * step):
            found.append((start, end - start, step))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def _joined(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts with a mark before each text and one at the end, and where the texts start."""
    encoded = words.dictionary_encode()
    numbers, texts = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(offsets) - 1
    codes = np.empty(len(numbers) + texts + 1, np.int64)
    starts = offsets + np.arange(1, texts + 2)
    marks = np.zeros(len(codes), bool)
    marks[starts - 1] = True
    codes[marks] = len(encoded.dictionary) + np.arange(texts + 1)
    codes[~marks] = numbers
    return codes, starts


def find_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` and ``collapsed``.

    Words are runs without ASCII white space.  A run is a stretch of words that
    repeats its first ``period`` words four times or more, the last time
    perhaps in part, has six words at least, and cannot be extended.  ``runs``
    lists them by start (a word number from 0) and period.  ``collapsed`` holds
    the words that no run has after its first period, joined by one space.

    A null text has no words.  Every row has its own result, also repeated rows
    and those without an id.  Columns with the names of the new ones are replaced.
    """
    ship_package(docs.sparkSession)
    added = {"n_words": "long", "runs": RUN_TYPE, "collapsed": "string"}
    names = [x for x in docs.columns if x not in added]
    schema = docs.select(*names, *[F.lit(None).cast(kind).alias(name) for name, kind in added.items()]).schema

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col):
            lists = pc.ascii_split_whitespace(pc.fill_null(batch[text_col], "").cast(pa.string()))
            words, row = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
            filled = pc.not_equal(words, "")
            words, row = words.filter(filled), row[filled.to_numpy(zero_copy_only=False)]
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1))
            codes, starts = _joined(words, offsets)
            runs = runs_in(codes, int(np.diff(offsets).max(initial=0)))
            of = np.searchsorted(starts, runs[:, 0], side="right") - 1
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, runs[:, 0] + runs[:, 2] - of - 1, 1)
            np.add.at(marks, runs[:, 0] + runs[:, 1] - of - 1, -1)
            kept = np.cumsum(marks)[:-1] == 0
            left = pa.ListArray.from_arrays(np.searchsorted(row[kept], np.arange(batch.num_rows + 1)).astype(np.int32), words.filter(pa.array(kept)))
            fields = [runs[:, 0] - starts[of], runs[:, 1], runs[:, 2]]
            structs = pa.StructArray.from_arrays([pa.array(x) for x in fields], ["start", "length", "period"])
            bounds = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [pa.array(np.diff(offsets)), pa.ListArray.from_arrays(bounds, structs), pc.binary_join(left, " ")]
            yield pa.RecordBatch.from_arrays([batch[x] for x in names] + columns, [*names, *added])

    return docs.mapInArrow(find, schema)
