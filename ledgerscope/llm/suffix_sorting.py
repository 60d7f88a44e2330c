"""Removal of byte strings that occur earlier in a corpus, by suffix sorting.

Suffixes are sorted deep-shallow: a multikey sort orders them by their first
eight-byte words, and groups that still agree go to blind tries, which know a
suffix only by where it leaves another one's path and with which byte.
Suffixes that stay on one path to the full length are copies of one string, and
all but the earliest are removed.

Which suffixes are worth sorting is found by :mod:`ledgerscope.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.arrays import text_buffer
from ledgerscope.llm.repeats import SPAN_FIELDS, Windows, _batch, covered, repeated_spans
from ledgerscope.llm.rows import by_size, number_texts

WORD = 8
SHALLOW_WORDS = 2
BYTE_STARTS = np.uint64(1) << np.arange(8, 64, 8, dtype=np.uint64)  # least numbers of 2 to 8 bytes
KEPT_FIELDS = "unit long, n_bytes long, n_removed long, n_spans long, kept binary"


def _common_lengths(words: np.ndarray, first: np.ndarray, second: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """How many of ``length`` bytes the suffixes at ``first`` and ``second`` share, given that they share ``known``."""
    shared, last = known.copy(), max(length - WORD, 0)
    mask = np.uint64((0xFFFFFFFFFFFFFFFF << 8 * max(WORD - length, 0)) & 0xFFFFFFFFFFFFFFFF)
    open_pairs = np.flatnonzero((first != second) & (known < length))
    shared[first == second] = length
    while len(open_pairs):
        at = np.minimum(shared[open_pairs], last)
        unlike = (words[first[open_pairs] + at] ^ words[second[open_pairs] + at]) & mask
        apart = unlike != 0
        leading = 7 - np.searchsorted(BYTE_STARTS, unlike[apart].astype(np.uint64), "right")
        shared[open_pairs[apart]] = at[apart] + leading
        shared[open_pairs[~apart]] = np.where(at[~apart] == last, length, at[~apart] + WORD)
        open_pairs = open_pairs[~apart & (at < last)]
    return shared


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes at ``starts`` by their first ``length`` bytes, and where a new string begins in it.

    Equal suffixes keep the order they come in.

    The blind tries of all groups grow together, one path a round: a group's
    first suffix is the path, and each other one branches off at a depth, to the
    left or right, by one byte.  Depth, side and byte give its place.  Suffixes
    that branch off alike are the next round's groups and are compared from
    there on, so no byte of a suffix is read twice.
    """
    padded = np.concatenate((data, np.zeros(WORD, np.uint8)))
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))
    order = np.arange(len(starts))
    new = np.zeros(len(starts) + 1, bool)  # the last one closes the order
    new[[0, -1]] = True

    def split(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort the suffixes at these places of the order by key within their groups, and mark new groups."""
        group = np.cumsum(new[places])
        by = np.lexsort((keys, group))
        order[places] = order[places][by]
        keys, group = keys[by], group[by]
        new[places[1:]] |= (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])
        return by

    def grouped(places: np.ndarray) -> np.ndarray:
        """Which of these places have a group of two or more suffixes."""
        return ~(new[places] & new[places + 1])

    shallow = min(SHALLOW_WORDS, length // WORD)
    places = np.flatnonzero(grouped(order))
    for depth in range(0, shallow * WORD, WORD):
        split(places, words[starts[order[places]] + depth].astype(np.uint64))
        places = places[grouped(places)]

    known = np.full(len(places), shallow * WORD)
    on_path = (length + 1) * 256
    while len(places):
        paths = np.flatnonzero(new[places])
        suffix = starts[order[places]]
        path = np.repeat(suffix[paths], np.diff(np.append(paths, len(places))))
        depth = _common_lengths(words, suffix, path, known, length)
        byte, path_byte = padded[suffix + depth].astype(np.int64), padded[path + depth]
        # To the left of a path the higher branches come first, to its right the lower ones.
        keys = np.where(byte < path_byte, depth * 256 + byte, 2 * on_path - depth * 256 + byte)
        keys[depth == length] = on_path
        by = split(places, keys)
        more = (keys[by] != on_path) & grouped(places)
        places, known = places[more], depth[by][more] + 1
    return order, new[:-1]


def _resolver(length: int):
    def earlier(table: pa.Table) -> pa.RecordBatch:
        """Spans of the slices' windows that an earlier slice, or an earlier window of the same text, holds."""
        table = table.take(np.lexsort((table["start"].to_numpy(), table["unit"].to_numpy())))
        held = table["slice"].combine_chunks().cast(pa.large_binary())
        offsets = np.frombuffer(held.buffers()[1], np.int64)[held.offset : held.offset + len(held) + 1]
        data = np.frombuffer(held.buffers()[2], np.uint8)[: offsets[-1]]
        counts = np.diff(offsets) - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        order, new = sort_suffixes(data, inside + offsets[row], length)
        unit, begin = table["unit"].to_numpy()[row], table["start"].to_numpy()[row] + inside
        head = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        again = np.zeros(len(row), bool)
        again[order] = (unit[order] != unit[head]) | (begin[order] != begin[head])
        first = again.copy()
        first[1:] &= ~again[:-1] | (row[1:] != row[:-1])
        last = again.copy()
        last[:-1] &= ~again[1:] | (row[1:] != row[:-1])
        return _batch(SPAN_FIELDS, pa.nulls(int(first.sum()), pa.int64()), unit[first], begin[first], begin[last] + length)

    return earlier


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text"):
        data, offsets = text_buffer(batch["text"])
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        gone = covered(batch["spans"], offsets)
        removed = np.concatenate(([0], np.cumsum(gone)))[offsets]
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        inner = offsets[:-1][np.diff(offsets) > 0]
        begins[inner] = gone[inner]
        begun = np.concatenate(([0], np.cumsum(begins)))[offsets]
        kept = pa.Array.from_buffers(
            pa.large_binary(), batch.num_rows, [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])]
        ).cast(pa.binary())
        yield _batch(KEPT_FIELDS, batch["unit"], np.diff(offsets), np.diff(removed), np.diff(begun), kept)


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a text with a smaller id, or further left in the same
    text; strings are compared as given, not as left over after removal.
    Returns ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept``, the remaining bytes, which need not be whole characters.

    A null text is empty; texts shorter than ``length`` are kept.  Rows without
    an id come last, rows that share an id are ordered by their text's hash, and
    rows equal in both count as one text, so they share one result.
    """
    numbered = number_texts(docs, id_col, text_col)
    windows = Windows(length, gram=max(1, length * 2 // 5), words=False, within=True)
    spans = repeated_spans(numbered.texts, windows, _resolver(length))
    kept = numbered.texts.join(spans, "unit", "left").select("unit", "text", "spans").mapInArrow(_remove, KEPT_FIELDS)
    return numbered.restore(kept, id_col)


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 100 bytes that occur earlier, as counts and a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
