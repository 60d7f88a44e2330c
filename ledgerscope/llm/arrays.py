"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and hashed windows.

Spark hands ``mapInArrow`` its text columns as one byte buffer with offsets.
The functions here work on that buffer directly, a few megabytes at a time, so
a task needs no Python object per text and its memory does not depend on how
long a single text is.

Hashes are polynomials modulo 2**64 over random symbol values, so the hash of
any slice comes from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 500_000
# Longer words get a hash of their own kind: of two symbols, very long words can be
# made up whose sums modulo 2**64 agree.
LONG_WORD = 40
SPACE_BYTES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_BASE = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
IS_SPACE = np.isin(np.arange(256), SPACE_BYTES)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, kept between calls."""
    if not _powers or len(_powers[0]) < size:
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers.append(np.cumprod(steps))
    return _powers[0][:size], _powers[1][:size]


class SliceHashes:
    """Hashes of slices of one symbol sequence."""

    def __init__(self, symbols: np.ndarray):
        forward, self.inverse = powers(len(symbols) + 1)
        self.prefix = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * forward[:-1], out=self.prefix[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``symbols[start:end]`` for each pair."""
        return mix((self.prefix[ends] - self.prefix[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Hash of every slice of ``length`` symbols, by its start."""
        count = len(self.prefix) - length
        return mix((self.prefix[length:] - self.prefix[:count]) * self.inverse[:count])


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and its row offsets; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


class Piece(NamedTuple):
    """Neighbouring rows, or a part of one long row, of a flat sequence."""

    low: int
    high: int
    rows: np.ndarray  # row numbers
    bounds: np.ndarray  # their offsets within the piece, one more than rows
    skipped: int  # symbols of the first row that come before the piece


def pieces(offsets: np.ndarray, overlap: int, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a flat sequence into pieces of at most ``limit`` symbols.

    Rows longer than that are cut into parts that share ``overlap`` symbols, so
    each window of ``overlap + 1`` symbols starts in exactly one piece.
    """
    row, count = 0, len(offsets) - 1
    while row < count:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        last = min(last, count)
        low, high = int(offsets[row]), int(offsets[last])
        if high - low <= limit:
            yield Piece(low, high, np.arange(row, last), offsets[row : last + 1] - low, 0)
        else:
            for start in range(low, max(low + 1, high - overlap), limit - overlap):
                end = min(start + limit, high)
                yield Piece(start, end, np.arange(row, row + 1), np.array([0, end - start]), start - low)
        row = last


class Words(NamedTuple):
    """The words of all rows: where they lie in the buffer, their hashes, and each row's offsets."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split every row at ASCII white space; ``lower`` hashes A-Z as a-z."""
    values = LOWER_BYTE_VALUES if lower else BYTE_VALUES
    starts, ends, hashes = [], [], []
    low, stop = int(offsets[0]), int(offsets[-1])
    inner = offsets[1:-1]
    while low < stop:
        high = min(low + PIECE_BYTES, stop)
        while high < stop and not IS_SPACE[data[high]] and not _is_bound(offsets, high):
            spaces = np.flatnonzero(IS_SPACE[data[high : high + 65536]])
            bound = int(offsets[np.searchsorted(offsets, high)])
            high = min(bound, high + (int(spaces[0]) if len(spaces) else 65536), stop)
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~IS_SPACE[part]
        here = inner[np.searchsorted(inner, low) : np.searchsorted(inner, high)] - low
        first = inside[1:-1] & ~inside[:-2]
        first[here] = inside[1:-1][here]
        final = inside[1:-1] & ~inside[2:]
        before = here[here > 0] - 1
        final[before] = inside[1:-1][before]
        begin, end = np.flatnonzero(first), np.flatnonzero(final) + 1
        found = SliceHashes(values[part]).of(begin, end)
        for k in np.flatnonzero(end - begin > LONG_WORD):
            word = part[begin[k] : end[k]].tobytes()
            found[k] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest())
        hashes.append(found)
        starts.append(begin + low)
        ends.append(end + low)
        low = high
    joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends)]
    return Words(*joined, np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.searchsorted(joined[0], offsets))


def _is_bound(offsets: np.ndarray, position: int) -> bool:
    return offsets[np.searchsorted(offsets, position)] == position


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` neighbours."""
    least, span = values, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    count = len(values) - width + 1
    return np.minimum(least[:count], least[width - span : width - span + count])


class Runs(NamedTuple):
    """Neighbouring windows of a row that share their least gram, at one place."""

    rows: np.ndarray
    starts: np.ndarray  # first window's start within the row
    counts: np.ndarray  # windows
    grams: np.ndarray  # hash of the shared gram
    contents: np.ndarray  # hash of all symbols the windows cover


def window_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, gram: int, values: np.ndarray | None = None
) -> Iterator[Runs]:
    """All windows of ``window`` symbols, grouped into runs that two texts with a common passage share.

    A window is named after the least hash among its slices of ``gram``
    symbols, which depends on its content alone: equal windows always have the
    same name.  A run ends where that slice's first place changes, so no two of
    its windows are equal.  ``values`` maps the
    symbols to their hashes; without it they are hashes themselves.
    """
    offsets = offsets - offsets[0]
    for piece in pieces(offsets, window - 1):
        if piece.high - piece.low < window:
            continue
        part = symbols[piece.low : piece.high]
        hashes = SliceHashes(part if values is None else values[part])
        grams = hashes.of_length(gram)
        least = sliding_min(grams, window - gram + 1)
        sizes = np.maximum(np.diff(piece.bounds) - window + 1, 0)
        row = np.repeat(np.arange(len(sizes)), sizes)
        at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + piece.bounds[row]
        if not len(at):
            continue
        left = (grams[: len(least)] == least)[at]  # the next window no longer holds this least gram
        least = least[at]
        new = np.concatenate(([True], (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | left[:-1]))
        begun = np.flatnonzero(new)
        counts = np.diff(np.append(begun, len(new)))
        starts = at[begun]
        skipped = np.where(row[begun] == 0, piece.skipped, 0)
        yield Runs(
            piece.rows[row[begun]], starts - piece.bounds[row[begun]] + skipped, counts, least[begun], hashes.of(starts, starts + counts - 1 + window)
        )
