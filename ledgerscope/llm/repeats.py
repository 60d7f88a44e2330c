"""Windows of a corpus that also start earlier in it, without shuffling every window.

Each text is cut into runs of neighbouring windows named after a gram they
share (see :func:`arrays.window_runs`).  Equal windows lie in runs of the same
name, about one run for thirty windows, so only runs are shuffled:

1. a run whose whole content was met before is covered; copies inside one
   batch are settled before the shuffle, so a large group of copies sends at
   most one run per batch;
2. runs that share their gram with runs of other content are read again, as
   slices of their texts, and a resolver compares them window by window;
3. grams with very many such runs are split into single windows first, each
   under its own hash, so no task has to hold a large group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.arrays import BYTE_VALUES, SliceHashes, text_buffer, window_runs, words_of
from ledgerscope.llm.rows import by_size, stored
from ledgerscope.session import ship_package

COUNT_BITS = 31
RUN_FIELDS = "gram long, content long, unit long, place long"
SPAN_FIELDS = "gram long, unit long, start long, stop long"
SLICE_FIELDS = "gram long, unit long, start long, stop long, slice binary"
LARGE_GROUP = 1000
BATCH_BYTES = 8_000_000  # copies within one batch are settled before the shuffle


class Windows(NamedTuple):
    """What a window is: ``size`` bytes or words, named after its least slice of ``gram`` of them.

    ``within`` tells whether an earlier start in the same text counts too.
    """

    size: int
    gram: int
    words: bool
    within: bool

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Symbols of the texts, a table of their hashes (None where they are hashes), and the texts' offsets."""
        data, offsets = text_buffer(column)
        if not self.words:
            return data[offsets[0] : offsets[-1]], BYTE_VALUES, offsets - offsets[0]
        words = words_of(data, offsets)
        return words.hashes, None, words.offsets


def _batch(fields: str, *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    names = [x.split()[0] for x in fields.split(", ")]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x.astype(np.int64)) for x in columns], names)


def _earlier_copies(content: np.ndarray, unit: np.ndarray, start: np.ndarray, within: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows to keep and rows whose content an earlier row has, by row number."""
    order = np.lexsort((start, unit, content))
    content, unit = content[order], unit[order]
    new = np.ones(len(order), bool)
    new[1:] = content[1:] != content[:-1]
    if not within:
        first = unit[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        new = unit == first
    return order[new], order[~new]


def _runs(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(gram, content, unit, place) of each run; place holds start and count. A covered run has content 0."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH_BYTES):
            units = batch["unit"].to_numpy()
            symbols, values, offsets = windows.symbols(batch["text"])
            found = list(window_runs(symbols, offsets, windows.size, windows.gram, values))
            if not found:
                continue
            rows, starts, counts, grams, contents = (np.concatenate(x) for x in zip(*found))
            contents[contents == 0] = 1
            unit, place = units[rows], (starts.astype(np.int64) << COUNT_BITS) + counts
            kept, covered = _earlier_copies(contents, unit, starts, windows.within)
            kept.sort()
            yield _batch(RUN_FIELDS, grams.view(np.int64)[kept], contents.view(np.int64)[kept], unit[kept], place[kept])
            if len(covered):
                yield _batch(RUN_FIELDS, grams.view(np.int64)[covered] ^ unit[covered], covered * 0, unit[covered], place[covered])

    return find


def _settle(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Spans that earlier runs of equal content cover (gram null), and runs to compare with others of their gram.

    Rows come sorted by gram, content, unit and place.  Only the first runs of
    the latest gram are held between batches, so a very frequent gram needs no
    more memory than a rare one.
    """

    def settle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_gram = last_content = last_first = None
        mixed_before, held = False, []

        def spans(gram, unit, place):
            start = place >> COUNT_BITS
            return _batch(SPAN_FIELDS, gram, unit, start, start + (place & ((1 << COUNT_BITS) - 1)) - 1 + windows.size)

        for batch in batches:
            gram, content, unit, place = (batch[i].to_numpy() for i in range(4))
            open_rows = content != 0
            done = ~open_rows
            if done.any():
                yield spans(pa.nulls(int(done.sum()), pa.int64()), unit[done], place[done])
            gram, content, unit, place = gram[open_rows], content[open_rows], unit[open_rows], place[open_rows]
            if not len(gram):
                continue
            new_gram, new_content = np.ones(len(gram), bool), np.ones(len(gram), bool)
            new_gram[1:] = gram[1:] != gram[:-1]
            new_gram[0] = gram[0] != last_gram
            new_content[1:] = new_gram[1:] | (content[1:] != content[:-1])
            new_content[0] = new_gram[0] or content[0] != last_content
            at = np.maximum.accumulate(np.where(new_content, np.arange(len(gram)), -1))
            first = np.where(at >= 0, unit[at], unit[0] if last_first is None else last_first)
            leads = new_content if windows.within else unit == first
            if not leads.all():
                yield spans(pa.nulls(int((~leads).sum()), pa.int64()), unit[~leads], place[~leads])
            group = np.cumsum(new_gram) - (1 if new_gram[0] else 0)
            kinds = np.bincount(group, new_content, group[-1] + 1)
            if not new_gram[0]:
                kinds[0] += 1
                if kinds[0] > 1 and held:
                    yield from held
                    mixed_before, held = True, []
                kinds[0] += mixed_before
            else:
                held = []
            mixed = (kinds > 1)[group] & leads
            if mixed.any():
                yield spans(gram[mixed], unit[mixed], place[mixed])
            mixed_before = bool(kinds[-1] > 1)
            if group[-1]:
                held = []
            if not mixed_before:
                tail = leads & (group == group[-1])
                if tail.any():
                    held.append(spans(gram[tail], unit[tail], place[tail]))
            else:
                held = []
            last_gram, last_content, last_first = gram[-1], content[-1], first[-1]

    return settle


def _slices(windows: Windows) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The symbols of each asked run; runs of large groups as single windows under their own hash."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", BATCH_BYTES):
            symbols, values, offsets = windows.symbols(batch["text"])
            asked = batch["asked"]
            row = np.repeat(np.arange(batch.num_rows), np.diff(asked.offsets.to_numpy()))
            gram, start, stop, large = (x.to_numpy(zero_copy_only=False) for x in asked.flatten().flatten())
            unit, low = batch["unit"].to_numpy()[row], offsets[row]
            out = [(gram[~large], unit[~large], start[~large], stop[~large], low[~large])]
            if large.any():
                counts = (stop - start)[large] - windows.size + 1
                of = np.repeat(np.flatnonzero(large), counts)
                at = start[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                lows = at + low[of]
                parts = (symbols[a:b] for a, b in zip((low + start)[large], (low + stop)[large]))
                hashes = np.concatenate([SliceHashes(x if values is None else values[x]).of_length(windows.size) for x in parts]).view(np.int64)
                kept, covered = _earlier_copies(hashes, unit[of], at, windows.within)
                out.append((hashes[kept], unit[of][kept], at[kept], at[kept] + windows.size, (lows - at)[kept]))
                if len(covered):
                    yield _batch(SLICE_FIELDS, hashes[covered] ^ unit[of][covered], unit[of][covered], at[covered], at[covered] + windows.size, pa.nulls(len(covered), pa.binary()))
            gram, unit, start, stop, low = (np.concatenate(x) for x in zip(*out))
            for k in range(0, len(gram), 50_000):
                part = slice(k, k + 50_000)
                held = [symbols[a:b].tobytes() for a, b in zip((low + start)[part], (low + stop)[part])]
                yield _batch(SLICE_FIELDS, gram[part], unit[part], start[part], stop[part], pa.array(held, pa.binary()))

    return cut


def repeated_spans(texts: DataFrame, windows: Windows, resolve: Callable[[pa.Table], pa.RecordBatch]) -> DataFrame:
    """(unit, spans): for each text with repeated windows, the (start, stop) they cover, in bytes or words.

    ``resolve`` gets whole groups of slices, ordered by gram, unit and start,
    and returns the spans (see SPAN_FIELDS) whose windows earlier slices hold.
    """
    ship_package(texts.sparkSession)
    runs = texts.select("unit", "text").mapInArrow(_runs(windows), RUN_FIELDS)
    ordered = runs.repartition("gram").sortWithinPartitions("gram", "content", "unit", "place")
    settled = stored(ordered.mapInArrow(_settle(windows), SPAN_FIELDS), "runs")

    open_runs = settled.where("gram is not null")
    large = open_runs.groupBy("gram").count().where(F.col("count") > LARGE_GROUP).select("gram", F.lit(True).alias("large"))
    asked = (
        open_runs.join(large, "gram", "left")
        .groupBy("unit")
        .agg(F.collect_list(F.struct("gram", "start", "stop", F.coalesce("large", F.lit(False)).alias("large"))).alias("asked"))
    )
    slices = texts.select("unit", "text").join(asked, "unit").mapInArrow(_slices(windows), SLICE_FIELDS)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ledgerscope.llm.rows import whole_groups

        for table in whole_groups(batches, "gram"):
            known = table["slice"].is_null()
            covered = table.filter(known).drop_columns(["slice"])
            yield from covered.to_batches()
            open_slices = table.filter(table["slice"].is_valid())
            if open_slices.num_rows:
                yield resolve(open_slices.combine_chunks())

    compared = slices.repartition("gram").sortWithinPartitions("gram", "unit", "start").mapInArrow(compare, SPAN_FIELDS)
    spans = settled.where("gram is null").unionByName(compared)
    return spans.groupBy("unit").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def covered(spans: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Which symbols of the texts the spans cover; spans are one list of (start, stop) per text, or null."""
    row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()))
    start, stop = (x.to_numpy() + offsets[row] for x in spans.flatten().flatten())
    order = np.argsort(start)
    start, reach = start[order], np.maximum.accumulate(stop[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > reach[:-1]
    marks = np.zeros(int(offsets[-1]) + 1, np.int8)
    marks[start[new]] += 1
    marks[reach[np.append(new[1:], True)] if len(new) else []] -= 1
    return np.cumsum(marks, dtype=np.int8)[:-1] > 0
