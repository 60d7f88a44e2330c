"""Near-duplicate texts by an inverted join over MinHash signature coordinates.

Every text is posted under its (coordinate, value) pairs.  Two texts that agree
in ``threshold`` of the ``coordinates`` must share one of their rarest
``coordinates - threshold + 1`` pairs, so the other posts are skipped, and with
them the lists that common phrases fill.  Texts connected by the remaining
lists form groups.  Within a group collisions are counted by merging each text's
shortest lists; the longer ones are only asked about the texts found there.
Texts with a partner above the threshold are then read, and the pairs confirmed
on full shingle sets.

Equal sets are joined by hash beforehand, so copies never meet as pairs.  Large
groups are compared in blocks, and each comparison returns only enough links to
hold its members together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.arrays import SliceHashes, mix, text_buffer, words_of
from ledgerscope.llm.rows import Texts, by_size, number_texts, stored, whole_groups
from ledgerscope.operators.graph import component_stars
from ledgerscope.session import ship_package

SKETCH_FIELDS = "unit long, n_shingles long, low long, high long, signature array<int>"
BLOCKS = 12
BLOCK_ROWS = (64, 4096)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, and each text's offsets among them.

    Words are compared with A-Z in lower case; a text with fewer than ``size``
    words has its whole sequence as one shingle, and none without words.
    """
    words = words_of(*text_buffer(column), lower=True)
    counts = np.diff(words.offsets)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), shingles)
    start = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.offsets[:-1][row]
    hashes = SliceHashes(words.hashes).of(start, start + np.minimum(counts, size)[row])
    order = np.lexsort((hashes, row)) if len(counts) > 65536 else np.argsort(hashes)
    order = order[np.argsort(row[order].astype(np.uint16), kind="stable")] if len(counts) <= 65536 else order
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def _cell_shingles(part: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` of a whole cell, worked out over a few texts at a time: their words take many times the room of their shingles."""
    sets = [shingle_sets(batch["text"], size) for batch in by_size(part.select(["text"]).to_batches(), "text")]
    counts = np.concatenate([np.diff(offsets) for _, offsets in sets])
    return np.concatenate([hashes for hashes, _ in sets]), np.concatenate(([0], np.cumsum(counts)))


def _sketcher(size: int, coordinates: int):
    random = np.random.default_rng(20)
    factors = random.integers(0, 1 << 63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, coordinates, dtype=np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            hashes, offsets = shingle_sets(batch["text"], size)
            counts = np.diff(offsets)
            some = np.flatnonzero(counts)
            signature = np.zeros((len(some), coordinates), np.int32)
            low, high = np.zeros((2, len(counts)), np.int64)
            if len(some):
                first = offsets[some]
                for k in range(coordinates):
                    signature[:, k] = (np.minimum.reduceat(hashes * factors[k] + shifts[k], first) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                low[some] = np.add.reduceat(mix(hashes), first).view(np.int64)
                high[some] = np.add.reduceat(mix(hashes ^ np.uint64(0x5BF03635)), first).view(np.int64)
            lists = np.concatenate(([0], np.cumsum(counts > 0))) * coordinates
            yield pa.RecordBatch.from_arrays(
                [batch["unit"], pa.array(counts.astype(np.int64)), pa.array(low), pa.array(high), pa.ListArray.from_arrays(lists.astype(np.int32), signature.ravel())],
                ["unit", "n_shingles", "low", "high", "signature"],
            )

    return sketch


def _partners(signatures: np.ndarray, threshold: int) -> Iterator[tuple[int, np.ndarray]]:
    """Texts, each with the later ones that agree with it in ``threshold`` coordinates or more.

    A list holds the texts with one value in one coordinate.  Partners share one
    of a text's shortest lists, so only these are merged.
    """
    count, coordinates = signatures.shape
    lists = np.argsort(signatures, axis=0, kind="stable").T
    values = np.take_along_axis(signatures.T, lists, 1)
    ends = np.ones((coordinates, count), bool)
    ends[:, :-1] = values[:, 1:] != values[:, :-1]
    places = np.arange(count)
    stops = np.minimum.accumulate(np.where(ends, places + 1, count)[:, ::-1], 1)[:, ::-1]
    after, stop = np.zeros((2, coordinates, count), np.int64)
    np.put_along_axis(after, lists, np.broadcast_to(places + 1, lists.shape), 1)
    np.put_along_axis(stop, lists, stops, 1)
    later = stop - after
    merged = coordinates - threshold + 1
    for k in np.flatnonzero((later > 0).sum(0) >= threshold):
        by_length = np.argsort(later[:, k])
        collisions = np.bincount(np.concatenate([lists[c, after[c, k] : stop[c, k]] for c in by_length[:merged]]), minlength=count)
        found = np.flatnonzero(collisions)
        longer = by_length[merged:]
        total = collisions[found] + (signatures[np.ix_(found, longer)] == signatures[k, longer]).sum(1)
        if (total >= threshold).any():
            yield int(k), found[total >= threshold]


def _links(signatures: np.ndarray, hashes: np.ndarray, offsets: np.ndarray, threshold: int, percent: int) -> list[tuple[int, int]]:
    """Confirmed links that hold together every group of texts connected by links."""
    group = np.arange(len(signatures))
    vocabulary, codes = np.unique(hashes, return_inverse=True)
    sizes = np.diff(offsets)
    marks = np.zeros(len(vocabulary), np.int8)
    found = []
    for k, others in _partners(signatures, threshold):
        if not (group[others] != group[k]).any():
            continue
        own = codes[offsets[k] : offsets[k + 1]]
        marks[own] = 1
        shared = np.add.reduceat(marks[codes], offsets[:-1], dtype=np.int64)
        marks[own] = 0
        for other in others[100 * shared[others] >= percent * (sizes[k] + sizes[others] - shared[others])]:
            if group[other] != group[k]:
                group[group == group[other]] = group[k]
                found.append((k, int(other)))
    return found


def _cells(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Each cell's rows, in one chunk, and their signatures."""
    cells = table["cell"].to_numpy()
    bounds = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
    for low, high in zip(bounds[:-1], bounds[1:]):
        part = table.slice(low, high - low).combine_chunks()
        yield part, part["signature"].chunk(0).flatten().to_numpy().reshape(high - low, -1)


def _partnered(threshold: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that have a partner in their cell."""
        for table in whole_groups(batches, "cell"):
            for part, signatures in _cells(table):
                some = np.zeros(len(signatures), bool)
                for k, others in _partners(signatures, threshold):
                    some[k] = some[others] = True
                    if some.all():
                        break
                if some.any():
                    yield from part.select(["cell", "unit"]).filter(pa.array(some)).to_batches()

    return find


def _comparer(size: int, threshold: int, percent: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            links = []
            for part, signatures in _cells(table):
                hashes, offsets = _cell_shingles(part, size)
                units = part["unit"].to_numpy()
                links += [(units[a], units[b]) for a, b in _links(signatures, hashes, offsets, threshold, percent)]
            src, dst = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    return compare


def _groups(numbered: Texts, shingle: int, percent: int, coordinates: int, threshold: int) -> DataFrame:
    """The groups by unit; see :func:`near_duplicate_groups`."""
    ship_package(numbered.texts.sparkSession)
    sketches = stored(numbered.texts.select("unit", "text").mapInArrow(_sketcher(shingle, coordinates), SKETCH_FIELDS), "sketches")
    classes = sketches.where("n_shingles > 0").groupBy("low", "high").agg(F.min("unit").alias("first"))
    firsts = stored(sketches.join(classes.select(F.col("first").alias("unit")), "unit", "left_semi").select("unit", "signature"), "firsts")

    posts = firsts.select("unit", F.posexplode("signature").alias("coordinate", "value")).select(
        "unit", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value").cast("long") + (1 << 31)).alias("post")
    )
    lists = posts.groupBy("post").agg(F.count("*").alias("texts")).where("texts > 1")
    prefix = coordinates - threshold + 1
    kept_posts = stored(
        posts.join(lists, "post")
        .groupBy("unit")
        .agg(F.array_sort(F.collect_list(F.struct("texts", "post"))).alias("posts"))
        .select("unit", F.explode(F.expr(f"slice(posts, 1, greatest({prefix} - {coordinates} + size(posts), 0))")).alias("post"))
        .select("unit", "post.post"),
        "posts",
    )
    smallest = kept_posts.groupBy("post").agg(F.min("unit").alias("dst"), F.count("*").alias("texts")).where("texts > 1")
    stars = component_stars(kept_posts.join(smallest, "post").select(F.col("unit").alias("src"), "dst"))
    members = stars.select(F.col("node").alias("unit"), F.col("smaller").alias("group")).unionByName(
        stars.select(F.col("smaller").alias("unit"), F.col("smaller").alias("group")).distinct()
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("texts"))
    low, high = BLOCK_ROWS
    blocks = F.ceil(F.col("texts") / F.least(F.greatest(F.col("texts") / BLOCKS, F.lit(low)), F.lit(high))).cast("int")
    cells = (
        members.join(sizes, "group")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("unit"), F.col("blocks")).cast("int"))
        .select("unit", "group", "own", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
        .select("unit", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    partnered = (
        cells.join(firsts, "unit")
        .select("cell", "unit", "signature")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_partnered(threshold), "cell long, unit long")
    )
    asked = partnered.groupBy("unit").agg(F.collect_list("cell").alias("cells"))
    compared = (
        numbered.texts.join(asked, "unit")
        .join(firsts, "unit")
        .select(F.explode("cells").alias("cell"), "unit", "signature", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(_comparer(shingle, threshold, percent), "src long, dst long")
    )
    linked = component_stars(compared)
    of_class = classes.join(linked, classes["first"] == linked["node"], "left").select("low", "high", F.coalesce("smaller", "first").alias("component_id"))
    return (
        sketches.drop("signature")
        .join(of_class, ["low", "high"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("unit")))
        .select("unit", "n_shingles", "component_id", (F.col("unit") == F.col("component_id")).alias("kept"))
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, coordinates: int = 32, threshold: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts whose sets of ``shingle``-word shingles have at least ``percent`` % of their union in common.

    Returns ``id_col``, ``n_shingles`` (set size), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (the text is that smallest
    one).  With the default threshold a link at exactly 80 % is missed with a
    chance of about two in ten million, and closer ones far less often.

    Null texts and texts without words have an empty set and no links.  Rows
    without an id come last, rows that share an id are told apart by their
    text's hash, and rows equal in both share one result.
    """
    numbered = number_texts(docs, id_col, text_col)
    result = _groups(numbered, shingle, percent, coordinates, threshold)
    return numbered.restore(result, id_col, also="component_id").select(id_col, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 5, percent: int = 80, coordinates: int = 32, threshold: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id, and all columns.

    Texts without words have no duplicates but rows equal in id and text; of
    these one stays, whatever the text.  Rows without an id come last in a group.
    """
    numbered = number_texts(docs, id_col, text_col)
    # Looked up in a hash table, so that no task sorts, and holds, the texts.
    kept = _groups(numbered, shingle, percent, coordinates, threshold).where("kept").hint("shuffle_hash")
    return numbered.rows_of(docs, kept, "left_semi", id_col, text_col)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to at least 85 %, with one document of each to keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs, shingle=3, percent=85, threshold=15)
