"""Exact nearest vectors by inner product, block by block and dimension by dimension.

Queries and candidates are packed into blocks of bounded size, and every query
block meets every candidate block once.  Within a pair of blocks components lie
dimension by dimension.  Scores grow one slice of dimensions at a time, and
after each slice a candidate is dropped once even the largest score its
remaining mass allows stays below what the query's best candidates are sure of.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerscope.llm.rows import stored
from ledgerscope.session import ship_package

BLOCK_FIELDS = "block int, ids binary, width int, components binary"
LARGEST = float(1 << 62)


def _packer(scale: float, rows: int):
    """Vectors in blocks of at most ``rows``, as whole numbers, one line per dimension."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, rows):
                part = batch.slice(low, rows)
                sizes = pa.compute.list_value_length(part["vector"]).to_numpy()
                width = int(sizes.max(initial=0))
                matrix = np.zeros((part.num_rows, width))
                matrix[np.arange(width) < sizes[:, None]] = part["vector"].flatten().to_numpy()
                whole = np.clip(np.floor(matrix.T * scale), -LARGEST, LARGEST)
                yield pa.RecordBatch.from_pylist([
                    {"block": 0, "ids": part["id"].to_numpy().astype(np.int64).tobytes(), "width": width, "components": whole.tobytes()}
                ], pa.schema([("block", pa.int32()), ("ids", pa.binary()), ("width", pa.int32()), ("components", pa.binary())]))

    return pack


def search_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int, slice_width: int = 16) -> Iterator[np.ndarray]:
    """For each query, the candidates that can be among its ``k`` best; ``own`` marks its own row, or -1.

    Both arrays have one line per dimension.  The first slice is scored for
    all queries at once, later ones for surviving candidates only.
    """
    width = len(queries)
    cuts = [*range(0, width, slice_width), width]

    def mass(x: np.ndarray) -> list[np.ndarray]:
        squares = [np.square(x[a:b]).sum(0) for a, b in zip(cuts, cuts[1:])]
        return [np.sqrt(sum(squares[i + 1 :], np.zeros(x.shape[1]))) * (1 + 1e-9) for i in range(len(squares))]

    query_mass, candidate_mass = mass(queries), mass(candidates)
    first = queries[: cuts[1]].T @ candidates[: cuts[1]] if width else np.zeros((queries.shape[1], candidates.shape[1]))
    for q in range(queries.shape[1]):
        alive, score = np.arange(candidates.shape[1]), first[q]
        if own[q] >= 0:
            alive, score = np.delete(alive, own[q]), np.delete(score, own[q])
        for i in range(len(cuts) - 1):
            if i:
                score = score + queries[cuts[i] : cuts[i + 1], q] @ candidates[cuts[i] : cuts[i + 1], alive]
            if len(alive) <= k:
                continue
            slack = query_mass[i][q] * candidate_mass[i][alive]
            sure = np.partition(score - slack, len(alive) - k)[len(alive) - k]
            open_rows = score + slack >= sure
            if not open_rows.all():
                alive, score = alive[open_rows], score[open_rows]
        yield alive


def _searcher(k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[x], np.int64) for x in ("query_ids", "ids"))
                queries = np.frombuffer(row["query_components"]).reshape(row["query_width"], -1)
                candidates = np.frombuffer(row["components"]).reshape(row["width"], -1)
                width = min(len(queries), len(candidates))
                queries, candidates = queries[:width], candidates[:width]
                largest = np.sqrt(np.square(queries).sum(0).max(initial=0) * np.square(candidates).sum(0).max(initial=0))
                exact = largest < 1 << 52
                order = np.argsort(ids, kind="stable")
                at = np.minimum(np.searchsorted(ids[order], query_ids), len(ids) - 1)
                own = np.where(ids[order][at] == query_ids, order[at], -1)
                out = []
                every = (np.delete(np.arange(len(ids)), own[q] if own[q] >= 0 else []) for q in range(len(query_ids)))
                for q, alive in enumerate(search_block(queries, candidates, own, k) if exact else every):
                    if exact:
                        scores = (queries[:, q] @ candidates[:, alive]).astype(np.int64)
                    else:
                        totals = [sum(int(a) * int(b) for a, b in zip(queries[:, q], candidates[:, c])) for c in alive]
                        scores = np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in totals], np.int64)
                    best = np.lexsort((ids[alive], ~scores))[:k]
                    out.append(np.stack((np.full(len(best), query_ids[q]), ids[alive][best], scores[best])))
                found = np.concatenate(out, axis=1) if out else np.zeros((3, 0), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return search


def nearest_by_inner_product(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, block_rows: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, other than the query's own row.

    Components count as ``floor(scale * x)``, so scores are exact whole
    numbers.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores go to the smaller id, and a query with fewer than ``k`` other
    vectors gets all of them.

    Rows without an id, null vectors and vectors with a null or non-finite
    component take no part.  Shorter vectors count as zero in the dimensions they lack.  Of
    rows that share an id, one with the smallest vector is used.  Scores beyond 64 bits are
    returned as the nearest 64-bit number.
    """
    spark = vectors.sparkSession
    ship_package(spark)

    def blocks(df: DataFrame, purpose: str) -> DataFrame:
        column = F.col(vector_col).cast("array<double>")
        usable = df.select(F.col(id_col).cast("long").alias("id"), column.alias("vector")).where(
            "id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        )
        single = usable.groupBy("id").agg(F.min("vector").alias("vector"))
        count = max(1, -(-single.count() // block_rows))
        packed = stored(single.repartition(count).mapInArrow(_packer(scale, block_rows), BLOCK_FIELDS), purpose)
        return packed.withColumn("block", F.xxhash64("ids"))

    candidates = blocks(vectors, "candidates")
    asked = blocks(queries, "queries").select(
        F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("components").alias("query_components")
    )
    # Each query block is sent to each candidate block: blocks, not rows, are paired.
    places = candidates.select("block").distinct()
    pairs = places.join(asked).join(candidates, "block")
    found = pairs.select("query_ids", "query_width", "query_components", "ids", "width", "components").mapInArrow(
        _searcher(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings for every fiftieth vector id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, vectors.where("vec_id % 50 = 0"))
