"""Nearest vectors against a plain scan."""

from __future__ import annotations

import math
import random

from ledgerscope.llm.vector_search import nearest_by_inner_product, nearest_embeddings


def _plain(vectors: dict[int, list], queries, k: int, scale: float = 256.0) -> set[tuple]:
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in whole:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:k]
            out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    return out


def test_matches_a_plain_scan(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 0.2) for _ in range(40)] for i in range(300)}
    vectors |= {i: vectors[3] for i in range(300, 330)}
    vectors |= {400: None, 401: [1.0, None], 402: [float("nan")] * 40, 403: [float("inf")] * 40, 404: [], 405: [0.5], 406: [1e12] * 40, 407: [3e10] * 40}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(3)
    got = nearest_by_inner_product(df, df.where("vec_id % 10 = 0 or vec_id > 399"), k=5, block_rows=64)
    asked = [i for i in vectors if i % 10 == 0 or i > 399]
    top = (1 << 63) - 1
    expected = {(q, r, i, min(s, top)) for q, r, i, s in _plain(vectors, asked, 5)}
    assert {tuple(r) for r in got.collect()} == expected


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [2.0]), (None, [3.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in nearest_by_inner_product(df, df).collect()) == [(1, 1, 2, 131072), (2, 1, 1, 131072)]
    assert nearest_by_inner_product(df.limit(0), df.limit(0)).count() == 0


def test_embeddings(spark, medium_dir):
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()}
    assert {tuple(r) for r in nearest_embeddings(spark, medium_dir).collect()} == _plain(vectors, [i for i in vectors if i % 50 == 0], 5)
