"""The quality classifier, by accuracy on documents whose labels it never saw."""

from __future__ import annotations

import zlib

import numpy as np

from ledgerscope.llm import quality


def test_held_out_accuracy(spark, medium_dir):
    rows = quality.document_quality(spark, medium_dir).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out]
    good, bad = ([r.score for r in held if r.quality == k] for k in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.97
    assert np.mean([r.predicted == r.quality for r in held]) > 0.93


def test_isotonic_levels_never_fall():
    knots, levels = quality.isotonic(np.array([2.0, 2, 4, 1]), np.array([1.0, 0, 3, 1]), np.array([0.0, 1, 2, 3]))
    assert knots.tolist() == [0.5, 2, 3] and levels.tolist() == [0.25, 0.75, 1]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, "", 3), (None, "Some text.", 3), (4, "A A A " * 9000, 3)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (4, None), (None, 0)], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, labels).collect()} <= {0.5, 1.0}
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_documents(docs.limit(0), labels).count() == 0
    assert quality.keep_good(docs, quality.train_on(docs, labels)).columns == docs.columns
