"""The corpus pipeline, stage by stage, on a small table."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, medium_dir):
    start = docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium_dir).checkpoint()
        assert docs.schema == start.schema
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {k for k, v in labels.items() if v == 1}
    assert len(good & left[0]) >= 0.97 * len(good) and len(left[0] - good & labels.keys()) <= 3
    assert left[0] > left[1] > left[2] == left[3]
    assert docs.where("text rlike 'AKIA[A-Z0-9]{16}|[0-9a-f]{24}'").count() == 0
    packed = corpus_pipeline.pack(spark, docs, medium_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == left[3]


def _odd_documents(spark):
    """Documents made up for the test: nulls, empty and repeated rows, one very long text, and columns named like inner ones."""
    text = " ".join(f"the {a} of the {b} was seen near the {c}" for a, b, c in zip("abcdefgh", "ijklmnop", "qrstuvwx"))
    rows = [(1, text), (1, text), (1, None), (2, text), (None, text), (None, None), (None, None), (3, ""), (4, " \n "), (5, None), (6, text * 3000), (7, "\u0000 \U0001f600 " + " " * 2_000_000)]
    return spark.createDataFrame([(*r, 7, "u", "s") for r in rows], "doc_id long, text string, n_chars long, unit string, secrets string")


def test_every_stage_takes_odd_tables(spark, medium_dir):
    docs = _odd_documents(spark)
    given = [(r.doc_id, r.text) for r in docs.collect()]
    stages = dict(corpus_pipeline.STAGES)
    left = {}
    for name, stage in stages.items():
        assert stage(spark, docs.limit(0), medium_dir).count() == 0
        result = stage(spark, docs, medium_dir)
        if name != "best-fit packing":
            assert result.schema == docs.schema
            left[name] = [(r.doc_id, r.text) for r in result.collect()]
            assert all((r.unit, r.secrets) == ("u", "s") for r in result.collect())
    assert set(left["quality classifier"]) <= set(given)
    once = left["near-duplicate removal"]
    assert len(once) == len(set(once)) == len(set(given)) - 3  # three more rows hold the first text, one of them over and over
    assert Counter(left["benchmark decontamination"]) == Counter(left["secret redaction"]) == Counter(given)
    packed = corpus_pipeline.pack(spark, docs, medium_dir).where("piece = 0").collect()
    assert Counter(r.doc_id for r in packed) == Counter(doc_id for doc_id, _ in given)
