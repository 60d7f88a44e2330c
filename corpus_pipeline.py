"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage takes a session, the documents left by the stage before and the
folder of tables, and returns a DataFrame.  All but the last return documents
with the columns they came with.

Every stage takes any table with ``doc_id`` and ``text``: null texts count as
empty ones, an empty table gives an empty one, and further columns stay.  Rows
without an id, and rows that share one, are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import near_duplicates, packing, quality, secret_scan, templates
from ledgerscope.session import new_work_dir

REDACTED = "[secret]"


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects; equal texts share their fate."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train_on(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to at least 80 %, that with the smallest id.

    Rows equal in id and text count as one; other texts without words all stay.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names or numbers; repeated clean rows all stay."""
    return templates.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts, and bring ``n_chars`` up to date; every row stays, and null texts stay null."""
    cleaned = secret_scan.find_secrets(docs, secret_scan.ratio_from(docs), redact=REDACTED)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and place them in sequences of 1024 tokens; every row is packed, a text without words as its end mark."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality classifier", keep_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
