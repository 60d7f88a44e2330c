"""A quality classifier over document statistics.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model.  Its normal equations are summed per partition and solved once;
isotonic regression on held-out folds turns ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.arrays import text_buffer, words_of
from ledgerscope.llm.rows import by_size, stored
from ledgerscope.session import ship_package

FOLDS = 4
BINS = 400
PARTITION_ROWS = 10_000


def _classes() -> np.ndarray:
    """Byte classes: lower case, upper case, digit, sentence mark, other ASCII mark, white space, beyond ASCII."""
    kinds = np.full(256, 4)
    for kind, characters in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-")):
        kinds[[ord(c) for c in characters]] = kind
    kinds[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 5
    kinds[128:] = 6
    return kinds


CLASSES = _classes()


def text_statistics(column: pa.Array) -> np.ndarray:
    """One line of statistics per text: sizes, character classes, word lengths and repetition."""
    data, offsets = text_buffer(column)
    words = words_of(data, offsets, lower=True)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    texts, size = len(column), np.diff(offsets)
    row = np.repeat(np.arange(texts), np.diff(words.offsets))
    count = np.diff(words.offsets)
    per_byte, per_word = 1 / np.maximum(size, 1), 1 / np.maximum(count, 1)

    def total(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int32 if len(flags) < 1 << 31 else np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[bounds])

    kinds = CLASSES.astype(np.uint8)[data]
    shares = [total(kinds == k, offsets) * per_byte for k in range(7)]
    length = words.ends - words.starts
    mean = np.bincount(row, length, texts) * per_word
    spread = np.sqrt(np.maximum(np.bincount(row, np.square(length.astype(float)), texts) * per_word - mean**2, 0))
    again = np.zeros(len(row), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((words.hashes, row))
    new = np.ones(len(row), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (row[order][1:] != row[order][:-1])
    different = np.bincount(row[order][new], minlength=texts)
    lines = total(data == 0x0A, offsets) + 1
    return np.stack(
        [
            np.log1p(size), np.log1p(count), *shares, mean, spread, total(length == 1, words.offsets) * per_word,
            total(again, words.offsets) * per_word, different * per_word, np.log1p(different), np.log1p(count / lines),
        ],
        axis=1,
    )


def with_statistics(docs: DataFrame, keep: list[Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and ``statistics``, an array of numbers, of every row."""
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    names = rows.columns[:-1]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "_text"):
            values = text_statistics(batch["_text"])
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), lists], [*names, "statistics"])

    return rows.mapInArrow(measure, rows.drop("_text").withColumn("statistics", F.lit(None).cast("array<double>")).schema)


class Model(NamedTuple):
    """Everything a task needs to score statistics; its size does not depend on the data."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, after a constant."""
        waves = np.cos((statistics - self.mean) / self.scale @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate((np.ones((len(waves), 1)), waves), axis=1)

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Chance of label 1: the isotonic levels, joined by straight lines so that ranks stay apart."""
        if len(self.levels) == 1:
            return np.full(len(statistics), self.levels[0])
        return np.interp(self.features(statistics) @ self.weights, self.knots, self.levels)


def isotonic(totals: np.ndarray, positives: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of positives never falls; returns each pool's mean place and share."""
    pools: list[list[float]] = []
    for total, positive, place in zip(totals, positives, at):
        pools.append([total, positive, place * total])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    pools_array = np.array(pools)
    return pools_array[:, 2] / pools_array[:, 0], pools_array[:, 1] / pools_array[:, 0]


def train(samples: DataFrame, most_rows: int = 200_000, waves: int = 256, ridge: float = 1e-3, seed: int = 4) -> Model:
    """Fit on ``statistics`` and ``label`` (0 or 1) of labelled rows, told apart by ``doc_id``.

    Of more than ``most_rows`` samples, about that many are used, chosen by a
    hash of their id, so that copies of a text are thinned out alike; this bounds the number of partitions whose sums
    reach the driver.  Rows without a label are left out.  If only one label
    occurs, or none, every score is the share of label 1, or one half.
    """
    labelled = samples.where("label in (0, 1)").select("doc_id", "statistics", F.col("label").cast("double").alias("label"))
    count = labelled.count()
    share = int(min(1.0, most_rows / max(count, 1)) * 1_000_000)
    # Copies share a fold, so that no model is calibrated on texts it has learnt.
    fold = F.pmod(F.shiftright(F.xxhash64("statistics"), 24), F.lit(FOLDS)).cast("int")
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).drop("doc_id").withColumn("fold", fold)
    parts = max(1, -(-min(count, most_rows) // PARTITION_ROWS))
    chosen = stored(chosen.repartition(parts), "samples")

    first = chosen.select(F.size("statistics").alias("n")).first()
    width = first.n if first else 1
    moments = chosen.select(*[F.struct(F.avg(F.col("statistics")[i]), F.stddev_pop(F.col("statistics")[i])) for i in range(width)]).first() if first else [(0, 1)]
    mean, scale = np.array([[x or 0.0 for x in pair] for pair in moments]).T
    random = np.random.default_rng(seed)
    model = Model(
        mean, np.where(scale > 0, scale, 1), random.normal(0, 1 / np.sqrt(2 * width), (width, waves)), random.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.zeros(1)
    )

    def equations(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of this partition by fold: features with features, and features with labels."""
        sums = np.zeros((FOLDS, waves + 1, waves + 2))
        for batch in batches:
            features = model.features(batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1))
            labels, folds = batch["label"].to_numpy(), batch["fold"].to_numpy()
            for fold in range(FOLDS):
                own = features[folds == fold]
                sums[fold] += own.T @ np.column_stack((own, labels[folds == fold]))
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    sums = np.zeros((FOLDS, waves + 1, waves + 2))
    for row in chosen.mapInArrow(equations, "sums binary").toLocalIterator():
        sums += np.frombuffer(row.sums).reshape(sums.shape)
    total = sums.sum(0)
    rows, positives = total[0, 0], total[0, -1]
    if not 0 < positives < rows:
        return model._replace(levels=np.array([positives / rows if rows else 0.5]))

    def solve(part: np.ndarray) -> np.ndarray:
        penalty = ridge * part[0, 0] * np.eye(waves + 1)
        penalty[0, 0] = 0
        return np.linalg.solve(part[:, :-1] + penalty, part[:, -1])

    by_fold = np.stack([solve(total - sums[fold]) for fold in range(FOLDS)])

    def calibrate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Labels by bin of the score that the other folds' model gives."""
        totals = np.zeros((2, BINS))
        for batch in batches:
            features = model.features(batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1))
            scores = (features * by_fold[batch["fold"].to_numpy()]).sum(1)
            bins = np.clip((scores + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
            totals += [np.bincount(bins, minlength=BINS), np.bincount(bins, batch["label"].to_numpy(), BINS)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), *(pa.array(x) for x in totals)], ["bin", "n", "positive"])

    binned = chosen.mapInArrow(calibrate, "bin long, n double, positive double").groupBy("bin").agg(F.sum("n"), F.sum("positive")).where("`sum(n)` > 0").orderBy("bin").collect()
    places, totals, positive = np.array(binned, float).T
    knots, levels = isotonic(totals, positive, (places + 0.5) * 2 / BINS - 0.5)
    return model._replace(weights=solve(total), knots=knots, levels=levels)


def score(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` with ``score`` in place of ``statistics``."""
    names = [x for x in rows.columns if x != "statistics"]

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), pa.array(model.scores(values))], [*names, "score"])

    return rows.mapInArrow(predict, rows.drop("statistics").withColumn("score", F.lit(0.0)).schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for evaluation; never true without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out`` and ``score``, from 0 to 1, the chance of label 1, of every row.

    Labels of held-out documents are not read.  Of a document with several
    labels the mean counts, rounded.  Null texts count as empty ones, and both
    are scored like any other text.
    """
    ship_package(docs.sparkSession)
    measured = stored(with_statistics(docs, [F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out")], text_col), "statistics")
    known = labels.where(~held_out(id_col)).groupBy(F.col(id_col).alias("doc_id")).agg(F.round(F.avg(label_col)).alias("label"))
    samples = measured.where(~F.col("held_out")).join(known, "doc_id").select("doc_id", "statistics", "label")
    return score(measured, train(samples)).withColumnRenamed("doc_id", id_col)


def train_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text") -> Model:
    """A model from the texts of all labelled documents.

    Rows without an id have no label.  Rows that share one all get its label,
    the rounded mean where it has several.  Null texts count as empty ones.
    Without any labelled text every score is one half.
    """
    ship_package(docs.sparkSession)
    known = labels.groupBy(F.col(id_col).alias("doc_id")).agg(F.round(F.avg(label_col)).alias("label"))
    # Statistics of all texts are cheaper to join with the labels than the texts themselves.
    measured = with_statistics(docs, [F.col(id_col).alias("doc_id")], text_col)
    return train(stored(measured.join(known, "doc_id").select("doc_id", "statistics", "label"), "labelled"))


def keep_good(docs: DataFrame, model: Model, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, with all their columns.

    Null texts are judged as empty ones, and equal texts alike.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col):
            yield batch.filter(pa.array(model.scores(text_statistics(batch[text_col])) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is at least 0.7."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs, labels).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
