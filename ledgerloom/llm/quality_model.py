"""Quality scores of texts: kernel ridge regression on text statistics, calibrated.

Random Fourier features turn statistics into a few hundred cosines whose inner
products approximate a Gaussian kernel, so that a linear fit in them is a smooth
nonlinear one. Each partition of the labelled texts sums its part of the normal
equations; the driver solves their total. An isotonic regression on labelled
texts that the fit has not seen turns the result into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.quality_rules import examples
from ledgerloom.llm.scratch import saved
from ledgerloom.llm.text_stats import shares, with_counts

# The fit uses at most so many labelled texts, those with the smallest hashes.
MAX_EXAMPLES = 50_000
FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SUMS = 16


class FourierFeatures:
    """Cosine features of standardized statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.mean, self.scale = mean, np.where(deviation > 0, deviation, 1.0)
        self.directions = random.normal(0, 1 / KERNEL_WIDTH, (len(mean), FEATURES))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -8, 8)
        cosines = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases)
        return np.hstack([cosines, np.ones((len(x), 1))])


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch[n].to_numpy(zero_copy_only=False) for n in names]).astype(float)


def _fit_ridge(train: DataFrame, names: list[str], features: FourierFeatures) -> np.ndarray:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = features(_matrix(batch, names))
            total += z.T @ np.column_stack([z, batch["_label"].to_numpy(zero_copy_only=False)])
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    parts = train.repartition(SUMS).mapInArrow(add_up, "total binary").collect()
    total = sum(np.frombuffer(p.total).reshape(FEATURES + 1, FEATURES + 2) for p in parts)
    ridge = RIDGE * max(total[-1, -2], 1.0) * np.eye(FEATURES + 1)
    ridge[-1, -1] = 1e-9
    return np.linalg.solve(total[:, :-1] + ridge, total[:, -1])


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, calibrate_on: Column,
                  doc_id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Returns ``doc_id`` and ``score`` (0 to 1, higher: label 1 is likelier) for each row of ``docs``.

    ``learn_from`` and ``calibrate_on`` are conditions on ``doc_id`` that choose
    the labelled rows for the fit and for the calibration. Null and empty texts
    are scored like any other, by statistics that are all zero. Without labelled
    rows every score is 0.5.
    """
    counted = saved(with_counts(docs.select(doc_id, text), text).drop(text))
    names = list(shares())
    known = saved(examples(counted.filter(learn_from | calibrate_on), labels, doc_id, label, MAX_EXAMPLES))
    train, check = known.filter(learn_from), known.filter(calibrate_on)
    moments = train.agg(*(f(n) for f in (F.avg, F.stddev_pop) for n in names)).first()
    if moments[0] is None or not check.take(1):
        return counted.select(doc_id, F.lit(0.5).alias("score"))
    features = FourierFeatures(np.array(moments[:len(names)]), np.array(moments[len(names):]))
    weights = _fit_ridge(train, names, features)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = features(_matrix(batch, names)) @ weights
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(raw)], ["id", "label", "raw"])

    def raw_scores(rows: DataFrame, known_label: Column) -> DataFrame:
        kind = docs.schema[doc_id].dataType.simpleString()
        return (rows.select(F.col(doc_id).alias("_id"), known_label.cast("double").alias("_label"), *names)
                .mapInArrow(apply, f"id {kind}, label double, raw double"))

    fitted = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw_scores(check, F.col("_label")))
    at, value = fitted.boundaries.toArray(), fitted.predictions.toArray()

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch["raw"].to_numpy()
            # A small share of the raw score keeps the order inside the calibration's steps.
            score = 0.98 * np.interp(raw, at, value) + 0.02 * np.clip(raw, 0, 1)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.clip(score, 0, 1))], ["id", "score"])

    every = counted.select(doc_id, *(c.alias(n) for n, c in shares().items()))
    kind = docs.schema[doc_id].dataType.simpleString()
    return (raw_scores(every, F.lit(None)).mapInArrow(calibrate, f"id {kind}, score double")
            .withColumnRenamed("id", doc_id))
