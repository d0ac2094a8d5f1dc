"""A quality score for every text: kernel ridge regression on text statistics.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics, so the regression is linear in them. Each partition sums its part
of the normal equations, Spark adds the parts, and only the finished sums
(fixed in size) reach the driver. Isotonic calibration turns the regression's
value into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kwlake.llm.text_stats import shape_features, text_counts

KERNEL_FEATURES = 192
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000
# One in this many training texts calibrates the score instead of fitting it.
CALIBRATION_SHARE = 4


@dataclass(frozen=True)
class KernelMap:
    """cos(standardised statistics x frequencies + phases), and a constant."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Far outliers count as five deviations, so that they stay near the data.
        standard = np.clip((statistics - self.mean) / self.scale, -5, 5)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(waves), 1))])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def text_statistics(text: Column | str) -> Column:
    """The classifier's inputs, an array of doubles computed from the whole text alone."""
    counts = text_counts(text)
    return F.transform(F.array(counts), lambda c: F.array(*[v.cast("double") for v in shape_features(c).values()]))[0]


def _normal_equations(kernel: KernelMap):
    size, width = len(kernel.phases) + 1, len(kernel.mean)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size + 1))
        for batch in batches:
            x = kernel(_matrix(batch.column("statistics"), width))
            sums[:, :size] += x.T @ x
            sums[:, size] += x.T @ batch.column("label").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(list(sums), pa.list_(pa.float64()))], names=["line", "sums"])

    return add_up


def _scores(kernel: KernelMap, weights: np.ndarray, knots: np.ndarray | None = None, levels: np.ndarray | None = None) -> Column:
    width = len(kernel.mean)

    def score(statistics: pa.Array) -> pa.Array:
        value = kernel(_matrix(statistics, width)) @ weights
        return pa.array(value if knots is None else np.interp(value, knots, levels), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()


def isotonic(values: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function nearest to positives / totals, as points to interpolate.

    ``values`` must rise. Neighbouring steps that fall are pooled; one positive
    and one negative text are added overall, so no level is quite 0 or 1.
    """
    pools: list[list[float]] = []
    share = positives.sum() / totals.sum()
    for value, positive, total in zip(values, positives, totals):
        pools.append([value * total, positive, total])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    summed = np.array(pools)
    return summed[:, 0] / summed[:, 2], (summed[:, 1] + share) / (summed[:, 2] + 1)


def fit_classifier(labelled: DataFrame, seed: int = 7) -> Column:
    """Fit on all rows of (doc_id, statistics array, label 0.0/1.0); returns a function from statistics to score.

    Without rows, every text scores 0.5.
    """
    width = F.size("statistics")
    entry = F.posexplode("statistics").alias("at", "value")
    moments = labelled.filter(width > 0).select(entry).groupBy("at").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation")).orderBy("at").collect()
    if not moments:
        return lambda statistics: F.lit(0.5)
    random = np.random.default_rng(seed)
    kernel = KernelMap(
        np.array([m["mean"] for m in moments]),
        np.array([max(m["deviation"], 1e-6) for m in moments]),
        random.normal(size=(len(moments), KERNEL_FEATURES)) / KERNEL_WIDTH,
        random.uniform(0, 2 * np.pi, KERNEL_FEATURES),
    )
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION_SHARE)) == 0
    parts = labelled.filter(~calibrates).select("statistics", "label").mapInArrow(_normal_equations(kernel), "line int, sums array<double>")
    entries = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(KERNEL_FEATURES + 2)]
    sums = np.array([row[1:] for row in parts.groupBy("line").agg(*entries).orderBy("line").collect()], dtype=float)
    if not len(sums):
        return lambda statistics: F.lit(0.5)
    rows = max(sums[-1, -2], 1.0)
    weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows * np.eye(len(sums)) / KERNEL_FEATURES, sums[:, -1])
    raw = _scores(kernel, weights)
    step = F.round(F.col("raw") * CALIBRATION_BINS).cast("int")
    bins = (
        labelled.filter(calibrates).select(raw("statistics").alias("raw"), "label")
        .select(F.greatest(F.lit(-CALIBRATION_BINS), F.least(F.lit(2 * CALIBRATION_BINS), step)).alias("bin"), "label")
        .groupBy("bin").agg(F.sum("label").alias("positives"), F.count(F.lit(1)).alias("total")).orderBy("bin").collect()
    )
    if not bins:
        return _scores(kernel, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    knots, levels = isotonic(*(np.array([row[i] for row in bins], dtype=float) for i in range(3)))
    return _scores(kernel, weights, knots / CALIBRATION_BINS, levels)
