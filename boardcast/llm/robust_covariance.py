"""Minimum covariance determinant (MCD) estimation for many groups of any size.

The estimate is the mean and covariance of the fixed-fraction subset of a group's vectors whose
covariance has the smallest determinant. It is found by concentration steps (Rousseeuw and Van
Driessen, 1999): keep the vectors closest to the current estimate and refit, which lowers the
determinant.

Each step is one pass over all vectors. Tasks pre-aggregate moments into narrow distance bins, so
only a bounded number of bins per group is shuffled to a single task. The bin at the support cutoff
gets a fractional weight. A fixed variance is added to every dimension as regularization, because
some statistics have the same value for most documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardcast.llm.arrays import flag_run_starts, dense_ranks
from boardcast.llm.texts import build_list_array, bind_group_function
from boardcast.operators.joins import lookup_join
from boardcast.sources.steps import MaterializedStep

# A squared distance d falls into bin floor(BINS_PER_LOG * ln(1 + d)).
BINS_PER_LOG = 64
ESTIMATE_SCHEMA = "group string, size double, center array<double>, whitening array<double>, log_det double"


@dataclass(frozen=True)
class CovarianceSettings:
    """Settings for the MCD estimator.

    ``support`` is the fraction of vectors kept. Iteration stops when no group's log determinant
    decreases by at least ``tolerance``.
    """

    least_deviations: tuple[float, ...]
    support: float = 0.75
    inlier_share: float = 0.975
    tolerance: float = 0.01
    most_steps: int = 30


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    return sum(
        math.exp(
            (shape + term) * math.log(half_value)
            - half_value
            - math.lgamma(shape + term + 1)
        )
        for term in range(int(value) + 100)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF by bisection.

    The result is the squared distance that encloses ``probability`` of a normal distribution.
    """
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, given ``center`` and ``whitening``."""
    centered = [
        F.col("vector")[axis] - F.col("center")[axis] for axis in range(dimensions)
    ]
    return sum(
        sum(
            F.col("whitening")[row * dimensions + axis] * centered[axis]
            for axis in range(row + 1)
        )
        ** 2
        for row in range(dimensions)
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _compute_binned_moments(batches):
    """Sum the outer products of (1, vector) with itself per group and bin."""
    for batch in filter(len, batches):
        group_ids = batch["group"].dictionary_encode().indices.to_numpy()
        group_bin_ids = dense_ranks([group_ids, batch["bin"].to_numpy()])
        order = np.argsort(group_bin_ids)
        run_starts = np.flatnonzero(flag_run_starts(group_bin_ids[order]))
        points = np.insert(_to_matrix(batch["vector"])[order], 0, 1.0, axis=1)
        sums = np.add.reduceat(points[:, :, None] * points[:, None, :], run_starts)
        moments = build_list_array(
            np.arange(len(run_starts) + 1) * sums[0].size, sums.ravel()
        )
        yield batch.select(["group", "bin"]).take(order[run_starts]).append_column(
            "moments", moments
        )


def _estimate_from_moments(
    settings: CovarianceSettings, factor: float, last_bin: float | None, bins: pa.Table
):
    """Fit one group on its support fraction, extended to all bins up to ``last_bin`` if given."""
    bins = bins.sort_by("bin")
    width = len(settings.least_deviations) + 1
    moments = _to_matrix(bins["moments"].combine_chunks())
    counts = moments[:, 0]
    support_size = math.ceil(settings.support * counts.sum())
    if last_bin is not None:
        support_size = max(
            support_size, counts[bins["bin"].to_numpy() <= last_bin].sum()
        )
    bin_weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
    means = (bin_weights @ moments).reshape(width, width) / support_size
    center = means[0, 1:]
    covariance = factor * (means[1:, 1:] - np.outer(center, center))
    cholesky = np.linalg.cholesky(
        covariance + np.diag(np.square(settings.least_deviations))
    )
    return pa.table(
        {
            "group": bins["group"][:1],
            "size": [counts.sum()],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky).ravel()],
            "log_det": [2 * np.log(np.diag(cholesky)).sum()],
        }
    )


def _update_estimates(
    vectors: DataFrame,
    estimates: DataFrame,
    settings: CovarianceSettings,
    reweight: bool = False,
) -> DataFrame:
    dimensions = len(settings.least_deviations)
    fraction = settings.inlier_share if reweight else settings.support
    cutoff = chi_square_quantile(fraction, dimensions)
    # Consistency correction: truncating a normal distribution shrinks its variance by this factor.
    factor = fraction / chi_square_cdf(cutoff, dimensions + 2)
    last_bin = BINS_PER_LOG * math.log1p(cutoff) if reweight else None
    bin_col = F.floor(
        BINS_PER_LOG * F.log1p(squared_mahalanobis_distance(dimensions))
    ).alias("bin")
    moment_sums = [F.sum(F.col("moments")[i]) for i in range((dimensions + 1) ** 2)]
    return (
        lookup_join(vectors, estimates, "group", "inner")
        .select("group", bin_col, "vector")
        .mapInArrow(
            _compute_binned_moments, "group string, bin long, moments array<double>"
        )
        .groupBy("group", "bin")
        .agg(F.array(moment_sums).alias("moments"))
        .groupBy("group")
        .applyInArrow(
            bind_group_function(_estimate_from_moments, settings, factor, last_bin),
            ESTIMATE_SCHEMA,
        )
    )


def _compute_initial_estimates(
    vectors: DataFrame, settings: CovarianceSettings
) -> DataFrame:
    """Initialize from outlier-robust medians and interquartile ranges, assuming no correlation."""
    axes = range(len(settings.least_deviations))
    quartiles = [
        F.percentile_approx(F.col("vector")[axis], [0.25, 0.5, 0.75]) for axis in axes
    ]
    scales = [
        1 / F.hypot((quartile[2] - quartile[0]) / 1.349, F.lit(min_stddev))
        for quartile, min_stddev in zip(quartiles, settings.least_deviations)
    ]
    diagonal = [
        scales[row] if row == axis else F.lit(0.0) for row in axes for axis in axes
    ]
    return vectors.groupBy("group").agg(
        F.array([quartile[1] for quartile in quartiles]).alias("center"),
        F.array(diagonal).alias("whitening"),
        F.lit(math.inf).alias("log_det"),
    )


def fit_robust_estimates(vectors: DataFrame, settings: CovarianceSettings) -> DataFrame:
    """Fit an MCD estimate for each ``group`` and return one ``ESTIMATE_SCHEMA`` row per group.

    ``vectors`` should be materialized, with a ``group`` column and a finite ``vector`` column.
    After the concentration steps, a reweighting step refits on all inliers, which improves
    precision without reducing robustness.
    """
    current = MaterializedStep(_compute_initial_estimates(vectors, settings))
    for _ in range(settings.most_steps):
        previous_log_dets = current.rows.select(
            "group", F.col("log_det").alias("before")
        )
        updated = _update_estimates(vectors, current.rows, settings).join(
            previous_log_dets, "group"
        )
        previous = current
        current = MaterializedStep(
            updated, fall=F.max(F.col("before") - F.col("log_det"))
        )
        previous.drop()
        if (current.totals["fall"] or 0) < settings.tolerance:
            break
    final = MaterializedStep(
        _update_estimates(vectors, current.rows, settings, reweight=True)
    )
    current.drop()
    return final.rows
