"""Minimum-covariance-determinant estimates for many groups of vectors (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) replaces an estimate with the mean and covariance of its nearest rows, which lowers
the determinant. Each step is a single aggregation over all rows: tasks sum moments in narrow distance bins, and
each group's nearest bins give its next estimate. A group's rows are never collected in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    expr,
    floor,
    log1p,
    pmod,
    xxhash64,
)

from stagelake.llm.grouping import join_lookup
from stagelake.operators.ranking import top_n_per_group
from stagelake.sources.scratch import materialize

INIT_SAMPLE_ROWS = 250

_RANDOM_STARTS = 5
_INIT_STEPS = 6
# Squared distances within a bin differ by about 2.5%.
_BINS_PER_LOG_UNIT = 40
_REWEIGHTING_LEVEL = 0.975

_ESTIMATE_TYPE = "struct<center: array<double>, whitener: array<double>>"
_FIT_SCHEMA = f"cohort string, n bigint, log_det double, settled boolean, raw {_ESTIMATE_TYPE}, fit {_ESTIMATE_TYPE}"


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shapes = (dof / 2 + term for term in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
        for shape in shapes
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(estimate_col: str, dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column under the estimate in ``estimate_col``."""
    deviations = [
        f"(vector[{j}] - {estimate_col}.center[{j}])" for j in range(dimensions)
    ]
    whitened = (
        " + ".join(
            f"{estimate_col}.whitener[{i * dimensions + j}] * {deviations[j]}"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


@dataclass(frozen=True)
class _MomentEstimator:
    """Computes estimates from moment matrices: sums of ``v v^T``, where each vector ``v`` has a 1 prepended."""

    resolution: np.ndarray
    support: float
    tolerance: float
    raw_scale: float
    reweighted_scale: float
    reweighting_limit: float

    def estimate(
        self, moments: np.ndarray, scale: float
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the center, the inverse Cholesky factor of the covariance, and the log determinant."""
        center = moments[0, 1:] / moments[0, 0]
        scatter = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
        factor = np.linalg.cholesky(scale * scatter + np.diag(self.resolution**2))
        return center, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())

    def concentrate(
        self, bin_moments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Estimate from the nearest rows, given bins sorted by distance. The cutoff bin may get a partial weight."""
        sizes = bin_moments[:, 0, 0]
        support_size = math.ceil(self.support * sizes.sum())
        weights = np.clip((support_size - (np.cumsum(sizes) - sizes)) / sizes, 0, 1)
        return self.estimate(np.tensordot(weights, bin_moments, 1), self.raw_scale)

    def start(self, sample: pa.Table) -> pa.Table:
        """Return the best initial estimate for a sample, starting from its median and from random subsets."""
        vectors = np.array(sample.sort_by("n")["vector"].to_pylist())
        augmented = np.insert(vectors, 0, 1, axis=1)
        moments = augmented[:, :, None] * augmented[:, None, :]
        rng = np.random.default_rng(0)
        subsets = rng.integers(len(vectors), size=(_RANDOM_STARTS, augmented.shape[1]))
        guesses = [self.estimate(moments[subset].sum(axis=0), 1) for subset in subsets]
        results = []
        for center, whitener, log_det in [
            (np.median(vectors, axis=0), np.diag(1 / self.resolution), 0),
            *guesses,
        ]:
            for _ in range(_INIT_STEPS):
                distances = (((vectors - center) @ whitener.T) ** 2).sum(axis=1)
                center, whitener, log_det = self.concentrate(
                    moments[np.argsort(distances, kind="stable")]
                )
            results.append((center, whitener, log_det))
        best = min(results, key=lambda result: result[2])
        return _build_fit_row(
            sample["cohort"][0].as_py(), len(vectors), math.inf, False, best, best
        )

    def step(self, bins: pa.Table) -> pa.Table:
        """Run one concentration step over all rows of a group and compute the reweighted estimate."""
        bins = bins.sort_by("shell")
        size = len(self.resolution) + 1
        rows, columns = np.triu_indices(size)
        moments = np.zeros((len(bins), size, size))
        sums = (
            bins["moments"].combine_chunks().flatten().to_numpy().reshape(len(bins), -1)
        )
        moments[:, rows, columns] = moments[:, columns, rows] = sums
        raw = self.concentrate(moments)
        cutoff = np.searchsorted(
            bins["shell"].to_numpy(),
            _BINS_PER_LOG_UNIT * math.log1p(self.reweighting_limit),
        )
        fit = self.estimate(
            moments[: max(cutoff, 1)].sum(axis=0), self.reweighted_scale
        )
        converged = bins["log_det"][0].as_py() - raw[2] < self.tolerance
        return _build_fit_row(
            bins["cohort"][0].as_py(),
            int(sums[:, 0].sum()),
            raw[2],
            converged,
            raw,
            fit,
        )


def _build_fit_row(
    cohort: str, n: int, log_det: float, converged: bool, *estimates: tuple
) -> pa.Table:
    raw, fit = (
        {"center": center.tolist(), "whitener": whitener.ravel().tolist()}
        for center, whitener, _ in estimates
    )
    return pa.Table.from_pylist(
        [dict(cohort=cohort, n=n, log_det=log_det, settled=converged, raw=raw, fit=fit)]
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the factor that corrects the covariance of a normal sample truncated to its central ``fraction``."""
    return fraction / chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


def _sample_initial_rows(vectors: DataFrame, sample_size: int) -> DataFrame:
    """Return a numbered sample of each cohort. Rows are prefiltered by hash to keep the shuffle small."""
    row_hash = xxhash64("vector")
    sizes = materialize(
        vectors.groupBy("cohort").agg(approx_count_distinct(row_hash).alias("size"))
    )
    sampled = join_lookup(vectors, sizes, "cohort", spread=["vector"]).filter(
        pmod(row_hash, "size") < sample_size
    )
    return top_n_per_group(sampled, ["cohort"], [row_hash], sample_size)


def fit_robust_covariances(
    vectors: DataFrame,
    resolution: Sequence[float],
    support: float = 0.75,
    tolerance: float = 0.005,
    max_steps: int = 30,
    init_sample_rows: int = INIT_SAMPLE_ROWS,
) -> DataFrame:
    """Fit a robust center and covariance for each cohort; return ``cohort``, ``n`` and ``fit``.

    ``vectors`` is a materialized DataFrame with ``cohort`` (a string) and ``vector`` columns. The raw estimate
    uses the fraction ``support`` of a cohort's rows, and is then reweighted using all inliers. Steps over all
    rows run until the log determinant decreases by less than ``tolerance``, or for ``max_steps``. A sample of
    at most ``init_sample_rows`` rows per cohort is used only for initialization.

    ``resolution`` gives a negligible standard deviation for each coordinate. Its square is added to the
    variance, so that a nearly constant coordinate does not make the covariance singular.
    """
    dimensions = len(resolution)
    estimator = _MomentEstimator(
        resolution=np.array(resolution),
        support=support,
        tolerance=tolerance,
        raw_scale=_consistency_factor(support, dimensions),
        reweighted_scale=_consistency_factor(_REWEIGHTING_LEVEL, dimensions),
        reweighting_limit=chi_square_quantile(_REWEIGHTING_LEVEL, dimensions),
    )
    terms = ["1D", *(f"vector[{index}]" for index in range(dimensions))]
    sums = ", ".join(
        f"sum({terms[row]} * {terms[column]})"
        for row, column in zip(*np.triu_indices(len(terms)))
    )
    distance_bin = floor(
        _BINS_PER_LOG_UNIT * log1p(squared_distance("raw", dimensions))
    ).alias("shell")

    sample = _sample_initial_rows(vectors, init_sample_rows)
    active = materialize(
        sample.groupBy("cohort").applyInArrow(
            lambda rows: estimator.start(rows), _FIT_SCHEMA
        )
    )
    converged = active.limit(0)
    for _ in range(max_steps):
        estimates = active.select("cohort", "log_det", "raw")
        joined = join_lookup(
            vectors, estimates, "cohort", spread=["vector"], how="inner"
        )
        bins = joined.groupBy("cohort", "log_det", distance_bin).agg(
            expr(f"array({sums})").alias("moments")
        )
        updated = materialize(
            bins.groupBy("cohort").applyInArrow(
                lambda rows: estimator.step(rows), _FIT_SCHEMA
            )
        )
        converged = converged.union(updated.filter("settled"))
        active = updated.filter("NOT settled")
        if active.isEmpty():
            break
    return materialize(converged.union(active).select("cohort", "n", "fit"))
