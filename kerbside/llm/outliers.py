"""Per-group robust Mahalanobis distances from minimum covariance determinant (MCD) estimates.

A pure Spark SQL implementation based on Rousseeuw and Van Driessen's FAST-MCD (1999). Each concentration
step (C-step) refits on the rows closest to the current estimate, which lowers the determinant. A step
is one aggregation: moments are summed per group and narrow distance bucket (``ring``), then the nearest
buckets are combined. Rows are never sorted or collected, regardless of the number or size of the groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p

from kerbside.operators.joins import broadcast_if_small

_RINGS_PER_E_FOLD = 16
_REWEIGHTING_LEVEL = 0.975
_CONVERGENCE_TOLERANCE = 0.01


def robust_estimates(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.6,
    max_steps: int = 12,
) -> DataFrame:
    """Estimate the ``centre`` and ``precision`` matrix of the vectors ``x`` in each ``stratum`` of ``points``.

    Up to ``1 - support_fraction`` of a stratum may be outliers. ``std_floors`` holds a regularising standard
    deviation per feature, which keeps the covariance invertible when a feature is mostly constant.
    The search is initialised from both the mean and the median, and the fit with the smaller determinant
    is selected. That fit is corrected for consistency under normality, then refitted once on all inliers.
    """
    cov_sql = _CovarianceSql(std_floors)
    estimates = broadcast_if_small(_starts(points, cov_sql))
    for step in range(max_steps):
        estimates = broadcast_if_small(
            _concentration_step(points, estimates, cov_sql, support_fraction)
        )
        if (
            step
            and estimates.filter(
                f"previous - log_determinant > {_CONVERGENCE_TOLERANCE}"
            ).isEmpty()
        ):
            break

    best = estimates.groupBy("stratum").agg(
        expr("min(struct(log_determinant, start, centre, scatter)) AS best")
    )
    raw = cov_sql.inverted(
        best.select("stratum", "best.centre", "best.scatter"),
        _consistency_factor(support_fraction, len(std_floors)),
    )
    inliers = points.join(broadcast_if_small(raw), "stratum").filter(
        squared_distance(len(std_floors))
        <= chi_square_quantile(_REWEIGHTING_LEVEL, len(std_floors))
    )
    reweighted = cov_sql.estimated(
        inliers.groupBy("stratum").agg(*cov_sql.moments()), "stratum"
    )
    final = cov_sql.inverted(
        reweighted, _consistency_factor(_REWEIGHTING_LEVEL, len(std_floors))
    )
    return final.select("stratum", "centre", "precision")


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance from ``x`` to ``centre``, given a row-major ``precision`` matrix."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}] * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.abs(expr(" + ".join(terms)))


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 2 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(int(value) + 100))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def _consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of the full covariance of normal data to that of its central ``fraction``."""
    return fraction / _chi_square_cdf(
        chi_square_quantile(fraction, dimensions), dimensions + 2
    )


class _CovarianceSql:
    """SQL builder for moment sums, covariances and their inverses. Matrices are stored as row-major arrays."""

    def __init__(self, std_floors: Sequence[float]):
        self.floors = std_floors
        self.size = len(std_floors)
        self.cells = [(i, j) for i in range(self.size) for j in range(self.size)]
        self.terms = {"n": "1D"} | {f"sum_{i}": f"x[{i}]" for i in range(self.size)}
        self.terms |= {
            f"sum_{i}_{j}": f"x[{i}] * x[{j}]" for i, j in self.cells if i <= j
        }

    def moments(self) -> list[Column]:
        return [expr(f"sum({term}) AS {name}") for name, term in self.terms.items()]

    def estimated(self, moments: DataFrame, *keys: str) -> DataFrame:
        centre = ", ".join(f"sum_{i} / n" for i in range(self.size))
        scatter = ", ".join(
            f"(sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n"
            for i, j in self.cells
        )
        return moments.selectExpr(
            *keys, f"array({centre}) AS centre", f"array({scatter}) AS scatter"
        )

    def inverted(self, estimates: DataFrame, factor: float = 1.0) -> DataFrame:
        """Add the ``precision`` and ``log_determinant`` of ``factor * scatter``, regularised by the floors.

        Uses the sweep operator: sweeping a positive definite matrix on every pivot yields its negated inverse.
        """
        size = self.size
        ridge_sql = ", ".join(
            f"{self.floors[i] ** 2 if i == j else 0}D" for i, j in self.cells
        )
        pivot = f"state.m[k * {size + 1}]"
        sweep_sql = f"""
            CASE WHEN cell = k * {size + 1} THEN -1 / entry
                 WHEN cell div {size} = k OR cell % {size} = k THEN entry / {pivot}
                 ELSE entry - state.m[cell - cell % {size} + k] * state.m[k * {size} + cell % {size}] / {pivot} END"""
        inverse_sql = f"""
            aggregate(
                sequence(0, {size - 1}),
                struct(zip_with(scatter, array({ridge_sql}), (a, b) -> {factor}D * a + b) AS m, 0D AS log),
                (state, k) -> struct(transform(state.m, (entry, cell) -> {sweep_sql}) AS m, state.log + ln({pivot}) AS log),
                state -> struct(transform(state.m, entry -> -entry) AS precision, state.log AS log_determinant))"""
        return estimates.selectExpr("*", f"inline(array({inverse_sql}))")


def _starts(points: DataFrame, cov_sql: _CovarianceSql) -> DataFrame:
    """Return two initial estimates: the mean with full covariance, and the median with diagonal IQR-based covariance."""
    quartiles = [
        expr(f"percentile_approx(x[{i}], array(.25, .5, .75), 1000) AS q{i}")
        for i in range(cov_sql.size)
    ]
    summary = points.groupBy("stratum").agg(*cov_sql.moments(), *quartiles)
    medians = ", ".join(f"q{i}[1]" for i in range(cov_sql.size))
    diagonal_cov = ", ".join(
        f"pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else "0D"
        for i, j in cov_sql.cells
    )
    estimates = cov_sql.estimated(
        summary,
        "stratum",
        f"array({medians}) AS medians",
        f"array({diagonal_cov}) AS spreads",
    )
    unpivot_sql = "stack(2, 'mean', centre, scatter, 'median', medians, spreads) AS (start, centre, scatter)"
    return cov_sql.inverted(estimates.selectExpr("stratum", unpivot_sql))


def _concentration_step(
    points: DataFrame,
    estimates: DataFrame,
    cov_sql: _CovarianceSql,
    support_fraction: float,
) -> DataFrame:
    keys = ["stratum", "start", "previous"]
    bucket_moments = (
        points.join(estimates.withColumn("previous", col("log_determinant")), "stratum")
        .groupBy(
            *keys,
            floor(_RINGS_PER_E_FOLD * log1p(squared_distance(cov_sql.size))).alias(
                "ring"
            ),
        )
        .agg(*cov_sql.moments())
    )
    # The bucket that crosses the support size gets a fractional weight, so no tie-breaking is needed.
    support_size = f"{support_fraction} * sum(n) OVER (PARTITION BY stratum, start)"
    preceding_count = "sum(n) OVER (PARTITION BY stratum, start ORDER BY ring) - n"
    support_moments = (
        bucket_moments.selectExpr(
            "*",
            f"least(1, greatest(0, ({support_size} - ({preceding_count})) / n)) AS weight",
        )
        .groupBy(*keys)
        .agg(*(expr(f"sum(weight * {name}) AS {name}") for name in cov_sql.terms))
    )
    return cov_sql.inverted(cov_sql.estimated(support_moments, *keys))
