"""A multiplicative duration model with one fitted factor per group.

A network needs a factor for every segment and hour, too many for a coefficient vector on one machine.
Factors are stored as tables instead: training is an aggregation per level and scoring is a join per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, log

from kerbside.scratch import checkpoint
from kerbside.sources.warehouse import Warehouse

# The median minimises absolute error and is robust to outliers such as breakdowns. Quantising to 0.2%
# steps keeps the aggregation state small and exact.
_MEDIAN_RESIDUAL = "median(rint((ln({target}) - estimate) * 500)) / 500"


@dataclass(frozen=True)
class EffectsModel:
    """Predicts ``target`` as the baseline column ``yardstick`` times a global factor times a factor per level.

    ``levels`` lists grouping keys from coarse to fine; each level is fitted to the residuals of the
    previous ones. ``caution`` is the shrinkage strength: the effect of a group with n examples is scaled
    by n / (n + ``caution``). Unseen groups have no effect, so sparse groups fall back to coarser levels.
    """

    name: str
    target: str
    levels: Sequence[Sequence[str]]
    caution: float = 2.0

    def train(self, warehouse: Warehouse, examples: DataFrame) -> None:
        residual = _MEDIAN_RESIDUAL.format(target=self.target)
        group_keys = sorted({key for level in self.levels for key in level})
        estimates = checkpoint(
            examples.selectExpr(*group_keys, self.target, "ln(yardstick) AS estimate")
        )
        warehouse.store(
            self._table("overall"),
            estimates.selectExpr(f"coalesce({residual}, 0) AS effect"),
        )
        estimates = self._with_overall(warehouse, estimates)
        for level in self.levels:
            effect = expr(
                f"{residual} * count(*) / (count(*) + {self.caution}D) AS effect"
            )
            effects = warehouse.store(
                self._table(*level), estimates.groupBy(*level).agg(effect)
            )
            estimates = _with_effects(estimates, effects, level)

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add a positive ``predicted_minutes`` column using the stored model."""
        scored = self._with_overall(
            warehouse, df.withColumn("estimate", log("yardstick"))
        )
        for level in self.levels:
            scored = _with_effects(scored, warehouse.read(self._table(*level)), level)
        return scored.select(*df.columns, exp("estimate").alias("predicted_minutes"))

    def _with_overall(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "estimate",
            col("estimate") + warehouse.read(self._table("overall")).first().effect,
        )

    def _table(self, *level: str) -> str:
        return f"{self.name}/{'-'.join(level)}"


def _with_effects(df: DataFrame, effects: DataFrame, level: Sequence[str]) -> DataFrame:
    joined = df.join(effects, list(level), "left")
    return joined.withColumn("estimate", expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
