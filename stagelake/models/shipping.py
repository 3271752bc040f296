"""Model shipping time as a global mean plus additive effects for order priority, region and item type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, greatest, lit

from stagelake import sales
from stagelake.operators.joins import broadcast_if_small
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import scan_parquet, create_small_df, write_parquet

FEATURES = ("order_priority", "region", "item_type")

# Regularization strength: shrink each effect toward 0, as if this many extra rows had zero effect.
_SHRINKAGE_ROWS = 2.0

_STORED_SCHEMA = "feature string, level string, days double"


def _with_sum_of_effects(
    df: DataFrame, effects: Mapping[str, DataFrame], intercept: float, name: str
) -> DataFrame:
    df = df.withColumn(name, lit(intercept))
    for feature, effect_df in effects.items():
        joined_df = df.join(
            effect_df.toDF("_level", "_days"), col(feature) == col("_level"), "left"
        )
        df = joined_df.withColumn(name, col(name) + coalesce("_days", lit(0.0))).drop(
            "_level", "_days"
        )
    return df


@dataclass(frozen=True)
class ShippingModel:
    """Additive model: the mean shipping time in training, plus a table per feature of ``days`` added by ``level``."""

    mean_days: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def train(
        cls, df: DataFrame, features: Sequence[str] = FEATURES, num_iterations: int = 3
    ) -> ShippingModel:
        """Fit a ridge regression by backfitting, using all rows with a plausible shipping time.

        Each iteration updates every feature's effects to the regularized means of its partial residuals.
        """
        train_df = df.select(*features, sales.shipping_days().alias("days")).dropna(
            subset="days"
        )
        totals_df = materialize(
            train_df.groupBy(*features).agg(
                count("*").alias("lines"), F.sum("days").alias("days")
            )
        )
        mean_days = totals_df.agg(F.sum("days") / F.sum("lines")).first()[0] or 0.0

        effect = expr("sum(days - lines * explained)") / (
            F.sum("lines") + _SHRINKAGE_ROWS
        )
        effects: dict[str, DataFrame] = {}
        for feature in list(features) * num_iterations:
            effects.pop(feature, None)
            partial_fit_df = _with_sum_of_effects(
                totals_df.dropna(subset=feature), effects, mean_days, "explained"
            )
            effects[feature] = materialize(
                partial_fit_df.groupBy(feature).agg(effect).toDF("level", "days")
            )
        return cls(mean_days, effects)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the expected shipping time as ``predicted_days``, floored at 0. Null or unseen levels have no effect."""
        effects = {
            feature: broadcast_if_small(effect_df)
            for feature, effect_df in self.effects.items()
        }
        predictions_df = _with_sum_of_effects(
            df, effects, self.mean_days, "predicted_days"
        )
        return predictions_df.withColumn(
            "predicted_days", greatest("predicted_days", lit(0.0))
        )

    def errors(self, predictions_df: DataFrame) -> DataFrame:
        """Compute the mean absolute error of ``predicted_days`` and of a baseline that always predicts the mean."""
        actual = col("actual_days")
        return predictions_df.agg(
            count(actual).alias("tested_rows"),
            avg(F.abs(actual - col("predicted_days"))).alias("model_error"),
            avg(F.abs(actual - self.mean_days)).alias("baseline_error"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table. The row with a null feature holds the mean."""
        mean_df = create_small_df(spark, [(None, None, self.mean_days)], _STORED_SCHEMA)
        effect_dfs = (
            effect_df.select(lit(feature), "level", "days")
            for feature, effect_df in self.effects.items()
        )
        write_parquet(reduce(DataFrame.union, effect_dfs, mean_df), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShippingModel:
        """Load a model written by ``save``."""
        model_df = scan_parquet(spark, path, _STORED_SCHEMA)
        features = dict(model_df.groupBy("feature").agg(F.max("days")).collect())
        mean_days = features.pop(None)
        return cls(
            mean_days,
            {
                name: model_df.filter(col("feature") == name).drop("feature")
                for name in features
            },
        )
