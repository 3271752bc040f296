"""Predict item type from labelled order lines with a similar unit price and cost.

Log price and log cost are binned into grids of several resolutions, and each cell stores its most frequent label.
A row gets the label of the finest matching cell that has training data. The model is a lookup table of cells, so it
supports any number of classes, and prediction is a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    log,
    min_by,
    posexplode,
    struct,
    year,
)

from stagelake.operators.joins import join_null_safe, prepare_lookup_table
from stagelake.sources.scratch import materialize

# One bin spans a change of about 0.1%. Bins start at one cent, so a wide enough cell covers every amount.
_BINS_PER_LOG_UNIT = 1000
_ANY = 1 << 20

# Grids in fallback order, as (match year, price bins per cell, cost bins per cell).
# Prices rise each year, and a discount or a misplaced decimal point affects only one of price and cost.
_GRIDS = (
    (True, 1, 1),
    (True, _ANY, 1),
    (True, 1, _ANY),
    (True, 20, 20),
    (True, 100, 100),
    (False, 100, 100),
    (False, 500, 500),
    (False, 2000, 2000),
    (False, _ANY, _ANY),
)

_COORDINATE_COLUMNS = ["_year", "_price", "_cost"]


def _with_coordinates(df: DataFrame) -> DataFrame:
    bins = (
        floor(_BINS_PER_LOG_UNIT * log(100 * col(name)))
        for name in ("unit_price", "unit_cost")
    )
    return df.withColumns(dict(zip(_COORDINATE_COLUMNS, [year("order_date"), *bins])))


def _explode_grid_cells() -> Column:
    """Explode each point into one row per ``grid``, with the ``cell`` that contains it."""
    cells = (
        f"array({'_year' if match_year else 0}, _price DIV {price_bins}, _cost DIV {cost_bins})"
        for match_year, price_bins, cost_bins in _GRIDS
    )
    return posexplode(array(*map(expr, cells))).alias("grid", "cell")


@dataclass(frozen=True)
class ItemTypeModel:
    """Classifier backed by a materialized table of the ``label`` for each ``grid`` and ``cell`` seen in training."""

    cells: DataFrame

    @classmethod
    def train(cls, train_df: DataFrame) -> ItemTypeModel:
        """Train on all labelled rows with an order date and a positive price and cost."""
        points_df = (
            _with_coordinates(train_df)
            .groupBy(*_COORDINATE_COLUMNS, "item_type")
            .count()
        )
        label_counts_df = (
            points_df.select("*", _explode_grid_cells())
            .groupBy("grid", "cell", "item_type")
            .agg(F.sum("count").alias("rows"))
        )
        top_label = F.min(struct(-col("rows"), "item_type"))["item_type"]
        return cls(
            materialize(
                label_counts_df.groupBy("grid", "cell").agg(top_label.alias("label"))
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_item_type``, which is null if no trained cell matches. ``df`` is scanned twice."""
        binned_df = _with_coordinates(df)
        matches_df = (
            binned_df.select(*_COORDINATE_COLUMNS)
            .distinct()
            .select("*", _explode_grid_cells())
            .join(self.cells, ["grid", "cell"])
        )
        labels_df = matches_df.groupBy(*_COORDINATE_COLUMNS).agg(
            min_by("label", "grid").alias("predicted_item_type")
        )
        return join_null_safe(
            binned_df, prepare_lookup_table(labels_df), _COORDINATE_COLUMNS, "left"
        ).drop(*_COORDINATE_COLUMNS)


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return the number of rows with a known ``item_type`` and the fraction predicted correctly."""
    is_correct = col("item_type").eqNullSafe(col("predicted_item_type"))
    return predictions_df.dropna(subset="item_type").agg(
        count("*").alias("tested_rows"), avg(is_correct.cast("int")).alias("accuracy")
    )
