"""Validate sketches against exact results, and models against least-squares fits or held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import numpy as np
import pytest

from stagelake import sales
from stagelake.models.item_types import ItemTypeModel, accuracy
from stagelake.models.shipping import ShippingModel
from stagelake.operators.sketches import frequent_values
from stagelake.queries import estimates
from tests import brute_force as plain
from tests.helpers import to_multiset, make_df, collect_tuples

SHIPMENT_SCHEMA = "order_priority string, region string, item_type string, order_date date, ship_date date"
PRICE_SCHEMA = "item_type string, order_date date, unit_price decimal(10,2), unit_cost decimal(10,2)"


@pytest.fixture(scope="module")
def silver(tables):
    return plain.silver(tables)


def get_days_to_ship(row):
    days = (row["ship_date"] - row["order_date"]).days if row["ship_date"] else -1
    return days if 0 <= days <= 365 else None


def test_approx_distinct_orders_are_within_five_percent(spark, tables, silver):
    order_ids = defaultdict(set)
    for row in silver:
        year = row["order_date"] and row["order_date"].year
        if row["order_id"]:
            for key in [
                (0, None, None),
                (1, row["country"], None),
                (2, row["country"], year),
            ]:
                order_ids[key].add(row["order_id"])
    approx_counts = {
        tuple(row[:3]): row.order_count
        for row in estimates.approx_distinct_orders(spark, tables).collect()
    }
    assert approx_counts == {
        key: pytest.approx(len(ids), rel=0.05, abs=2) for key, ids in order_ids.items()
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, tables, silver):
    profits = defaultdict(list)
    rows_with_profit = [row for row in silver if row["total_profit"] is not None]
    for row in sorted(rows_with_profit, key=lambda row: row["total_profit"]):
        profits[row["region"]].append(row["total_profit"])
    rows = estimates.approx_profit_quantiles(spark, tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (region, percentile) for region in profits for percentile in (1, 25, 50, 75, 99)
    )
    for region, percentile, count, profit in rows:
        ranks = range(
            bisect_left(profits[region], profit) + 1,
            bisect_right(profits[region], profit) + 1,
        )
        assert count == len(profits[region])
        assert any(
            abs(rank - count * percentile / 100) <= 0.005 * count + 1 for rank in ranks
        )


def test_approx_frequent_values_has_no_false_negatives(spark, tables):
    raw_rows = plain.table(tables, "raw_sales")
    exact_counts = Counter(
        (column, row[column])
        for row in raw_rows
        for column in sales.COLUMNS
        if row[column]
    )
    approx_counts = {
        (column, value): count
        for column, value, count in estimates.approx_frequent_values(
            spark, tables
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(raw_rows)
    } <= set(approx_counts)
    for key, approx_count in approx_counts.items():
        assert (
            exact_counts[key]
            >= 0.005 * len(raw_rows)
            >= abs(approx_count - exact_counts[key])
        )


def test_frequent_value_is_detected_in_high_cardinality_column(spark):
    df = spark.range(0, 300_000, numPartitions=9).selectExpr(
        "if(id % 100 = 0, 'hot', CAST(id AS string)) AS text"
    )
    assert collect_tuples(frequent_values(df)) == [
        ("text", "hot", pytest.approx(3000, abs=300))
    ]


def test_forecast_matches_least_squares_fit(spark, tables, silver):
    history = defaultdict(lambda: np.zeros(72))
    for row in silver:
        if row["country"] and (day := row["order_date"]) and 2019 <= day.year <= 2024:
            history[row["country"]][(day.year - 2019) * 12 + day.month - 1] += float(
                row["total_profit"] or 0
            )
    design_matrix = np.array(
        [
            [1, t, math.sin(t * math.pi / 6), math.cos(t * math.pi / 6)]
            for t in range(84)
        ]
    )
    expected = {}
    for country, profits in history.items():
        coefficients = np.linalg.lstsq(design_matrix[:72], profits)[0]
        for month in range(1, 13):
            expected[country, date(2025, month, 1)] = pytest.approx(
                (design_matrix[71 + month] @ coefficients, coefficients[1]),
                rel=1e-8,
                abs=1e-6,
            )
    assert {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.forecast_monthly_profit(spark, tables))
    } == expected


def test_shipping_model_outperforms_mean_baseline_on_held_out_orders(
    spark, tables, silver
):
    dated_rows = [row for row in silver if row["order_date"]]
    baseline = mean(
        days
        for row in dated_rows
        if row["order_date"].year < 2024 and (days := get_days_to_ship(row)) is not None
    )
    columns = ("order_id", "item_type", "region", "order_priority", "order_date")

    rows = estimates.predict_shipping_days(spark, tables).collect()
    expected = [
        (*map(row.get, columns), get_days_to_ship(row))
        for row in dated_rows
        if row["order_date"].year >= 2024
    ]
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert all(0 <= row.predicted_days < math.inf for row in rows)
    labeled_rows = [row for row in rows if row.actual_days is not None]
    mae = mean(abs(row.actual_days - row.predicted_days) for row in labeled_rows)
    assert mae <= 0.5 * mean(abs(row.actual_days - baseline) for row in labeled_rows)


def test_saved_shipping_model_handles_unseen_categories(spark, lake):
    day = date(2023, 1, 1)
    train_rows = [
        (priority, "North", None, day, day + timedelta(days))
        for priority, days in [("High", 2), ("Low", 20)] * 200
    ]
    ShippingModel.train(make_df(spark, train_rows, SHIPMENT_SCHEMA)).save(
        spark, f"{lake.root}/model"
    )

    model = ShippingModel.load(spark, f"{lake.root}/model")
    test_df = make_df(
        spark,
        [(priority, "Mars", "Tents", day, None) for priority in ("High", "Low", None)],
        SHIPMENT_SCHEMA,
    )
    predicted = [
        days for (days,) in model.predict(test_df).select("predicted_days").collect()
    ]
    assert predicted == pytest.approx([2, 20, 11], abs=0.5)


def test_item_type_imputation_is_accurate_on_held_out_rows(spark, tables, silver):
    valid_rows = [
        row
        for row in silver
        if row["order_date"] and min(row["unit_price"] or 0, row["unit_cost"] or 0) > 0
    ]
    labels = {
        row["item_type"]
        for row in valid_rows
        if row["item_type"] and row["order_date"].day <= 24
    }
    columns = ("order_id", "order_date", "unit_price", "unit_cost", "item_type")

    rows = estimates.impute_item_type(spark, tables).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        (*map(row.get, columns), "held_out" if row["item_type"] else "missing")
        for row in valid_rows
        if not row["item_type"] or row["order_date"].day > 24
    )
    assert {row.predicted_item_type for row in rows} <= labels
    assert (
        mean(row.item_type == row.predicted_item_type for row in rows if row.item_type)
        >= 0.9
    )


def test_item_type_model_handles_unseen_years_and_empty_training_set(spark):
    train_df = make_df(
        spark,
        [
            (label, date(2020, 1, 1), Decimal(p), Decimal(p))
            for label, p in [("Nuts", 1), ("Looms", 900)]
        ],
        PRICE_SCHEMA,
    )
    unlabeled_df = make_df(
        spark,
        [(None, date(2031, 1, 1), Decimal(p), Decimal(p)) for p in (2, 1000)],
        PRICE_SCHEMA,
    )

    def train_and_predict(df):
        predictions_df = ItemTypeModel.train(df).predict(unlabeled_df)
        return [
            row.predicted_item_type
            for row in predictions_df.orderBy("unit_price").collect()
        ]

    assert train_and_predict(train_df) == ["Nuts", "Looms"]
    assert train_and_predict(train_df.limit(0)) == [None, None]


def test_item_type_model_accounts_for_yearly_price_changes(spark):
    prices = [
        ("Nuts", 2020, 10),
        ("Looms", 2020, 20),
        ("Nuts", 2024, 20),
        ("Looms", 2024, 40),
    ]
    rows = [
        (label, date(year, 1, 1), Decimal(price), Decimal(price))
        for label, year, price in prices
    ]
    df = make_df(spark, rows * 3, PRICE_SCHEMA)
    predictions_df = ItemTypeModel.train(df).predict(df).select("predicted_item_type")
    assert collect_tuples(predictions_df) == collect_tuples(df.select("item_type"))


def test_models_handle_high_cardinality_item_types(spark):
    df = spark.range(10_000).selectExpr(
        "id",
        "concat('goods ', id % 500) AS item_type",
        "string(id % 3) AS order_priority",
        "string(id % 7) AS region",
        "DATE '2023-01-01' AS order_date",
        "date_add(order_date, int(id % 500 % 41 + id % 3 + id % 7)) AS ship_date",
        "CAST(id % 500 + 1 AS decimal(10,2)) AS unit_cost",
        "CAST(unit_cost * if(id >= 9900, 1.31, 1.5) AS decimal(10,2)) AS unit_price",
    )
    train_df = df.filter("id < 8000")
    test_df = df.filter("id >= 8000")
    assert (
        accuracy(ItemTypeModel.train(train_df).predict(test_df)).first().accuracy > 0.99
    )
    model = ShippingModel.train(train_df)
    errors = model.errors(
        model.predict(test_df).withColumn("actual_days", sales.shipping_days())
    ).first()
    assert errors.model_error < 0.2 * errors.baseline_error
