from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from stagelake import sales
from stagelake.functions.paths import NULL_PARTITION
from stagelake.plans import incremental
from stagelake.sources import rewrites
from stagelake.sources.file_io import publish_file
from stagelake.sources.tables import scan_parquet, write_partitioned
from tests.helpers import (
    RAW_SCHEMA,
    UPDATE_SCHEMA,
    to_multiset,
    read_data_files,
    make_df,
    make_sale,
    update,
)

UNCHANGED_ROWS = [("2", None, None, "exported"), ("3", "Calm", None, "exported")]


def make_cleaned_df(spark, *rows):
    return sales.clean_sales(make_df(spark, rows, RAW_SCHEMA))


@pytest.fixture
def gold(spark, lake):
    """Write a gold table partitioned by country and return its location.

    Order 1 spans two partitions, order 2 shares one of them, and order 3 has its own.
    Every row has a ``note`` column that is absent from the update schema.
    """
    orders = [("1", "d'Old"), ("1", None), ("2", None), ("3", "Calm")]
    df = make_cleaned_df(
        spark,
        *(
            make_sale(order_id=order_id, country=country)
            for order_id, country in orders
        ),
    )
    write_partitioned(df.withColumn("note", lit("exported")), lake.gold, ["country"])
    return lake.gold


def upsert(spark, lake, *updates):
    merged_df = incremental.upsert_gold(
        make_df(spark, updates, UPDATE_SCHEMA), lake.gold, lake.reports
    )
    return to_multiset(merged_df.select("order_id", "country", "update_id", "note"))


def test_append_is_idempotent_and_preserves_existing_files(spark, lake):
    incremental.append_new_rows(
        make_cleaned_df(spark, make_sale(ship_date=None)), lake.silver, 0
    )
    files_before = read_data_files(lake.silver)
    batch = [make_sale(ship_date=""), make_sale(order_id="2"), make_sale(order_id="3")]
    for rows in (batch[:2], batch, batch):
        result_df = incremental.append_new_rows(
            make_cleaned_df(spark, *rows), lake.silver, 1
        )
    assert to_multiset(result_df.select("order_id", "first_batch")) == to_multiset(
        [("1", 0), ("2", 1), ("3", 1)]
    )
    assert files_before.items() <= read_data_files(lake.silver).items()


def test_append_treats_missing_columns_as_null(spark, lake):
    df = make_cleaned_df(spark, make_sale())
    batches = [
        df.withColumn("note", lit("x")),
        df,
        df.withColumn("tag", lit(None).cast("string")),
    ]
    for batch_id, batch_df in enumerate(batches):
        result_df = incremental.append_new_rows(batch_df, lake.silver, batch_id)
    assert to_multiset(result_df.select("note", "tag", "first_batch")) == to_multiset(
        [("x", None, 0), (None, None, 1)]
    )


def test_upsert_moves_row_between_partitions_without_rewriting_others(
    spark, lake, gold
):
    unaffected_files = read_data_files(f"{gold}/country=Calm")
    updates = [
        update(1, 5, country="New"),
        update(2, None, country="Undated"),
        update(3, 9, order_id=""),
    ]

    assert upsert(spark, lake, *updates) == to_multiset(
        [("1", "New", 1, None), *UNCHANGED_ROWS]
    )
    assert read_data_files(f"{gold}/country=Calm") == unaffected_files
    assert not any("Old" in path for path in read_data_files(gold))
    assert to_multiset(
        scan_parquet(spark, lake.reports).select("update_id", "bad_columns")
    ) == to_multiset([(3, "order_id")])

    files_after_upsert = read_data_files(gold)
    upsert(spark, lake, *updates, update(4, 4, country="Older"))
    assert read_data_files(gold) == files_after_upsert


def test_emptying_partitions_preserves_similarly_named_partitions(spark, lake):
    emptied = [None, "008", "a%2Fb", "[a]*", "é "]
    retained = ["null", "8", "a/b", "a", "é"]
    rows = [make_sale(country=name) for name in emptied] + [
        make_sale(country=name, order_id="2") for name in retained
    ]
    write_partitioned(
        make_cleaned_df(spark, *rows).withColumn("note", lit("x")),
        lake.gold,
        ["country"],
    )
    expected = [("1", "New", 1, None), *(("2", name, None, "x") for name in retained)]
    assert upsert(spark, lake, update(1, 5, country="New")) == to_multiset(expected)


def test_upsert_preserves_existing_files_in_insert_only_partitions(spark, lake, gold):
    files_before = read_data_files(gold)
    countries = ["Calm", None, "a%2Fb", "[a]* é", "008"]
    updates = [
        update(i, 5, order_id=f"n{i}", country=name) for i, name in enumerate(countries)
    ]
    expected = [
        (f"n{i}", name, i, None) for i, name in enumerate(countries)
    ] + UNCHANGED_ROWS
    original_order_rows = [
        ("1", country, None, "exported") for country in ("d'Old", None)
    ]
    for _ in range(2):
        assert upsert(spark, lake, *updates) == to_multiset(
            expected + original_order_rows
        )
        assert files_before.items() < read_data_files(gold).items()

    partition_files = read_data_files(f"{gold}/country=Calm")
    assert upsert(spark, lake, update(9, 5, country="Calm")) == to_multiset(
        [*expected, ("1", "Calm", 9, None)]
    )
    assert partition_files.items() < read_data_files(f"{gold}/country=Calm").items()


@pytest.mark.parametrize(
    "country", ["x" * 300, NULL_PARTITION], ids=["long", "reserved"]
)
def test_invalid_partition_value_does_not_block_later_upserts(
    spark, lake, gold, country
):
    files_before = read_data_files(gold)
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="no folder can be named"
    ):
        upsert(spark, lake, update(1, 5, country=country))
    assert read_data_files(gold) == files_before
    assert upsert(spark, lake, update(2, 6, country="New")) == to_multiset(
        [("1", "New", 2, None), *UNCHANGED_ROWS]
    )


def test_upsert_recovers_from_failed_file_publish_without_duplicates(
    spark, lake, gold, monkeypatch
):
    def publish_or_fail(staged_path, location):
        if "country=Later" in location:
            raise OSError("made-up outage")
        publish_file(staged_path, location)

    updates = [update(1, 5, country="New"), update(2, 5, order_id="7", country="Later")]
    with monkeypatch.context() as patched, pytest.raises(
        (Py4JJavaError, PySparkException), match="made-up outage"
    ):
        patched.setattr(rewrites, "publish_file", publish_or_fail)
        upsert(spark, lake, *updates)
    expected = to_multiset(
        [("1", "New", 1, None), ("7", "Later", 2, None), *UNCHANGED_ROWS]
    )
    assert upsert(spark, lake) == upsert(spark, lake, *updates) == expected


def make_interrupted_writer(fail_write):
    """Return a ``write_partitioned`` stub that stages normally but calls ``fail_write`` on partition overwrite."""
    return lambda *args, replace: (
        fail_write if replace == "partitions" else write_partitioned
    )(*args, replace)


def test_upsert_recovers_from_failed_partition_overwrite_without_data_loss(
    spark, lake, gold, monkeypatch
):
    def fail_mid_write(df, location, partition_cols, replace):
        df.drop(*partition_cols).limit(0).write.mode("overwrite").parquet(
            f"{location}/country={NULL_PARTITION}"
        )
        raise OSError("made-up outage")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(
            rewrites, "write_partitioned", make_interrupted_writer(fail_mid_write)
        )
        upsert(spark, lake, update(1, 5, country="New"))

    assert upsert(spark, lake, update(1, 5, country="New")) == to_multiset(
        [("1", "New", 1, None), *UNCHANGED_ROWS]
    )
    assert upsert(spark, lake, update(2, 6, country="Calm")) == to_multiset(
        [("1", "Calm", 2, None), *UNCHANGED_ROWS]
    )


def test_interrupted_upsert_is_not_resumed_after_table_overwrite(
    spark, lake, gold, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(
            rewrites,
            "write_partitioned",
            make_interrupted_writer(Mock(side_effect=OSError("made-up outage"))),
        )
        upsert(spark, lake, update(1, 5, country="New"))
    countries = ["d'Old", None, "Calm"]
    replacement_df = make_cleaned_df(
        spark, *(make_sale(order_id="9", country=country) for country in countries)
    )
    write_partitioned(replacement_df.withColumn("note", lit("x")), gold, ["country"])
    assert upsert(spark, lake) == to_multiset(
        ("9", country, None, "x") for country in countries
    )


@pytest.mark.parametrize("by", [[], ["region"], ["country", "region"]])
def test_upsert_rejects_mismatched_partitioning_without_modifying_table(
    spark, lake, by
):
    write_partitioned(make_cleaned_df(spark, make_sale()), lake.gold, by)
    files_before = read_data_files(lake.gold)
    with pytest.raises(ValueError, match="not partitioned by country"):
        upsert(spark, lake, update(1, 5))
    assert read_data_files(lake.gold) == files_before
