from datetime import datetime

import pyarrow as pa
import pytest

from stagelake.plans import inventory
from stagelake.plans.gold import publish_gold
from stagelake.sources import catalog
from stagelake.sources.tables import scan_parquet, write_partitioned
from tests.helpers import to_multiset, make_df, to_local_path, get_physical_plan


def make_listing_df(spark, *objects):
    """Build a storage listing from (path, size, day) tuples, where day is the modification day in January 2025."""
    rows = [(path, size, datetime(2025, 1, day)) for path, size, day in objects]
    return make_df(
        spark, rows, "object_path string, size_bytes bigint, modified_at timestamp_ntz"
    )


def test_colliding_table_names_are_disambiguated():
    names = catalog.table_names(["Web-Orders", "web orders", "Price-List"], "raw")
    assert names["Price-List"] == "price_list_raw" and len(set(names.values())) == 3


def test_schema_change_updates_catalog(spark, lake):
    assert (
        spark.table(
            publish_gold(make_df(spark, [(1, "a")], "n int, country string"), lake)
        ).count()
        == 1
    )
    evolved_df = make_df(spark, [("x", 2, "a")], "n string, added int, country string")
    assert to_multiset(spark.table(publish_gold(evolved_df, lake))) == to_multiset(
        evolved_df
    )


def test_register_table_does_not_replace_managed_table(spark, lake):
    publish_gold(make_df(spark, [(1, "a")], "n int, country string"), lake)
    spark.range(3).write.saveAsTable(f"{lake.database.name}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        lake.database.register_table("managed", lake.gold, "n int", stage="gold")
    assert spark.table(f"{lake.database.name}.managed").count() == 3


def test_parameterized_query_prunes_partitions_and_columns_and_prevents_sql_injection(
    spark, lake
):
    table = publish_gold(
        make_df(
            spark,
            [(1, 0, "d'Orvane"), (2, 0, "other")],
            "n int, unused int, country string",
        ),
        lake,
    )
    # Corrupt this file so the query fails unless its partition is pruned.
    next(
        to_local_path(f"{lake.gold}/sales/country=other").glob("*.parquet")
    ).write_bytes(b"unreadable")
    sql = f"SELECT n FROM {table} WHERE country = :country"
    result_df = catalog.query_tables(spark, sql, {"country": "d'Orvane"})
    assert to_multiset(result_df) == to_multiset(
        [(1,)]
    ) and "ReadSchema: struct<n:int>" in get_physical_plan(result_df)
    assert catalog.query_tables(spark, sql, {"country": "x' OR '1' = '1"}).isEmpty()


def test_partition_discovery_is_idempotent_and_preserves_stale_entries(spark, lake):
    objects_df = make_listing_df(
        spark, ("gold/d/country=old/part", 1, 1), ("gold/d/country=a%2Fb/part", 1, 1)
    )
    existing = [
        (3, "d", "old", "gold/d/country=old/"),
        (7, "d", "stale", "gold/d/country=stale"),
    ]
    registered_df = make_df(
        spark,
        existing,
        "partition_id bigint, dataset string, country string, folder string",
    )
    path = f"{lake.root}/list"

    assert (
        inventory.discover_partitions(objects_df, registered_df, path)
        .filter("is_new")
        .count()
        == 1
    )
    rerun_df = inventory.discover_partitions(
        objects_df, scan_parquet(spark, path), path
    )
    assert rerun_df.filter("is_new").isEmpty()
    assert to_multiset(scan_parquet(spark, path)) == to_multiset(
        [*existing, (8, "d", "a/b", "gold/d/country=a%2Fb")]
    )


def test_stage_is_stale_when_missing_or_older_than_upstream(spark):
    modified_days = {
        "fresh": (1, 1, 2),
        "old silver": (3, 2, 4),
        "old gold": (1, 3, 2),
        "no gold": (1, 2),
        "new": (1,),
    }
    files = [
        (f"{stage}/{dataset}/part", 1, day)
        for dataset, stage_days in modified_days.items()
        for stage, day in zip(("raw", "silver", "gold"), stage_days)
    ]
    report_df = inventory.stale_stages(
        make_listing_df(spark, *files, ("gold/no gold/_temporary/part", 1, 9))
    )
    expected = {
        "fresh": None,
        "old silver": "silver",
        "old gold": "gold",
        "no gold": "gold",
        "new": "silver",
    }
    assert dict(report_df.select("dataset", "rerun_from").collect()) == expected


def test_partition_pruning_has_no_savings_below_min_scan_bytes(spark):
    sizes = {
        "large/country=A": 90,
        "large/country=B": 10,
        "tiny/country=A": 5,
        "tiny/country=B": 5,
    }
    objects_df = make_listing_df(
        spark, *((f"gold/{folder}/part", size, 1) for folder, size in sizes.items())
    )
    report_df = inventory.partition_scan_sizes(objects_df, min_scan_bytes=30)
    assert to_multiset(report_df) == to_multiset(
        [("large", 2, 100, 90, 0.4), ("tiny", 2, 10, 5, 0.0)]
    )
