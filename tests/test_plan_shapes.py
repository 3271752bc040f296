"""Check physical plans for shuffles, scans and joins whose cost only shows on large inputs."""

import re

import pytest
from pyspark.sql.functions import col

from stagelake import sales
from stagelake.operators import changes, joins, profiling
from stagelake.plans import audits, reports
from stagelake.plans.gold import publish_gold
from stagelake.plans.lake import Lake
from stagelake.queries.inputs import load, raw_files
from stagelake.sources.files import list_files
from stagelake.sources.formats import detect_formats
from stagelake.sources.stored_csv import StoredCsv
from stagelake.streaming.distinct import deduplicate_stream
from tests.helpers import (
    RAW_SCHEMA,
    to_multiset,
    make_csv,
    make_df,
    get_physical_plan,
    make_sale,
    collect_tuples,
)


@pytest.fixture(scope="module")
def gold(spark):
    raw_df = make_df(
        spark, [make_sale(), make_sale(country="Borland", order_id="2")], RAW_SCHEMA
    )
    return spark.table(publish_gold(sales.clean_sales(raw_df), Lake.scratch(spark)))


def get_shuffle_partitionings(df) -> list[str]:
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df))


def get_scanned_columns(df) -> set[str]:
    return set(
        re.findall(
            r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", get_physical_plan(df))[1]
        )
    )


def test_cleaning_runs_in_jvm_and_deduplicates_before_single_shuffle(
    spark, sample_tables
):
    cleaned_df = sales.clean_sales(load(spark, str(sample_tables), "raw_sales"))
    assert get_shuffle_partitionings(cleaned_df) == ["hashpartitioning"]
    assert "HashAggregate" in get_physical_plan(cleaned_df).partition("Exchange")[2]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))


def test_csv_is_parsed_in_jvm_and_stored_csv_is_not_shuffled(
    spark, sample_tables, tmp_path
):
    (tmp_path / "a.csv").write_text(make_csv(make_sale()))
    stored_df = StoredCsv.read(spark, str(tmp_path)).table(sales.COLUMNS)
    embedded_df = raw_files(spark, str(sample_tables)).table(sales.COLUMNS)
    plan_after_read = get_physical_plan(stored_df).partition("MapInArrow")[0]
    assert "split(_block" in plan_after_read.replace("replace(concat(", "")
    assert not re.search(
        "Python|Arrow|Pandas", plan_after_read + get_physical_plan(embedded_df)
    )
    assert not re.search("Exchange|Join", plan_after_read)


@pytest.mark.parametrize(
    "report, needed, shuffle_count",
    [
        (reports.profit_by_region, {"region", "total_profit"}, 2),
        (reports.top_countries_by_region, {"region", "total_profit"}, 3),
        (reports.monthly_profit_trend, {"order_date", "total_profit"}, 2),
        (
            reports.shipping_delays,
            {"region", "order_priority", "order_date", "ship_date"},
            2,
        ),
    ],
)
def test_reports_prune_columns_and_aggregate_before_shuffle(
    gold, report, needed, shuffle_count
):
    report_df = report(gold)
    assert get_scanned_columns(report_df) == needed
    assert len(
        get_shuffle_partitionings(report_df)
    ) == shuffle_count and "SinglePartition" not in get_shuffle_partitionings(report_df)
    assert "partial_" in get_physical_plan(report_df).rpartition("Exchange")[2]


def test_top_lines_applies_window_group_limit_before_shuffle(gold):
    assert (
        "WindowGroupLimit"
        in get_physical_plan(reports.top_lines_by_country(gold)).partition("Exchange")[
            2
        ]
    )


def test_price_outliers_does_not_shuffle_table(gold):
    assert get_shuffle_partitionings(audits.price_outliers(gold)) == []


def test_broadcast_semi_join_prefilters_table_before_shuffle(configure, gold):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_rows_df = changes.rows_not_in(gold.where("order_id = '2'"), gold)
    conflicts_df = profiling.find_conflicting_versions(gold, sales.LINE_KEY)
    for df in (new_rows_df, conflicts_df):
        pre_shuffle_plan = get_physical_plan(df).rpartition(
            "Exchange hashpartitioning"
        )[2]
        assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_bloom_filter_prefilters_table_when_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(joins, "_BLOOM_WORDS", 4)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key")
    matched_df, unmatched_df = joins.split_by_keys(
        df, spark.range(900, 1010).toDF("key")
    )
    for split_df in (matched_df, unmatched_df):
        pre_shuffle_plan = (
            get_physical_plan(split_df)
            .partition("Exchange hashpartitioning")[2]
            .partition("Range (0")[0]
        )
        assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)
    assert to_multiset(matched_df) == to_multiset(
        zip(range(900, 1000))
    ) and to_multiset(unmatched_df) == to_multiset(zip([None, *range(1, 900)]))


def test_format_detection_does_not_explode_blocks_into_lines(spark):
    assert "Generate" not in get_physical_plan(
        detect_formats(make_df(spark, [(1, b"a,b\n")], "file_id int, body binary"))
    )


def test_source_overlap_scans_input_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_csv(make_sale()))
    files_df = list_files(spark, str(tmp_path)).withColumn("url", col("path"))
    overlap_df = audits.source_overlap(StoredCsv.read(spark, str(tmp_path), files_df))
    overlap_df.collect()
    assert (
        get_physical_plan(overlap_df)
        .partition("== Initial Plan ==")[0]
        .count("MapInArrow")
        == 1
    )


def test_deduplicate_stream_drops_duplicates_before_shuffle(spark):
    deduplicated_df = deduplicate_stream(
        spark.range(1000).selectExpr("nullif(id % 2, 0) AS n")
    )
    assert "MapInArrow" in get_physical_plan(deduplicated_df).partition("Exchange")[2]
    assert deduplicated_df.count() == 2
