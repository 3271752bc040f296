"""Streaming tests. Recovery is tested by failing a batch after its write but before its commit, then restarting."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from stagelake.plans.incremental import get_keyed_updates
from stagelake.sources.tables import scan_parquet
from stagelake.streaming import reports, runtime, stages
from stagelake.streaming.distinct import deduplicate_stream
from stagelake.streaming.runtime import StreamSettings, read_parquet_stream
from stagelake.streaming.versions import build_version_changelog
from tests.helpers import (
    RESPONSE_SCHEMA,
    UPDATE_SCHEMA,
    to_multiset,
    make_csv,
    make_df,
    to_local_path,
    make_sale,
    update,
    make_zip,
)

DELIVERIES = [
    [
        update(1, 5, country="Old", total_profit="9000000"),
        update(2, None, order_id="2", total_profit="1000000"),
    ],
    [
        update(3, 7, country="New", total_profit="2000000"),
        update(4, 5, order_id=None, total_profit="n/a"),
    ],
    [
        update(5, 5, country="Old", total_profit="9000000.00"),
        update(6, 5, country="Old", total_profit="9e6"),
    ],
]


@pytest.fixture
def deliver(spark, lake, monkeypatch):
    """Run a job once per delivery, injecting a single failure after the second batch is processed."""
    failed_checkpoints = set()

    def start_with_fault(stream, process_batch, settings, mode="append"):
        def process_then_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1 and settings.checkpoint not in failed_checkpoints:
                failed_checkpoints.add(settings.checkpoint)
                raise OSError("made-up outage")

        return runtime.start(stream, process_then_fail_once, settings, mode)

    monkeypatch.setattr(stages, "start", start_with_fault)
    monkeypatch.setattr(reports, "start", start_with_fault)

    def run_with_restart(job, schema):
        settings = StreamSettings(f"{lake.root}/checkpoint", state_partitions=2)
        try:
            job(
                read_parquet_stream(spark, f"{lake.root}/inbox", schema), settings
            ).awaitTermination()
        except StreamingQueryException as exc:
            assert "made-up outage" in str(exc)
            run_with_restart(job, schema)

    def run_deliveries(job, deliveries=DELIVERIES, schema=UPDATE_SCHEMA):
        for rows in deliveries:
            make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
                f"{lake.root}/inbox"
            )
            run_with_restart(job, schema)
        assert failed_checkpoints

    return run_deliveries


def test_silver_stream_deduplicates_rows(spark, lake, deliver):
    deliver(lambda df, settings: stages.stream_silver(df, lake.silver, settings))
    expected = [("1", "Old"), ("2", "Aland"), ("1", "New"), (None, "Aland")]
    assert to_multiset(
        scan_parquet(spark, lake.silver).select("order_id", "country")
    ) == to_multiset(expected)


def test_gold_upsert_keeps_latest_version_and_counts_each_delivery_once(
    spark, lake, deliver
):
    deliver(
        lambda df, settings: stages.stream_upsert_gold(
            df, lake.gold, lake.reports, settings
        )
    )
    gold_df = scan_parquet(spark, lake.gold).select(
        "order_id", "country", "update_id", "deliveries"
    )
    assert to_multiset(gold_df) == to_multiset(
        [("1", "New", 3, 4), ("2", "Aland", 2, 1)]
    )
    assert to_multiset(
        scan_parquet(spark, lake.reports).select("update_id")
    ) == to_multiset([(4,)])


def test_profit_by_region_deduplicates_across_batches(spark, lake, deliver):
    deliver(
        lambda df, settings: reports.stream_profit_by_region(df, lake.results, settings)
    )
    assert to_multiset(scan_parquet(spark, lake.results)) == to_multiset(
        [("North", 4, 12_000_000, 0)]
    )


def test_top_countries_retracts_superseded_versions(spark, lake, deliver):
    deliver(
        lambda df, settings: reports.stream_top_countries(df, lake.results, settings)
    )
    assert to_multiset(scan_parquet(spark, lake.results)) == to_multiset(
        [("North", "New", 2, 1), ("North", "Aland", 1, 2)]
    )


def test_changelog_emits_only_changed_rows_regardless_of_history_size(spark, lake):
    history = [update(n, 5, order_id=str(n)) for n in range(300)]
    new_rows = [
        update(-1, 6, order_id="7", country="New"),
        update(400, None, order_id="8"),
        update(-2, 5, order_id="9"),
    ]
    emitted = []
    settings = StreamSettings(f"{lake.root}/checkpoint", state_partitions=2)
    for rows in (history, new_rows):
        make_df(spark, rows, UPDATE_SCHEMA).write.mode("append").parquet(
            f"{lake.root}/inbox"
        )
        changelog_df = build_version_changelog(
            get_keyed_updates(
                read_parquet_stream(spark, f"{lake.root}/inbox", UPDATE_SCHEMA)
            ),
            ["country"],
        )
        runtime.start(
            changelog_df,
            lambda batch_df, _: emitted.append(to_multiset(batch_df)),
            settings,
        ).awaitTermination()
    assert emitted == [{(1, "Aland"): 300}, {(-1, "Aland"): 1, (1, "New"): 1}]


def test_large_batch_needs_far_fewer_state_updates_than_input_rows(spark, lake):
    order_lines = [
        update(n, 5, order_id=str(n), total_profit="1000000") for n in range(12_000)
    ]
    make_df(spark, order_lines, UPDATE_SCHEMA).repartition(3).write.parquet(lake.silver)
    updates_df, settings = runtime.replay_as_stream(
        spark, lake.silver, UPDATE_SCHEMA, lake.root
    )
    query = reports.stream_top_countries(updates_df, lake.results, settings)
    query.awaitTermination()
    assert to_multiset(scan_parquet(spark, lake.results)) == to_multiset(
        [("North", "Aland", len(order_lines), 1)]
    )
    state_updates = sum(
        op.numRowsUpdated
        for progress in query.recentProgress
        for op in progress.stateOperators
    )
    assert 0 < state_updates < len(order_lines) / 3


@pytest.mark.parametrize("buckets", [1, 5])
def test_changelog_tracks_latest_version_per_key_within_shared_bucket(
    spark, lake, configure, buckets
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    keys = [
        {"order_id": str(n), "item_type": item_type}
        for n in range(20)
        for item_type in ("Pumps", "Öfen")
    ]
    rows = [
        update(
            n,
            rng.choice([None, 5, 6]),
            country=rng.choice([None, f"Å{n}"]),
            **rng.choice(keys),
        )
        for n in rng.sample(range(-60, 60), 120)
    ]
    for delivery in (rows[:40], rows[40:80], rows[60:], rows[:10]):
        make_df(spark, delivery, UPDATE_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{lake.root}/inbox")
    columns = ["order_id", "item_type", "update_id", "country"]
    net_counts = Counter()

    def accumulate_changes(batch_df, _):
        for sign, *values in batch_df.collect():
            net_counts[tuple(values)] += sign

    updates_df = get_keyed_updates(
        read_parquet_stream(
            spark, f"{lake.root}/inbox", UPDATE_SCHEMA, files_per_batch=1
        )
    )
    settings = StreamSettings(f"{lake.root}/checkpoint", state_partitions=2)
    runtime.start(
        build_version_changelog(updates_df, columns, buckets),
        accumulate_changes,
        settings,
    ).awaitTermination()
    oldest_first = sorted(
        rows,
        key=lambda row: (row["sent_at"].day if row["sent_at"] else 0, row["update_id"]),
    )
    latest_by_key = {
        (row["order_id"], row["item_type"]): [row[name] for name in columns]
        for row in oldest_first
    }
    assert net_counts == to_multiset(latest_by_key.values())


def test_restarted_stream_keeps_initial_bucket_count(spark, lake, deliver):
    bucket_counts = count(1, 100)

    def start_with_new_bucket_count(df, settings):
        return reports.stream_top_countries(
            df, lake.results, replace(settings, state_buckets=next(bucket_counts))
        )

    deliver(start_with_new_bucket_count)
    assert to_multiset(scan_parquet(spark, lake.results)) == to_multiset(
        [("North", "New", 2, 1), ("North", "Aland", 1, 2)]
    )


def test_late_rows_are_aggregated_by_sent_date(spark, lake, deliver):
    deliver(
        lambda df, settings: reports.stream_delivery_monitor(df, lake.results, settings)
    )
    assert to_multiset(scan_parquet(spark, lake.results)) == to_multiset(
        [
            (date(2025, 1, 5), 4, 4, 27 * 86400, 1),
            (date(2025, 1, 7), 1, 1, 25 * 86400, 0),
            (None, 1, 0, None, 0),
        ]
    )


def test_archives_load_to_gold_exactly_once_and_invalid_archives_are_quarantined(
    spark, lake, deliver
):
    downloads = [
        [
            ("h://1", 200, make_zip({"a.csv": make_csv(make_sale())})),
            ("h://2", 404, None),
        ],
        [
            (
                "h://3",
                200,
                make_zip({"a.csv": make_csv(make_sale(), make_sale(country="008"))}),
            ),
            ("h://4", 200, b"<html>"),
        ],
    ]
    deliver(
        lambda df, settings: stages.stream_archives_to_gold(df, lake, settings)[-1],
        downloads,
        RESPONSE_SCHEMA,
    )
    assert to_multiset(
        spark.table(lake.table("gold", "sales")).select("country")
    ) == to_multiset([("Aland",), ("008",)])
    rejected_df = scan_parquet(spark, f"{lake.reports}/sales/rejected_archives").select(
        "url", "status"
    )
    assert to_multiset(rejected_df) == to_multiset(
        [("h://2", "fetch_failed"), ("h://4", "bad_archive")]
    )


def test_new_country_partitions_are_queryable_while_streams_run(spark, lake):
    input_dir = f"{lake.root}/inbox"
    to_local_path(input_dir).mkdir()
    settings = StreamSettings(
        f"{lake.root}/checkpoint", interval="200 milliseconds", state_partitions=2
    )
    queries = stages.stream_archives_to_gold(
        read_parquet_stream(spark, input_dir, RESPONSE_SCHEMA), lake, settings
    )
    try:
        for countries in (["Aland"], ["Aland", "Borland"]):
            body = make_zip(
                {
                    "a.csv": make_csv(
                        *(make_sale(country=country) for country in countries)
                    )
                }
            )
            make_df(spark, [("h://1", 200, body)], RESPONSE_SCHEMA).coalesce(
                1
            ).write.parquet(input_dir, "append")
            for query in queries:
                query.processAllAvailable()
            assert to_multiset(
                spark.table(lake.table("gold", "sales")).select("country")
            ) == to_multiset(zip(countries))
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize("file_count, is_copied", [(1, True), (6, False)])
def test_replay_yields_multiple_batches_and_preserves_session_config(
    spark, lake, file_count, is_copied
):
    spark.range(0, 1000, numPartitions=file_count).write.parquet(lake.silver)
    conf_before, batch_sizes = spark.conf.getAll, []
    stream_df, settings = runtime.replay_as_stream(
        spark, lake.silver, "id bigint", lake.root, batches=3
    )
    assert to_local_path(f"{lake.root}/inbox").exists() == is_copied
    runtime.start(
        stream_df, lambda batch_df, _: batch_sizes.append(batch_df.count()), settings
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == 1000
    assert spark.conf.getAll == conf_before


def test_deduplication_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("a", "bc"),
        ("ab", "c"),
        ('a","b":"bc', None),
        (None, None),
    ]
    assert to_multiset(
        deduplicate_stream(make_df(spark, rows * 3, "a string, b string"))
    ) == to_multiset(rows)
