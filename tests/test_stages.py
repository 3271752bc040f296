from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, raise_error, when

from stagelake import sales
from stagelake.plans import audits, extract, gold, reports, silver, workflow
from stagelake.sources.catalog import Database
from tests.helpers import (
    RAW_SCHEMA,
    to_multiset,
    make_csv,
    read_data_files,
    make_df,
    to_local_path,
    make_sale,
    make_mock_web,
    make_zip,
)

EXPORTS = {
    "h://first": make_zip(
        {
            "a.csv": make_csv(
                make_sale(),
                make_sale(order_date="01/05/2023"),
                make_sale(country="008"),
            )
        }
    ),
    "h://second": make_zip({"b.csv": "Note,COUNTRY\nx,Borland\ny,Borland\n"}),
    "h://gone": None,
}


def run(spark, lake, exports=EXPORTS, **options):
    urls, mock_web = make_mock_web(spark, exports)
    return workflow.run_workflow(
        urls, lake.root, lake.database.name, web=mock_web, **options
    )


def count_rows_by_stage(spark, lake):
    tables = {
        stage: f"{lake.database.name}.sales_{stage}"
        for stage in ("raw", "silver", "gold")
    }
    return {
        stage: spark.table(table).count()
        for stage, table in tables.items()
        if spark.catalog.tableExists(table)
    }


def test_raw_file_is_written_to_silver_and_gold_under_dataset_name(
    spark, lake, tmp_path
):
    for rows in (
        [make_sale(country="Gone")],
        [make_sale(), make_sale(order_date="01/05/2023"), make_sale(country=None)],
    ):
        (tmp_path / "2m-Sales.v2.csv").write_text(make_csv(*rows))
        silver_df = silver.build_silver(
            spark, "2m-Sales.v2.csv", str(tmp_path), lake.silver, num_files=1
        )
        gold_df = gold.build_gold(spark, "2m-Sales.v2.csv", lake.silver, lake.gold)

    assert dict(silver_df.dtypes) == sales.TYPES and gold_df.dtypes == silver_df.dtypes
    assert silver_df.count() == 2 and to_multiset(gold_df) == to_multiset(silver_df)
    assert len(read_data_files(f"{lake.silver}/2m-Sales")) == 1
    partition_dirs = {
        path.split("/")[0] for path in read_data_files(f"{lake.gold}/2m-Sales")
    }
    assert partition_dirs == {"country=Aland", "country=__HIVE_DEFAULT_PARTITION__"}


def test_stage_rejects_overwriting_source_or_stage_root(spark, lake):
    with pytest.raises(ValueError, match="overlaps"):
        gold.build_gold(spark, "a.csv", lake.silver, lake.silver)
    with pytest.raises(ValueError, match="cannot name"):
        silver.build_silver(spark, ".csv", lake.raw, lake.silver)


def test_missing_raw_file_error_includes_file_name(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        silver.build_silver(spark, "absent.csv", str(tmp_path), lake.silver)


def test_rows_are_split_between_silver_and_quarantine(spark, lake):
    invalid_row = make_sale(country="", units_sold="many")
    raw_df = make_df(
        spark,
        [make_sale(), make_sale(), make_sale(ship_date=""), invalid_row, invalid_row],
        RAW_SCHEMA,
    )
    for _ in range(2):
        valid_df, quarantined_df = silver.quarantine_bad_rows(
            raw_df, lake.silver, f"{lake.root}/quarantine"
        )
    assert valid_df.count() == 2
    assert to_multiset(quarantined_df) == to_multiset(
        [(*invalid_row.values(), "country,units_sold")] * 2
    )


def test_workflow_registers_stage_tables_and_rerun_overwrites_them(spark, lake):
    first_run = run(spark, lake)
    assert count_rows_by_stage(spark, lake) == {"raw": 5, "silver": 4, "gold": 4}
    assert to_multiset(first_run.failed_urls.select("url", "status")) == to_multiset(
        [("h://gone", "fetch_failed")]
    )
    notes_df = spark.table(first_run.tables["gold"]).select("country", "note").dropna()
    assert to_multiset(notes_df) == to_multiset([("Borland", "x"), ("Borland", "y")])

    run(spark, lake, {"h://first": make_zip({"renamed.csv": make_csv(make_sale())})})
    assert count_rows_by_stage(spark, lake) == {"raw": 1, "silver": 1, "gold": 1}


def test_write_failure_skips_downstream_stages_and_resume_completes(spark, lake):
    def failing_rule(col):
        return when(col == "008", raise_error("made-up fault")).otherwise(col)

    with pytest.raises(workflow.StageFailed, match="silver"):
        run(spark, lake, rules={"country": failing_rule})
    assert (
        count_rows_by_stage(spark, lake) == {"raw": 5}
        and not to_local_path(lake.gold).exists()
    )

    run(spark, lake, dict.fromkeys(EXPORTS), resume=True)
    assert count_rows_by_stage(spark, lake) == {"raw": 5, "silver": 4, "gold": 4}

    files_before = read_data_files(lake.silver)
    with pytest.raises(workflow.StageFailed, match="silver"):
        run(spark, lake, rules={"country": failing_rule})
    assert read_data_files(lake.silver) == files_before


def test_raw_table_infers_types_and_keeps_tab_only_line_dropped_by_cleaning(
    spark, lake
):
    tables = run(
        spark,
        lake,
        {"h://a": make_zip({"a.csv": "Region,Units Sold,Unit Cost\nN,1,.5\n\t\n"})},
    ).tables
    assert to_multiset(spark.table(tables["raw"])) == to_multiset(
        [("N", 1, 0.5), ("\t", None, None)]
    )
    assert spark.table(tables["gold"]).count() == 1


def test_ingestion_preserves_file_names_and_build_silver_resolves_unsupported_names(
    spark, lake
):
    file_names = ["_b.csv", "n" * 210 + ".csv", "s.12:00.csv"]
    urls, mock_web = make_mock_web(
        spark,
        {
            "h://a": make_zip(
                {name: make_csv(make_sale(order_id=name[:3])) for name in file_names}
            )
        },
    )
    extract.ingest_raw(urls, lake.folder("raw", "sales"), mock_web)
    assert set(file_names[:2]) < {
        path.name for path in to_local_path(lake.raw).rglob("*.csv")
    }
    for name in file_names:
        assert to_multiset(
            silver.build_silver(spark, name, lake.raw, lake.silver).select("order_id")
        ) == to_multiset([(name[:3],)])


def test_build_gold_merges_silver_file_schemas(spark, lake):
    for name in ("channel", "note"):
        batch_df = sales.clean_sales(
            make_df(spark, [make_sale(order_id=name)], RAW_SCHEMA)
        ).withColumn(name, lit("x"))
        batch_df.write.mode("append").parquet(lake.folder("silver", "sales"))
    gold_df = gold.build_gold(spark, "sales.csv", lake.silver, lake.gold)
    assert to_multiset(gold_df.select("channel", "note")) == to_multiset(
        [("x", None), (None, "x")]
    )


def test_registration_failure_does_not_block_downstream_stages(
    spark, lake, monkeypatch
):
    def raise_catalog_error(*args, **kwargs):
        raise OSError("made-up catalog outage")

    monkeypatch.setattr(Database, "register_view", raise_catalog_error)
    with pytest.raises(workflow.RegistrationFailed, match="raw"):
        run(spark, lake)
    assert count_rows_by_stage(spark, lake) == {"silver": 4, "gold": 4}


def test_reconciliation_detects_row_missing_from_gold(spark):
    raw_df = make_df(
        spark, [make_sale(), make_sale(), make_sale(country="Borland")], RAW_SCHEMA
    )
    reconciliation_df = audits.reconcile_stages(
        raw_df,
        sales.clean_sales(raw_df),
        sales.clean_sales(raw_df).filter("country = 'Aland'"),
    )
    assert to_multiset(
        reconciliation_df.select("country", "duplicate_rows", "balanced")
    ) == to_multiset([("Aland", 1, True), ("Borland", 0, False)])


def test_countries_rank_by_profit_in_rounded_millions_then_by_name(spark):
    profits = {"A": 2_600_000, "B": 3_400_000, "C": 2_500_000, "D": 3_000_000}
    rows = [("R", country, Decimal(profit)) for country, profit in profits.items()]
    rows += [(None, "E", Decimal(-2_500_000)), (None, "F", None)]
    top_df = reports.top_countries_by_region(
        make_df(
            spark, rows, "region string, country string, total_profit decimal(10,2)"
        )
    )
    expected = [
        ("R", "A", 3, 1),
        ("R", "B", 3, 2),
        ("R", "C", 3, 3),
        (None, "E", -3, 1),
        (None, "F", None, 2),
    ]
    assert [tuple(row) for row in top_df.collect()] == expected
