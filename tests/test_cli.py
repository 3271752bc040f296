from pathlib import Path

import pytest

from stagelake import cli
from stagelake.queries.directory import all_queries
from tests.helpers import (
    UPDATE_SCHEMA,
    to_multiset,
    make_csv,
    read_data_files,
    make_df,
    to_local_path,
    make_sale,
    update,
    make_zip,
)


@pytest.fixture
def stagelake(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **kwargs: spark)
    yield lambda *args: cli.main([str(arg) for arg in args])
    spark.catalog.setCurrentDatabase("default")


def read_output_lines(location):
    return [
        line
        for _, content in sorted(read_data_files(location).items())
        for line in content.decode().splitlines()
    ]


def test_pipeline_runs_from_url_list_to_saved_report(stagelake, lake, tmp_path):
    (tmp_path / "a.zip").write_bytes(
        make_zip({"a.csv": make_csv(make_sale(total_profit="2600000"))})
    )
    (tmp_path / "urls.txt").write_text(f"{(tmp_path / 'a.zip').as_uri()}\n\n")
    lake_args = ("--root", lake.root, "--database", lake.database.name)
    stagelake("extract", "--url", (tmp_path / "a.zip").as_uri(), *lake_args)
    stagelake(
        "clean",
        "a.csv",
        "--source",
        lake.raw,
        "--target",
        lake.silver,
        "--num-files",
        1,
    )
    assert len(read_data_files(lake.folder("silver", "a"))) == 1

    stagelake("run", "--url-list", tmp_path / "urls.txt", "--resume", *lake_args)
    stagelake("report", "top_countries_by_region", "--save-as", "top", *lake_args)
    assert read_output_lines(f"{lake.results}/top") == [
        "region,country,profit_millions,n",
        "North,Aland,3,1",
    ]


def test_sql_crawls_separately_built_stages_before_first_query(
    stagelake, lake, tmp_path
):
    (tmp_path / "Web-Orders.csv").write_text(
        make_csv(make_sale(country="008"), make_sale())
    )
    stagelake("clean", "Web-Orders.csv", "--source", tmp_path, "--target", lake.silver)
    stagelake(
        "partition", "Web-Orders.csv", "--source", lake.silver, "--target", lake.gold
    )
    statement = 'SELECT country, total_profit FROM "web_orders_gold" WHERE country = :c'
    stagelake(
        "sql",
        statement,
        "--parameter",
        "c=008",
        "--save-as",
        "one",
        "--root",
        lake.root,
        "--database",
        lake.database.name,
    )
    assert read_output_lines(f"{lake.results}/one") == [
        "country,total_profit",
        "008,8.00",
    ]


def test_refreshed_dataset_supports_append_and_upsert(stagelake, spark, lake, tmp_path):
    to_local_path(lake.raw).mkdir()
    (to_local_path(lake.raw) / "sales.csv").write_text(make_csv(make_sale()))
    (tmp_path / "more.csv").write_text(make_csv(make_sale(), make_sale(order_id="2")))
    make_df(spark, [update(7, 5, country="Borland")], UPDATE_SCHEMA).write.parquet(
        str(tmp_path / "updates")
    )
    lake_args = ("--root", lake.root, "--database", lake.database.name)

    stagelake("refresh", "sales.csv", *lake_args)
    stagelake("append", tmp_path / "more.csv", "--batch", 1, *lake_args)
    stagelake("compact", *lake_args)
    stagelake("upsert", tmp_path / "updates", *lake_args)

    silver_df, gold_df = (
        spark.table(lake.table(stage, "sales")) for stage in ("silver", "gold")
    )
    assert to_multiset(silver_df.select("order_id", "first_batch")) == to_multiset(
        [("1", None), ("2", 1)]
    )
    assert to_multiset(
        gold_df.select("order_id", "country", "update_id")
    ) == to_multiset([("1", "Borland", 7)])


def test_report_exits_with_error_when_lake_has_no_tables(stagelake, lake):
    with pytest.raises(SystemExit, match="holds no tables"):
        stagelake(
            "report",
            "profit_by_region",
            "--root",
            lake.root,
            "--database",
            lake.database.name,
        )


def test_named_query_runs_against_tables_directory(stagelake, sample_tables, capsys):
    stagelake("query", "dataset_name", "--tables", sample_tables)
    assert "file_name" in capsys.readouterr().out


def test_every_named_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        "utf-8"
    )
    assert [
        name for name in all_queries() if f"| `{name}` |" not in documentation
    ] == []
