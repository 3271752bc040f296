"""The command line: ``python -m stagelake <command>``, or the same through ``spark-submit``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, trim

from stagelake import sales
from stagelake.operators.cleaning import clean as clean_rows
from stagelake.plans import compaction, gold, incremental, reports, silver, workflow
from stagelake.plans.crawl import crawl_lake
from stagelake.plans.extract import ingest_new_sources, ingest_raw
from stagelake.plans.lake import Lake
from stagelake.queries.directory import all_queries
from stagelake.session import build_session
from stagelake.sources.catalog import query_tables
from stagelake.sources.csv_files import scan_csv
from stagelake.sources.results import save_result
from stagelake.sources.tables import scan_parquet, create_small_df

Command = Callable[[SparkSession, Namespace], None]

REPORTS = {
    "profit_by_region": reports.profit_by_region,
    "top_countries_by_region": reports.top_countries_by_region,
    "profit_rollup": reports.profit_rollup,
    "order_totals": reports.order_totals,
    "rank_orders": reports.rank_orders,
    "top_lines_by_country": reports.top_lines_by_country,
    "monthly_profit_trend": reports.monthly_profit_trend,
    "shipping_delays": reports.shipping_delays,
}


def _create_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.root, options.database)


def _crawl_tables(lake: Lake) -> list[str]:
    return [found.table for found in crawl_lake(lake) if found.table]


def _open_cataloged_lake(spark: SparkSession, options: Namespace) -> Lake:
    """The lake, with its database made current. Without a metastore, each new session must crawl it first."""
    lake = _create_lake(spark, options)
    if not spark.catalog.databaseExists(lake.database.name) and not _crawl_tables(lake):
        raise SystemExit(f"{lake.root} holds no tables")
    spark.catalog.setCurrentDatabase(lake.database.name)
    return lake


def _read_urls(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.url:
        return create_small_df(spark, zip(options.url), "url string")
    return (
        spark.read.text(options.url_list)
        .select(trim("value").alias("url"))
        .filter("url != ''")
    )


def _save_or_show(rows: DataFrame, results: str | None, name: str | None) -> None:
    if results and name:
        save_result(rows, results, name)
        print(f"saved as {results}/{name}")
    else:
        rows.show(truncate=60)


def run(spark: SparkSession, options: Namespace) -> None:
    """Take a list of URLs through raw, silver and gold."""
    outcome = workflow.run_workflow(
        _read_urls(spark, options),
        options.root,
        options.database,
        dataset=options.dataset,
        resume=options.resume,
    )
    print("\n".join(outcome.tables.values()))


def extract(spark: SparkSession, options: Namespace) -> None:
    """Download a list of URLs and land their CSV files in raw."""
    ingest = ingest_new_sources if options.resume else ingest_raw
    outcomes = ingest(
        _read_urls(spark, options),
        _create_lake(spark, options).folder("raw", options.dataset),
    )
    outcomes.groupBy("status").agg(count_distinct("url").alias("urls")).orderBy(
        "status"
    ).show()


def clean(spark: SparkSession, options: Namespace) -> None:
    """Clean one raw CSV file into a silver table."""
    silver.build_silver(
        spark,
        options.file_name,
        options.source,
        options.target,
        num_files=options.num_files,
    )


def partition(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a silver table as a partitioned gold table."""
    gold.build_gold(
        spark, options.file_name, options.source, options.target, options.by
    )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Replace a dataset's silver and gold with a complete export that lies in raw."""
    print(
        "\n".join(
            workflow.full_refresh(
                _create_lake(spark, options), options.file_name
            ).values()
        )
    )


def append(spark: SparkSession, options: Namespace) -> None:
    """Clean a CSV delivery and add the rows that silver does not hold yet."""
    lake = _create_lake(spark, options)
    delivery = clean_rows(scan_csv(spark, options.delivery), sales.TYPE_RULES)
    table = incremental.append_new_rows(
        delivery, lake.folder("silver", options.dataset), options.batch
    )
    print(lake.register("silver", options.dataset, table.schema))


def upsert(spark: SparkSession, options: Namespace) -> None:
    """Merge corrections and new order lines into gold."""
    lake = _create_lake(spark, options)
    rejected = f"{lake.folder('reports', options.dataset)}/rejected_updates"
    updates = scan_parquet(spark, options.updates)
    table = incremental.upsert_gold(
        updates, lake.folder("gold", options.dataset), rejected
    )
    print(lake.register("gold", options.dataset, table.schema, gold.BY_COUNTRY))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files in each country folder of gold."""
    folder = _create_lake(spark, options).folder("gold", options.dataset)
    files = compaction.compact_partitions(spark, folder, sales.PARTITION_COLUMN)
    files.agg(
        *(F.sum(name).alias(name) for name in ("files_before", "files_after"))
    ).show()


def crawl(spark: SparkSession, options: Namespace) -> None:
    """Register every table of a lake as storage shows it."""
    print("\n".join(_crawl_tables(_create_lake(spark, options))))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL on a lake's tables."""
    lake = _open_cataloged_lake(spark, options)
    _save_or_show(
        query_tables(spark, options.statement, dict(options.parameter)),
        lake.results,
        options.save_as,
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Run a sales report on a dataset's gold table."""
    lake = _open_cataloged_lake(spark, options)
    rows = REPORTS[options.name](spark.table(lake.table("gold", options.dataset)))
    _save_or_show(rows, lake.results, options.save_as)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _save_or_show(
        all_queries()[options.name](spark, options.tables),
        options.results,
        options.name,
    )


def _lake_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--root", required=True, help="the folder that holds the stages"
    )
    parser.add_argument(
        "--database", default="lake", help="the catalog database (default: %(default)s)"
    )


def _dataset_options(parser: ArgumentParser) -> None:
    _lake_options(parser)
    parser.add_argument(
        "--dataset",
        default=sales.DATASET,
        help="the dataset's name (default: %(default)s)",
    )


def _url_options(parser: ArgumentParser) -> None:
    sources = parser.add_mutually_exclusive_group(required=True)
    sources.add_argument(
        "--url", action="append", help="the URL of a ZIP file; may be repeated"
    )
    sources.add_argument(
        "--url-list", help="a text file, or a folder of them, with one URL per line"
    )
    parser.add_argument(
        "--resume", action="store_true", help="skip URLs that have landed before"
    )


def _file_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "file_name",
        help="the raw CSV file; the text before its first dot names the dataset",
    )


def _stage_options(parser: ArgumentParser) -> None:
    _file_options(parser)
    parser.add_argument(
        "--source", required=True, help="the folder of the stage to read"
    )
    parser.add_argument(
        "--target", required=True, help="the folder of the stage to write"
    )


def _saving_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save-as",
        metavar="NAME",
        help="save the result as CSV instead of showing its start",
    )


def _name_and_value(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> ArgumentParser:
    """The parser of all commands. The chosen one is returned as ``command``."""
    top = ArgumentParser(
        "stagelake", description="Turn zipped CSV exports into queryable tables."
    )
    top.add_argument(
        "--local-cores", type=int, metavar="N", help="run on N cores of this machine"
    )
    commands = top.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *shared_options: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in shared_options:
            add_options(subparser)
        return subparser

    add(run, _url_options, _dataset_options)
    add(extract, _url_options, _dataset_options)

    parser = add(clean, _stage_options)
    parser.add_argument(
        "--num-files", type=int, metavar="N", help="write exactly N files"
    )

    parser = add(partition, _stage_options)
    parser.add_argument(
        "--by",
        nargs="+",
        default=gold.BY_COUNTRY,
        metavar="COLUMN",
        help="default: country",
    )

    add(refresh, _file_options, _lake_options)

    parser = add(append, _dataset_options)
    parser.add_argument(
        "delivery", help="a CSV file, or a folder of them with one header"
    )
    parser.add_argument(
        "--batch",
        type=int,
        required=True,
        help="the number with which new rows are marked",
    )

    parser = add(upsert, _dataset_options)
    parser.add_argument(
        "updates",
        help="a Parquet table of the sales columns as text, sent_at and update_id",
    )

    add(compact, _dataset_options)
    add(crawl, _lake_options)

    parser = add(sql, _lake_options, _saving_options)
    parser.add_argument("statement", help="SQL, with :name for each parameter")
    parser.add_argument(
        "--parameter",
        type=_name_and_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    parser = add(report, _dataset_options, _saving_options)
    parser.add_argument("name", choices=REPORTS)

    parser = add(query)
    parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of the Parquet input tables"
    )
    parser.add_argument(
        "--results",
        help="save the result as CSV in this folder instead of showing its start",
    )
    return top


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("stagelake").setLevel(logging.INFO)
    options.command(build_session(local_cores=options.local_cores), options)
