"""Pipeline orchestration: run the stages sequentially and register each output in the catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stagelake import sales
from stagelake.operators.cleaning import TypeRules, clean
from stagelake.plans.crawl import (
    TableLayout,
    crawl_raw_dataset,
    crawl_table,
    vanished_partitions,
)
from stagelake.plans.extract import (
    failed_urls,
    ingest_new_sources,
    ingest_raw,
    is_outage,
    open_landed_files,
)
from stagelake.plans.gold import BY_COUNTRY
from stagelake.plans.lake import Lake
from stagelake.plans.silver import build_silver, get_dataset_name
from stagelake.sources.catalog import table_name
from stagelake.sources.results import report_findings
from stagelake.sources.tables import (
    replace_parquet,
    scan_parquet_or_empty,
    write_partitioned,
)
from stagelake.sources.web import LIVE_WEB, Web

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str):
        super().__init__(f"the {stage} stage failed; later stages were not started")
        self.stage = stage


class RegistrationFailed(RuntimeError):
    """Raised when all data was written but catalog registration failed for one or more stages."""

    def __init__(self, errors: Mapping[str, BaseException]):
        super().__init__(
            f"the data is complete, but these stages are not registered: {', '.join(errors)}"
        )
        self.errors = dict(errors)


@dataclass(frozen=True)
class WorkflowRun:
    """The result of a run: each stage's qualified table name and the URLs that yielded no data."""

    tables: Mapping[str, str]
    failed_urls: DataFrame


@contextmanager
def _stage_context(name: str) -> Iterator[None]:
    log.info("starting the %s stage", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name) from error


def _register_stage_table(stage: str, action: Callable[[], str]) -> str:
    try:
        return action()
    except Exception as error:
        log.error("the %s table could not be registered: %s", stage, error)
        raise


def _collect_registered_tables(
    registrations: Mapping[str, Future[str]],
) -> dict[str, str]:
    errors = {
        stage: future.exception()
        for stage, future in registrations.items()
        if future.exception()
    }
    if errors:
        raise RegistrationFailed(errors) from next(iter(errors.values()))
    return {stage: future.result() for stage, future in registrations.items()}


def _dataset_has_rows(lake: Lake, dataset: str) -> bool:
    paths = (lake.folder(stage, dataset) for stage in ("silver", "gold"))
    return any(
        not scan_parquet_or_empty(lake.spark, path, StructType()).isEmpty()
        for path in paths
    )


def run_workflow(
    urls: DataFrame,
    root: str,
    database: str,
    *,
    dataset: str = sales.DATASET,
    columns: Sequence[str] = sales.COLUMNS,
    rules: TypeRules = sales.TYPE_RULES,
    by: Sequence[str] = BY_COUNTRY,
    web: Web = LIVE_WEB,
    resume: bool = False,
) -> WorkflowRun:
    """Load the ZIP files at ``urls`` into ``<dataset>_raw``, ``<dataset>_silver`` and ``<dataset>_gold``.

    All landed CSV files form one dataset, with ``columns`` first and any extra columns as strings. Silver
    and gold are overwritten on each run. With ``resume``, URLs that were already ingested are skipped.
    If no listed URL is ingested and the tables already have rows, they are preserved and the raw stage fails.

    Each stage starts only after the previous one succeeds; there are no retries, and a failure raises
    ``StageFailed``. Each stage is registered while the next one runs, so a slow or failing catalog does
    not block processing. A failed registration raises ``RegistrationFailed`` at the end.
    """
    lake = Lake(urls.sparkSession, root, database)
    raw_path = lake.folder("raw", dataset)
    extract = ingest_new_sources if resume else ingest_raw
    registrations: dict[str, Future[str]] = {}

    with ThreadPoolExecutor(max_workers=1) as pool:

        def submit_registration(stage: str, action: Callable[[], str]) -> None:
            registrations[stage] = pool.submit(
                inheritable_thread_target(lake.spark)(_register_stage_table),
                stage,
                action,
            )

        with _stage_context("raw"):
            outcomes = extract(urls, raw_path, web)
            if _dataset_has_rows(lake, dataset) and is_outage(outcomes):
                raise ConnectionError(
                    f"none of the listed URLs landed; the ledger in {raw_path} tells why"
                )
            files = open_landed_files(outcomes, raw_path).as_dataset(dataset)
            report_findings(
                files.refused(), lake.folder("reports", dataset), "refused_files"
            )
            column_names = files.columns(first=columns)
        submit_registration(
            "raw",
            lambda: crawl_raw_dataset(
                files, lake.database, table_name(dataset, "raw"), columns
            )[0],
        )

        with _stage_context("silver"):
            raw_df = replace(files, visible_only=True).table(column_names)
            silver_df = replace_parquet(
                clean(raw_df, rules), lake.folder("silver", dataset)
            )
        submit_registration(
            "silver", lambda: lake.register("silver", dataset, silver_df.schema)
        )

        with _stage_context("gold"):
            write_partitioned(silver_df, lake.folder("gold", dataset), by)
        submit_registration(
            "gold", lambda: lake.register("gold", dataset, silver_df.schema, by)
        )

    return WorkflowRun(_collect_registered_tables(registrations), failed_urls(outcomes))


def full_refresh(
    lake: Lake,
    raw_file_name: str,
    rules: TypeRules = sales.TYPE_RULES,
    by: Sequence[str] = BY_COUNTRY,
    **csv_options: str | bool,
) -> dict[str, str]:
    """Rebuild a dataset's silver and gold tables from a full export in raw, and crawl both.

    Partitions absent from the export are deleted from storage and reported, but remain in the
    catalog. Returns the qualified table names of both stages.
    """
    spark = lake.spark
    dataset = get_dataset_name(raw_file_name)
    silver_df = build_silver(
        spark, raw_file_name, lake.raw, lake.silver, rules, **csv_options
    )
    silver_path = lake.folder("silver", dataset)
    silver_table = crawl_table(
        lake.database, table_name(dataset, "silver"), silver_path, "silver"
    )

    gold_table_existed = spark.catalog.tableExists(lake.table("gold", dataset))
    gold_path = lake.folder("gold", dataset)
    write_partitioned(silver_df, gold_path, by)
    layout = TableLayout(silver_df.schema, tuple(by))
    gold_table = crawl_table(
        lake.database, table_name(dataset, "gold"), gold_path, "gold", layout
    )
    if gold_table_existed and by:
        stale_partitions = vanished_partitions(spark, gold_table, gold_path)
        report_findings(
            stale_partitions, lake.folder("reports", dataset), "vanished_partitions"
        )
    return {"silver": silver_table, "gold": gold_table}
