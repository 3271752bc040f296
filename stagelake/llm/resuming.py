"""Run pipeline stages with checkpoints so that an interrupted run can resume after its last completed stage.

Each stage attempt writes to a new folder, then adds a marker file named after a digest of its input. A later
run reuses a folder only if the marker matches its own input. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from stagelake.llm.queries import load
from stagelake.queries.inputs import input_table_path
from stagelake.sources.files import list_files
from stagelake.sources.locations import (
    child_path,
    exists,
    list_subfolders,
    write_marker,
)
from stagelake.sources.scratch import scratch_scope
from stagelake.sources.tables import scan_parquet

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
"""A pipeline stage. Takes the session, the previous stage's output and the input tables folder."""


class StageCheckpoint(NamedTuple):
    """A stage's output, its location and whether it was reused from an earlier run."""

    name: str
    location: str
    rows: DataFrame
    reused: bool


def _table_fingerprint(spark: SparkSession, location: str) -> str:
    """Return a fingerprint that changes whenever one of the table's files is added, removed or rewritten."""
    return str(
        list_files(spark, location)
        .agg(bit_xor(xxhash64("path", "size_bytes", "landed_at")))
        .first()[0]
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], tables: str, output: str
) -> list[StageCheckpoint]:
    """Run the ``documents`` table through the named stages, checkpointing each under ``<output>/<name>``.

    If ``documents`` or ``labels`` have changed, all stages rerun, and rerunning a stage also reruns everything
    downstream. Changes to a stage's code are not detected; use a new ``output`` in that case. A stage's
    scratch tables are cleaned up as soon as its result is written.
    """
    docs = load(spark, tables, "documents")
    checkpoints = []
    lineage_id = " ".join(
        _table_fingerprint(spark, input_table_path(tables, name))
        for name in ("documents", "labels")
    )
    for name, stage in stages:
        folder, marker = (
            child_path(output, name),
            f"_MADE_FROM_{hashlib.sha256(lineage_id.encode()).hexdigest()}",
        )
        completed = [
            attempt
            for attempt in list_subfolders(spark, folder)
            if exists(spark, f"{folder}/{attempt}/{marker}")
        ]
        lineage_id = min(completed, default=uuid.uuid4().hex)
        location = f"{folder}/{lineage_id}"
        if not completed:
            with scratch_scope(spark):
                stage(spark, docs, tables).write.parquet(location)
            write_marker(spark, f"{location}/{marker}")
        docs = scan_parquet(spark, location)
        checkpoints.append(
            StageCheckpoint(name, location, docs, reused=bool(completed))
        )
    return checkpoints
