"""List, validate and extract ZIP archives in parallel.

The input is a file table with a unique ``url``. Archive members are listed as rows, selected in Spark
and extracted in batches ("packs"), so a large archive is distributed across tasks.
"""

from __future__ import annotations

import zipfile
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from stagelake.functions.names import dataset_name, landing_path, safe_file_name
from stagelake.operators.partitioning import repartition_by_keys
from stagelake.sources.file_io import (
    CORRUPT_FILE_ERRORS,
    FileRow,
    iter_chunks,
    open_file,
    publish_file,
    stage_file,
)
from stagelake.sources.files import map_files
from stagelake.sources.locations import qualify_path
from stagelake.sources.scratch import materialize, temporary_folder

PACK_BYTES = 128 << 20

# Each member counts as at least this size, which caps the number of members per pack.
_MIN_MEMBER_BYTES = 64 << 10


def read_directory(archive: FileRow, pack_bytes: int) -> Iterator[FileRow]:
    """Yield the ``list_members`` rows for one archive. Runs on an executor."""
    try:
        with open_file(archive) as stream, zipfile.ZipFile(stream) as zip_file:
            entries = zip_file.infolist()
    except CORRUPT_FILE_ERRORS as error:
        yield {"error": repr(error)}
        return
    if not entries:
        yield {}
    cumulative_bytes = 0
    for position, entry in enumerate(entries, start=1):
        pack_id = cumulative_bytes // pack_bytes
        yield {
            "position": position,
            "member": entry.filename,
            "size_bytes": entry.file_size,
            "pack": pack_id,
        }
        cumulative_bytes += max(entry.file_size, _MIN_MEMBER_BYTES)


def list_members(archives_df: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Read each archive's central directory without extracting anything.

    Adds ``position`` (1-based), ``member`` (including directories), its declared ``size_bytes``, and ``pack``,
    which batches consecutive members by ``pack_bytes``. An empty or unreadable archive produces one row
    with a null member; an unreadable one also has an ``error``.
    """
    member_schema = (
        "position int, member string, size_bytes bigint, pack bigint, error string"
    )
    return map_files(
        archives_df, partial(read_directory, pack_bytes=pack_bytes), member_schema
    )


def select_members(
    members: DataFrame, suffix: str = ".csv", nested: bool = False
) -> DataFrame:
    """Add a ``selected`` flag, plus the target ``file_name`` and ``dataset`` for selected members.

    The suffix is case-sensitive. Members in subdirectories are selected only if ``nested`` is set, and use
    their base name to prevent path traversal such as ``../x.csv``.
    """
    member = col("member")
    is_allowed_depth = lit(nested) | ~member.contains("/")
    is_selected = coalesce(member.endswith(suffix) & is_allowed_depth, lit(False))
    file_name = when(is_selected, safe_file_name(substring_index(member, "/", -1)))
    return members.withColumns(
        {
            "selected": is_selected,
            "file_name": file_name,
            "dataset": dataset_name(file_name),
        }
    )


def _extract_members(pack: FileRow, staging: str) -> Iterator[FileRow]:
    """Extract a pack's selected members to staging. The rest are read to EOF to verify their checksums.

    The final row has no file and holds only the ``error``, if any.
    """
    try:
        with open_file(pack) as stream, zipfile.ZipFile(stream) as zip_file:
            for member in pack["members"]:
                with zip_file.open(
                    zip_file.infolist()[member["position"] - 1]
                ) as member_stream:
                    if member["selected"]:
                        yield {
                            **member,
                            **stage_file(iter_chunks(member_stream), staging),
                        }
                    for _ in iter_chunks(member_stream):
                        pass
    except CORRUPT_FILE_ERRORS as error:
        yield {"error": repr(error)}
    else:
        yield {}


def _stage_members(members: DataFrame, staging: str) -> DataFrame:
    member_struct = when(
        col("position").isNotNull(),
        struct("position", "member", "selected", "file_name"),
    )
    packs_df = (
        repartition_by_keys(members, "url", "pack")
        .groupBy("url", "pack", "path")
        .agg(sort_array(collect_list(member_struct)).alias("members"))
    )
    staged_schema = "member string, file_name string, staged string, size_bytes bigint, sha256 string, error string"
    return materialize(
        map_files(
            packs_df,
            partial(_extract_members, staging=staging),
            staged_schema,
            keep=["url"],
        )
    )


def _find_rejected_archives(staged: DataFrame) -> DataFrame:
    """Return one row per archive that fails validation, with its ``status`` and ``error``."""
    name_stats_df = staged.groupBy("url", "file_name").agg(
        count("file_name").alias("uses"), F.min("error").alias("damage")
    )
    archive_stats_df = name_stats_df.groupBy("url").agg(
        F.min("damage").alias("damage"),
        F.sum("uses").alias("files"),
        F.min(when(col("uses") > 1, col("file_name"))).alias("clashing_name"),
    )
    status = (
        when(col("damage").isNotNull(), "bad_archive")
        .when(col("files") == 0, "no_csv")
        .when(col("clashing_name").isNotNull(), "name_clash")
    )
    collision_error = concat(lit("several members would land as "), "clashing_name")
    error = coalesce("damage", collision_error, lit("no member was selected"))
    return archive_stats_df.select(
        "url", status.alias("status"), error.alias("error")
    ).dropna(subset="status")


def _publish_staged_file(file: FileRow) -> Iterator[FileRow]:
    publish_file(file["staged"], file["path"])
    yield {"status": "landed"}


def unzip_archives(
    archives_df: DataFrame,
    destination: str,
    suffix: str = ".csv",
    nested: bool = True,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Extract the selected members of stored archives (``url``, ``path``) under ``destination``.

    Extraction is all-or-nothing per archive. Members are extracted once to a hidden staging directory and
    published only after all of them pass validation. The source archives are left in place.

    Returns one ``landed`` row per written file, with ``member``, ``file_name``, ``path``, ``size_bytes``
    and ``sha256``. Each rejected archive produces one row with an ``error`` and a ``status`` of
    ``bad_archive``, ``no_csv`` or ``name_clash``.
    """
    spark = archives_df.sparkSession
    destination = qualify_path(spark, destination)
    members_df = list_members(
        repartition_by_keys(archives_df.select("url", "path"), "url"), pack_bytes
    )
    with temporary_folder(spark, destination) as staging_dir:
        staged_df = _stage_members(
            select_members(members_df, suffix, nested), staging_dir
        )
        rejected_df = _find_rejected_archives(staged_df)
        accepted_df = (
            staged_df.dropna(subset="staged")
            .join(rejected_df, "url", "left_anti")
            .withColumn("path", landing_path(destination, "url", "file_name"))
        )
        metadata_cols = ["url", "member", "file_name", "path", "size_bytes", "sha256"]
        landed_df = map_files(
            repartition_by_keys(accepted_df, "path"),
            _publish_staged_file,
            "status string",
            keep=metadata_cols,
        )
        return materialize(landed_df.unionByName(rejected_df, allowMissingColumns=True))
