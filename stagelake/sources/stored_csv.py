"""Read CSV files from storage.

Tasks read byte ranges of only the listed files and return blocks of complete lines with the file's header
already attached. Lines are therefore split and parsed in the JVM, and never joined or shuffled.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, lit, sequence

from stagelake.functions import csv_text
from stagelake.functions.paths import SCANNED_FILE_SQL
from stagelake.operators.joins import choose_join_strategy
from stagelake.operators.partitioning import (
    get_max_partition_bytes,
    repartition_by_keys,
    target_task_count,
)
from stagelake.sources.catalog import Database
from stagelake.sources.csv_files import CsvFiles, describe_headers
from stagelake.sources.file_io import CHUNK_BYTES, FileRow, open_file
from stagelake.sources.files import list_files, map_files
from stagelake.sources.scratch import materialize, create_scratch_folder
from stagelake.sources.tables import write_parquet

# Broadcast threshold for a catalog view's headers (about a million files). Above it, queries shuffle the lines.
HEADERS_BROADCAST_BYTES = 512 << 20

_FILE_PATTERN = "*.csv"
_BLOCKS_PER_BATCH = 32
_SALTS_PER_FILE = 64

# Make Spark's CSV reader return unsplit lines and skip each file's header: the separator is
# a Unicode noncharacter, and quoting is disabled.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "sep": chr(0xFFFF),
    "quote": "",
    "lineSep": "\n",
    "recursiveFileLookup": "true",
    "pathGlobFilter": _FILE_PATTERN,
}

# True if Spark's CSV reader discovers the file and treats the same line as its header.
_SPARK_READABLE_PREDICATE = f"""
    left(substring_index(path, '/', -1), 1) NOT IN ('_', '.') AND endswith(path, '.csv')
    AND {csv_text.is_visible("array_join(header, ',')")}
"""


def _read_header_line(file: FileRow) -> Iterator[FileRow]:
    def strip_line_ending(line: bytes) -> bytes:
        return line.removesuffix(b"\n").removesuffix(b"\r")

    with open_file(file) as stream:
        line = stream.readline().removeprefix(codecs.BOM_UTF8)
        while line and not strip_line_ending(line).strip(b" "):
            line = stream.readline()
        data_range = {
            "data_start": stream.tell(),
            "data_end": stream.seek(0, io.SEEK_END),
        }
    yield {
        "header_line": strip_line_ending(line).decode(errors="replace"),
        **data_range,
    }


def _read_blocks(part: FileRow) -> Iterator[FileRow]:
    """Yield blocks of lines from a file split. A line that spans a boundary belongs to the split it starts in."""
    with open_file({"path": part["_path"]}) as stream:
        stream.seek(part["_start"] - 1)
        stream.readline()
        while (remaining := part["_end"] - stream.tell()) > 0:
            if not (
                block := stream.read(min(remaining, CHUNK_BYTES) - 1)
                + stream.readline()
            ):
                raise OSError(f"{part['_path']} has shrunk since its header was read")
            yield {"_block": block.decode(errors="replace")}


@dataclass(frozen=True)
class StoredCsv(CsvFiles):
    """Uncompressed UTF-8 CSV files under ``folder``, as listed in ``headers``.

    If ``visible_only`` is set, data lines containing only spaces and control characters are skipped.
    """

    folder: str
    headers: DataFrame
    visible_only: bool = False

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, files: DataFrame | None = None
    ) -> StoredCsv:
        """Open the ``*.csv`` files under ``folder``, or the files listed in ``files`` if given."""
        files = list_files(spark, folder, _FILE_PATTERN) if files is None else files
        schema = "header_line string, data_start bigint, data_end bigint"
        header_lines = map_files(
            repartition_by_keys(files, "path"), _read_header_line, schema
        )
        return cls(folder, materialize(describe_headers(header_lines)))

    def _lines(self, *file_columns: Column | str) -> DataFrame:
        """Return one row per data line of the valid files, with ``file_columns`` followed by ``line``."""
        spark = self.headers.sparkSession
        files = self.headers.filter("problem IS NULL AND data_start < data_end")
        split_bytes = get_max_partition_bytes(spark)
        column_names = files.select(*file_columns).columns
        starts = explode(
            sequence("data_start", col("data_end") - 1, lit(split_bytes))
        ).alias("_start")
        splits = files.select(
            *file_columns,
            col("path").alias("_path"),
            col("data_end").alias("_end"),
            starts,
        )
        splits = splits.withColumn("_end", least("_end", col("_start") + split_bytes))

        num_tasks = max(
            target_task_count(spark),
            (files.agg(F.sum("data_end")).first()[0] or 0) // split_bytes,
        )
        blocks = map_files(
            splits.repartition(num_tasks),
            _read_blocks,
            "_block string",
            column_names,
            _BLOCKS_PER_BATCH,
        )
        lines = blocks.select(
            *column_names, explode(expr(csv_text.split_lines("_block"))).alias("line")
        )
        return lines.filter(
            (csv_text.is_visible if self.visible_only else csv_text.is_filled)("line")
        )

    def records(self, *file_columns: Column | str) -> DataFrame:
        valid_df = self.headers.filter("problem IS NULL")
        header_lines = valid_df.select(
            *file_columns, lit(True).alias("is_header"), col("header").alias("fields")
        )
        parsed_columns = {
            "is_header": lit(False),
            "fields": expr(csv_text.fields("line")),
        }
        return header_lines.union(
            self._lines(*file_columns)
            .withColumns(parsed_columns)
            .select(*header_lines.columns)
        )

    def records_sql(self, database: Database, name: str) -> str:
        """Register the backing tables and return the SQL for a view of the records.

        A view can only use Spark's built-in reader, so the few lines it skips are stored in a separate table.
        If the headers are too large to broadcast, the join key is salted by file split to avoid skew.
        """
        index_folder = database.location or create_scratch_folder(database.spark)

        def write_and_register(df: DataFrame, table: str) -> str:
            schema = write_parquet(df, f"{index_folder}/{table}").schema
            return database.register_table(
                table, f"{index_folder}/{table}", schema, stage="raw"
            )

        readable_df = self.headers.filter(
            f"problem IS NULL AND {_SPARK_READABLE_PREDICATE}"
        ).select("path", "dataset", "names")
        strategy = choose_join_strategy(readable_df, HEADERS_BROADCAST_BYTES)
        num_salts = 1 if strategy == "broadcast" else _SALTS_PER_FILE
        salted_headers = readable_df.withColumn(
            "salt", explode(lit(list(range(num_salts))))
        )
        all_lines = self._lines(
            "dataset", "names", expr(_SPARK_READABLE_PREDICATE).alias("suits")
        )
        skipped_lines = all_lines.filter(
            f"NOT (suits AND {csv_text.is_visible('line')})"
        ).drop("suits")
        lines_table = database.register_table(
            f"{name}_lines",
            self.folder,
            "line string",
            stage="raw",
            file_format="csv",
            options=_WHOLE_LINE_CSV_OPTIONS,
        )
        line_sql = csv_text.strip_carriage_return("line")
        salt_sql = f"pmod(hash(_metadata.file_block_start), {num_salts})"
        return f"""
            SELECT dataset, names, {csv_text.fields("line")} AS fields
            FROM (
                SELECT /*+ {strategy}(headers) */ dataset, names, line
                FROM (SELECT {SCANNED_FILE_SQL} AS path, {salt_sql} AS salt, {line_sql} AS line FROM {lines_table})
                JOIN {write_and_register(salted_headers, f"{name}_headers")} AS headers USING (path, salt)
                UNION ALL TABLE {write_and_register(skipped_lines, f"{name}_further_lines")}
            )
        """

    def by_dataset(self, datasets: Sequence[str]) -> list[CsvFiles]:
        return [
            replace(self, headers=self.headers.filter(col("dataset") == dataset))
            for dataset in datasets
        ]

    def as_dataset(self, dataset: str) -> StoredCsv:
        """Return a copy with all files assigned to ``dataset``, regardless of file name."""
        return replace(self, headers=self.headers.withColumn("dataset", lit(dataset)))
