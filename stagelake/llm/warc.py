"""Write web pages to ``.warc.zst`` archives and read archive records into a DataFrame."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from stagelake.llm.dictionaries import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Codec,
    train_dictionary,
)
from stagelake.llm.grouping import bounded_sample, join_lookup
from stagelake.llm.shard_files import require_empty_folder, write_shards
from stagelake.llm.warc_format import (
    dictionary_frame,
    format_record,
    read_archive,
    split_archive,
)
from stagelake.operators.partitioning import get_max_partition_bytes, target_task_count
from stagelake.sources.file_io import FileRow, open_file
from stagelake.sources.files import list_files, map_files
from stagelake.sources.scratch import materialize

ARCHIVE_BYTES = 1 << 30
# Close to Spark's row size limit. Also stops a decompression bomb from exhausting executor memory.
RECORD_LIMIT_BYTES = 1 << 30

# Offset bucket size. Requested records that start in the same bucket of an archive are fetched together.
_STRETCH_BYTES = 16 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_page_record(page: dict, date: str) -> bytes:
    original_id = page.get("original_id")
    is_revisit = original_id not in (None, page["page_id"])
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(original_id, page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        warc_headers,
        http_headers % len(page["payload"]) + (b"" if is_revisit else page["payload"]),
    )


def _serialize_archive(
    pages: Iterator[dict],
    summary: dict,
    dictionary: bytes,
    date: str,
    archive_bytes: int,
) -> Iterator[bytes]:
    compressor = Codec(dictionary).compressor()
    size = 0
    yield dictionary_frame(dictionary)
    for count, page in enumerate(pages, 1):
        frame = compressor.compress(_format_page_record(page, date))
        yield frame
        summary["n_records"] = count
        if (size := size + len(frame)) >= archive_bytes:
            return


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    sample_rows: int = SAMPLE_ROWS,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``); return one row per archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored in full
    and the others become revisit records. ``location`` must be new or empty. The dictionary is trained on the
    short records in a sample of at most ``sample_rows`` and affects only archive size.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Revisits never reference a page
    with a null id. Duplicate rows produce identical records. Other columns are ignored, and empty input
    produces no archives.
    """
    location = require_empty_folder(pages.sparkSession, location)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    captures_df = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )

    sample_df = bounded_sample(captures_df, sample_rows, col("page_id"))
    short_pages = sample_df.filter(octet_length("payload") <= SAMPLE_BYTES).collect()
    dictionary = train_dictionary(
        _format_page_record(page.asDict(), date) for page in short_pages
    )

    digest_groups = captures_df.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates_df = digest_groups.agg(
        F.min("page_id").alias("original_id"), F.count("*").alias("n")
    ).filter("n > 1")
    records_df = join_lookup(
        captures_df, materialize(duplicates_df.drop("n")), "digest", spread=["page_id"]
    )
    writer = partial(
        _serialize_archive,
        dictionary=dictionary,
        date=date,
        archive_bytes=archive_bytes,
    )
    return write_shards(records_df, location, ".warc.zst", writer, "n_records bigint")


def _read_splits(splits_df: DataFrame, strict: bool, limit_bytes: int) -> DataFrame:
    """Repartition archive splits (``path``, byte ``ranges``, total ``n_bytes``) and read their records."""

    def read_split(split: FileRow) -> Iterator[FileRow]:
        with open_file(split) as stream:
            for record in read_archive(stream, limit_bytes, split["ranges"]):
                if strict and "error" in record:
                    raise ValueError(
                        f"{split['path']} at byte {record['offset']}: {record['error']}"
                    )
                yield record

    spark = splits_df.sparkSession
    splits_df = materialize(splits_df)
    n_partitions = max(
        target_task_count(spark),
        (splits_df.agg(F.sum("n_bytes")).first()[0] or 0)
        // get_max_partition_bytes(spark),
    )
    partitioned_df = splits_df.repartitionByRange(
        n_partitions, "path", col("ranges")[0][0]
    )
    schema = "offset bigint, frame_bytes bigint, headers map<string,string>, payload binary, error string"
    get_header = col("headers").getItem
    return map_files(
        partitioned_df, read_split, schema, keep=["path"], rows_per_batch=256
    ).withColumns(
        {
            "record_id": get_header("warc-record-id"),
            "record_type": get_header("warc-type"),
            "page_id": get_header("page-id").try_cast("bigint"),
            "url": get_header("warc-target-uri"),
            "refers_to_record": get_header("warc-refers-to"),
        }
    )


def read_archives(
    spark: SparkSession,
    location: str,
    strict: bool = True,
    limit_bytes: int = RECORD_LIMIT_BYTES,
    range_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``location``, returning one row per record.

    Columns: ``path``, ``offset`` and ``frame_bytes`` of the record's frame, ``record_id``, ``record_type``,
    ``page_id``, ``url``, ``refers_to_record``, all ``headers`` keyed by lowercase name, ``payload`` and ``error``.

    Validates frame checksums, required headers, lengths and declared digests. A record that is invalid or
    exceeds ``limit_bytes`` fails the job if ``strict``, and otherwise becomes a row with ``error`` set.

    Tasks stream splits of about ``range_bytes``, so large archives are decoded in parallel. Computing the splits
    takes an extra pass over the archive; archives smaller than twice ``range_bytes`` are read only once.
    """

    def compute_splits(file: FileRow) -> Iterator[FileRow]:
        with open_file(file) as stream:
            for start, end in split_archive(stream, range_bytes, limit_bytes):
                yield {"ranges": [[start, end]], "n_bytes": end - start}

    archives_df = list_files(spark, location, "*.warc.zst").select("path")
    return _read_splits(
        map_files(
            archives_df, compute_splits, "ranges array<array<bigint>>, n_bytes bigint"
        ),
        strict,
        limit_bytes,
    )


def fetch_records(
    index_df: DataFrame, strict: bool = True, limit_bytes: int = RECORD_LIMIT_BYTES
) -> DataFrame:
    """Read only the records identified by ``path``, ``offset`` and ``frame_bytes`` in ``index_df``.

    Output and validation match ``read_archives``. Pass a filtered index to avoid decoding other records.
    Entries are deduplicated, rows with a null in any of these columns are dropped, and other columns are ignored.
    """
    offset, size = (col(name).cast("bigint") for name in ("offset", "frame_bytes"))
    locations_df = index_df.select("path", "offset", "frame_bytes").dropna().distinct()
    splits_df = locations_df.groupBy(
        "path", floor(offset / _STRETCH_BYTES).alias("stretch")
    ).agg(
        sort_array(collect_list(array(offset, offset + size))).alias("ranges"),
        F.sum(size).alias("n_bytes"),
    )
    return _read_splits(splits_df, strict, limit_bytes)


def resolve_revisits(records_df: DataFrame, inherited_cols: list[str]) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its original response, adding its page id as ``refers_to``.

    ``records_df`` holds rows from ``read_archives``. Inherit ``payload`` or smaller columns derived from it. The
    input is materialized once, so drop unneeded columns first. Revisits with no matching response get nulls.
    """
    records_df = materialize(records_df)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.filter(is_revisit).drop("refers_to", *inherited_cols)
    responses_df = records_df.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    referenced_df = responses_df.join(
        revisits_df.select("refers_to_record").distinct(), "refers_to_record"
    )
    originals_df = materialize(referenced_df.dropDuplicates(["refers_to_record"]))
    resolved_df = join_lookup(
        revisits_df, originals_df, "refers_to_record", spread=["record_id"]
    )
    return (
        records_df.filter(~is_revisit)
        .withColumn("refers_to", lit(None).cast("bigint"))
        .unionByName(resolved_df)
    )
