"""Convert a stream of updates into a changelog of additions and retractions for incremental aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    lpad,
    pmod,
    struct,
    substr,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from stagelake import sales
from stagelake.streaming.runtime import STATE_BUCKETS

_HEX_DIGITS = 16
_VERSIONS_SCHEMA = pa.schema({"line": pa.string(), "version": pa.string()})


def _to_sortable_string(number: Column) -> Column:
    """Encode a bigint as a fixed-width, order-preserving string, with nulls sorting first."""
    unsigned = number.cast("bigint").bitwiseXOR(lit(-(1 << 63)))
    return coalesce(lpad(F.hex(unsigned), _HEX_DIGITS, "0"), lit("-" * _HEX_DIGITS))


def _get_latest_versions(versions: pa.Table) -> pa.Table:
    latest = versions.group_by("line", use_threads=False).aggregate(
        [("version", "max")]
    )
    return latest.rename_columns(_VERSIONS_SCHEMA.names)


def _preaggregate_latest_versions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop superseded versions before the shuffle, since Spark does no map-side combine for grouped state."""
    for batch in batches:
        yield from _get_latest_versions(pa.table(batch)).to_batches()


def _serialize_versions(versions: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, _VERSIONS_SCHEMA, options=options) as writer:
        writer.write_table(versions.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_versions(serialized: bytes) -> pa.Table:
    return pa.ipc.open_stream(
        serialized, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _update_version_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge incoming rows into a bucket's state and yield the old and new version of each changed order line."""
    stored = (
        _deserialize_versions(state.get[0])
        if state.exists
        else _VERSIONS_SCHEMA.empty_table()
    )
    chunks = (
        pa.table([pdf["line"], pdf["version"]], schema=_VERSIONS_SCHEMA)
        for pdf in arrivals
    )
    incoming = _get_latest_versions(pa.concat_tables(chunks))
    old_versions = stored["version"].take(pc.index_in(incoming["line"], stored["line"]))
    is_newer = pc.greater(incoming["version"], old_versions).fill_null(True)
    upserts = incoming.filter(is_newer)
    if upserts.num_rows:
        unchanged = stored.filter(pc.invert(pc.is_in(stored["line"], upserts["line"])))
        state.update((_serialize_versions(pa.concat_tables([unchanged, upserts])),))
        yield pd.DataFrame(
            {
                "old": old_versions.filter(is_newer).to_numpy(),
                "new": upserts["version"].to_numpy(),
            }
        )


def build_version_changelog(
    updates: DataFrame, columns: Sequence[str], num_buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit ``columns`` with ``sign`` 1 for each newer order line version and -1 for the version it replaces.

    The state holds one version per line, encoded as a string prefixed with its ``sent_at`` and ``update_id``.
    Each state entry costs a Python call, so lines are hashed into ``num_buckets`` entries and identified within
    a bucket by their full key. The bucket count must not change for the lifetime of a checkpoint.
    """
    sent_micros = expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', sent_at)"
    )
    version = concat(
        _to_sortable_string(sent_micros),
        _to_sortable_string(col("update_id")),
        to_json(struct(*columns)),
    )
    versions_df = updates.select(
        to_json(array(*sales.LINE_KEY)).alias("line"), version.alias("version")
    )
    changes_df = (
        versions_df.mapInArrow(_preaggregate_latest_versions, versions_df.schema)
        .withColumn("bucket", pmod(xxhash64("line"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _update_version_state,
            "old string, new string",
            "versions binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    changelog_df = changes_df.selectExpr(
        "stack(2, -1, old, 1, new) AS (sign, version)"
    ).dropna()
    values = from_json(
        substr("version", lit(2 * _HEX_DIGITS + 1)), updates.select(*columns).schema
    )
    return changelog_df.select("sign", values.alias("values")).select(
        "sign", "values.*"
    )
