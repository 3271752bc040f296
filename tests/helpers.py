"""Helpers for building small test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stagelake import sales
from stagelake.queries.inputs import SCHEMAS
from stagelake.sources.tables import create_small_df
from stagelake.sources.web import Web

HEADER_LINE = ",".join(sales.HEADER)
RAW_SCHEMA = SCHEMAS["raw_sales"]
UPDATE_SCHEMA = SCHEMAS["sales_updates"]
RESPONSE_SCHEMA = SCHEMAS["remote_files"]

_VALID_SALE_LINE = (
    "North,Aland,Pumps,High,1/5/2023,1,1/9/2023,2,10.00,6.00,20.00,12.00,8.00"
)


def make_sale(**overrides) -> dict:
    """Build a raw sales row from valid defaults and the given field overrides."""
    return {**dict(zip(sales.COLUMNS, _VALID_SALE_LINE.split(","))), **overrides}


def update(update_id, sent_day, **overrides) -> dict:
    """Build a raw update sent on ``sent_day`` of January 2025; None gives a null ``sent_at``."""
    sent_at = sent_day and datetime(2025, 1, sent_day)
    return {
        "update_id": update_id,
        "sent_at": sent_at,
        "received_at": datetime(2025, 2, 1),
        **make_sale(**overrides),
    }


def make_csv(*rows: dict) -> str:
    return (
        "\n".join(
            [
                HEADER_LINE,
                *(",".join(value or "" for value in row.values()) for row in rows),
            ]
        )
        + "\n"
    )


def make_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_parquet(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def corrupt_first_page(parquet_bytes: bytes) -> bytes:
    """Corrupt the first page of a Parquet file, leaving its footer intact."""
    return parquet_bytes[:4] + b"\xff" * 20 + parquet_bytes[24:]


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, or from dicts whose values are in schema order."""
    return create_small_df(
        spark,
        (tuple(row.values()) if isinstance(row, dict) else row for row in rows),
        schema,
    )


def make_mock_web(spark, body_by_url: dict):
    """Return a DataFrame of URLs and a mock ``Web`` that serves each URL's body, or a 404 if it is None."""
    responses_df = make_df(
        spark,
        [
            (url, 404 if body is None else 200, body)
            for url, body in body_by_url.items()
        ],
        RESPONSE_SCHEMA,
    )
    return responses_df.select("url"), Web(responses=responses_df)


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def collect_tuples(df) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def to_local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def read_data_files(location) -> dict[str, bytes]:
    """Return the contents of all non-hidden files under a folder, keyed by relative path."""
    root = to_local_path(str(location))
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if not any(p[0] in "_." for p in path.parts)
    }


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
