"""Pure Python reference implementations used to verify the Spark jobs."""

import csv
import hashlib
import io
import re
import zipfile
import zlib
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from stagelake import sales

_WHITESPACE = " \t\n\r\x0b\x0c"
_TYPE_NAMES = {
    pa.string(): "string",
    pa.date32(): "date",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.float64(): "double",
}


def table(tables_dir, name) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def to_int(text):
    match = re.fullmatch(
        r"([+-]?)(?=[0-9.])([0-9]*)(\.[0-9]*)?", (text or "").strip(_WHITESPACE)
    )
    number = int(match[1] + (match[2] or "0")) if match else None
    return number if match and -(2**31) <= number < 2**31 else None


def to_decimal(text):
    text = (text or "").strip(_WHITESPACE)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
        or abs(float(text)) > 1e9
    ):
        return None
    rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def to_date(text):
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text or "")
    try:
        return date(int(match[3]), int(match[1]), int(match[2])) if match else None
    except ValueError:
        return None


def typed(row: dict) -> tuple:
    converters = {
        "string": lambda text: text or None,
        "date": to_date,
        "int": to_int,
        "decimal(10,2)": to_decimal,
    }
    return tuple(
        converters[data_type](row.get(name)) for name, data_type in sales.TYPES.items()
    )


def get_extra_fields(row: dict) -> frozenset:
    return frozenset(
        (name, value)
        for name, value in row.items()
        if name not in sales.COLUMNS and value
    )


def silver(tables_dir) -> list[dict]:
    return [
        dict(zip(sales.COLUMNS, row))
        for row in {typed(row) for row in table(tables_dir, "raw_sales")}
    ]


def sum_or_none(values):
    values = [value for value in values if value is not None]
    return sum(values) if values else None


def read_csv(content, visible_only=False) -> tuple[list[str] | None, list[dict]]:
    """Parse CSV text into normalized column names and rows, or ``(None, [])`` if the file is rejected."""
    lines = re.split(r"\r?\n", (content or "").removeprefix("\N{BYTE ORDER MARK}"))
    lines = [line for line in lines if line.strip(" ")]
    lines = lines[:1] + [
        line for line in lines[1:] if max(line) > " " or not visible_only
    ]
    records = [next(csv.reader([line.replace("\r", "\0")])) for line in lines]
    records = [[field.replace("\0", "\r") for field in record] for record in records]
    names = [name.replace(" ", "_").lower() for name in records[0]] if records else []
    if not names or len(set(names)) < len(names):
        return None, []
    return names, [
        {name: value or None for name, value in zip(names, record)}
        for record in records[1:]
    ]


def unzip(body, nested) -> tuple[str, list[tuple[str, str, bytes]]]:
    """Return the archive's status and the member name, file name and content of each extracted CSV file."""
    try:
        with zipfile.ZipFile(io.BytesIO(body or b"")) as archive:
            members = [
                (entry.filename, archive.read(entry)) for entry in archive.infolist()
            ]
    except (zipfile.BadZipFile, zlib.error):
        return "bad_archive", []
    csv_files = [
        (name, name.split("/")[-1].replace(" ", "-"), content)
        for name, content in members
        if name.endswith(".csv") and (nested or "/" not in name)
    ]
    if not csv_files:
        return "no_csv", []
    return (
        ("landed", csv_files)
        if len({name for _, name, _ in csv_files}) == len(csv_files)
        else ("name_clash", [])
    )


def get_successful_downloads(tables_dir) -> dict[str, bytes | None]:
    return {
        row["url"]: row["body"]
        for row in table(tables_dir, "remote_files")
        if row["http_status"] == 200
    }


def ingest(tables_dir) -> dict[str, tuple[str, list]]:
    bodies = get_successful_downloads(tables_dir)
    urls = {row["url"] for row in table(tables_dir, "source_urls")} - {None}
    return {
        url: unzip(bodies[url], nested=False) if url in bodies else ("fetch_failed", [])
        for url in urls
    }


def read_csv_rows(files, visible_only=False) -> list[dict]:
    return [
        row
        for _, _, content in files
        for row in read_csv(content.decode(), visible_only)[1]
    ]


def raw_columns(contents) -> list[tuple]:
    """Return the name, inferred type, file count, total row count and non-null count for each CSV column."""
    files = [(names, rows) for names, rows in map(read_csv, contents) if names]
    rows = [row for _, file_rows in files for row in file_rows]
    patterns = {
        "bigint": r"[+-]?[0-9]{1,18}",
        "double": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?",
    }
    profiles = []
    for name in {name for names, _ in files for name in names}:
        values = [row[name] for row in rows if row.get(name)]
        matching_types = (
            dtype
            for dtype, pattern in patterns.items()
            if values and all(re.fullmatch(pattern, v) for v in values)
        )
        file_count = sum(name in names for names, _ in files)
        profiles.append(
            (name, next(matching_types, "string"), file_count, len(rows), len(values))
        )
    return profiles


def fingerprint(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def read_valid_parquet_files(tables_dir) -> list[tuple[str, int, pa.Table]]:
    valid_files = []
    for row in table(tables_dir, "parquet_files"):
        try:
            valid_files.append(
                (
                    row["dataset"],
                    row["file_id"],
                    pq.read_table(io.BytesIO(row["body"] or b"")),
                )
            )
        except (OSError, pa.ArrowInvalid):
            continue
    return valid_files


def to_spark_type_name(arrow_type) -> str:
    return (
        _TYPE_NAMES.get(arrow_type)
        or f"decimal({arrow_type.precision},{arrow_type.scale})"
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components that have at least two nodes."""
    components = {}
    for src, dst in edges:
        if src != dst and components.get(src) is not components.get(dst, ()):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
