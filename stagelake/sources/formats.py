"""Detect file formats from file content.

The Python workers only decompress files and decode text. Delimiter detection runs as Spark
expressions over all lines of the text.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import lzma
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    greatest,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from stagelake.operators.partitioning import repartition_by_keys
from stagelake.sources.archives import PACK_BYTES, read_directory
from stagelake.sources.file_io import (
    CORRUPT_FILE_ERRORS,
    FileRow,
    iter_chunks,
    open_file,
)
from stagelake.sources.files import map_files

# Leading bytes that identify each compression codec, file format and encoding.
COMPRESSION_MAGIC_BYTES = {
    b"PK\x03\x04": "zip",
    b"PK\x05\x06": "zip",
    b"\x1f\x8b": "gzip",
    b"BZh": "bzip2",
    b"\xfd7zXZ\x00": "xz",
    b"\x28\xb5\x2f\xfd": "zstd",
}
FORMAT_MAGIC_BYTES = {b"PAR1\x15": "parquet", b"ORC": "orc", b"Obj\x01": "avro"}
ENCODING_BOMS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

DELIMITERS = (",", ";", "\t", "|")

# Text is considered delimited if at least this fraction of lines matches the first line's delimiter count.
MIN_CONSISTENT_RATIO = 0.5

# Patterns that identify other text formats by the start of the first line.
_HTML_START = r"(?i)\A\s*<(!doctype html|html|head|body)"
_XML_START = r"\A\s*<[?\w]"
_JSON_START = r'\A\s*(\{\s*("|\}|\z)|\[\s*([-\d"{\[\]]|\z))'

_BLOCK_SCHEMA = (
    "compression string, position int, member string, kind string, "
    "encoding string, first_line string, block_number int, block string"
)
_BLOCK_CHARACTERS = 256 << 10
_BLOCKS_PER_BATCH = 64
_BINARY_CHARACTER = re.compile("[\x00-\x08\x0e-\x19]")
_QUOTED_TEXT = r'"[^"\n]*+"'


def _match_magic_bytes(stream: BinaryIO, signatures: Mapping[bytes, str]) -> str | None:
    prefix = stream.peek(8)
    return next(
        (
            kind
            for signature, kind in signatures.items()
            if prefix.startswith(signature)
        ),
        None,
    )


def _decompress(stream: BinaryIO, compression: str | None) -> BinaryIO:
    if compression is None:
        return stream
    if compression == "zstd":
        return pa.CompressedInputStream(stream, "zstd")
    return {"gzip": gzip, "bzip2": bz2, "xz": lzma}[compression].open(stream)


def _has_parquet_footer(stream: BinaryIO, is_compressed: bool) -> bool:
    if not is_compressed:
        stream.seek(-4, io.SEEK_END)
    trailing_bytes = b""
    for chunk in iter_chunks(stream):
        trailing_bytes = (trailing_bytes + chunk)[-4:]
    return trailing_bytes == b"PAR1"


def _read_text_blocks(stream: BinaryIO) -> Iterator[FileRow]:
    encoding = _match_magic_bytes(stream, ENCODING_BOMS) or "utf-8"
    reader = io.TextIOWrapper(stream, encoding, errors="surrogateescape")
    block = first_line = next(
        (line for line in iter(reader.readline, "") if line.strip()), ""
    )
    if not first_line:
        yield {"kind": "empty"}
    block_number = 0
    while block := block + reader.read(_BLOCK_CHARACTERS) + reader.readline():
        if _BINARY_CHARACTER.search(block):
            yield {"kind": "binary"}
            return
        utf8_bytes = block.encode(errors="replace")
        yield {
            "encoding": encoding if utf8_bytes.decode() == block else "latin-1",
            "first_line": first_line.rstrip("\n").encode(errors="replace"),
            "block_number": block_number,
            "block": utf8_bytes,
        }
        block, block_number = "", block_number + 1


def _inspect_content(
    open_content: Callable[[], BinaryIO], is_compressed: bool
) -> Iterator[FileRow]:
    """Yield text content in blocks of whole lines, or the ``kind`` of non-text content."""
    try:
        with io.BufferedReader(open_content()) as stream:
            kind = _match_magic_bytes(stream, FORMAT_MAGIC_BYTES)
            if kind == "orc" and not _BINARY_CHARACTER.search(
                stream.peek().decode("latin-1")
            ):
                kind = None
            if kind == "parquet" and not _has_parquet_footer(stream, is_compressed):
                kind = "damaged"
            yield from [{"kind": kind}] if kind else _read_text_blocks(stream)
    except CORRUPT_FILE_ERRORS:
        yield {"kind": "damaged"}


def _split_member_ranges(file: FileRow, pack_bytes: int) -> Iterator[FileRow]:
    """Split a ZIP into member index ranges. Other files, and ZIPs listing no members, yield one unbounded range."""
    with open_file(file) as stream:
        is_zip = _match_magic_bytes(stream, COMPRESSION_MAGIC_BYTES) == "zip"
    members = read_directory(file, pack_bytes) if is_zip else [{}]
    for pack_id, pack_members in groupby(members, lambda member: member.get("pack")):
        positions = [member.get("position") for member in pack_members]
        yield (
            {}
            if pack_id is None
            else {"_start": positions[0] - 1, "_end": positions[-1]}
        )


def _inspect_members(stream: BinaryIO, pack: slice) -> Iterator[FileRow]:
    try:
        archive = zipfile.ZipFile(stream)
    except CORRUPT_FILE_ERRORS:
        yield {"kind": "damaged"}
        return
    if all(entry.is_dir() for entry in archive.infolist()):
        yield {"kind": "empty"}
    for position, entry in enumerate(archive.infolist()[pack], start=pack.start + 1):
        if not entry.is_dir():
            for result in _inspect_content(
                partial(archive.open, entry), is_compressed=True
            ):
                yield {"position": position, "member": entry.filename, **result}


def _inspect_file(file: FileRow) -> Iterator[FileRow]:
    with io.BufferedReader(open_file(file)) as stream:
        compression = _match_magic_bytes(stream, COMPRESSION_MAGIC_BYTES)
        if compression == "zip":
            results = _inspect_members(
                stream, slice(file.get("_start") or 0, file.get("_end"))
            )
        else:
            results = _inspect_content(
                partial(_decompress, stream, compression), compression is not None
            )
        for result in results:
            yield {"compression": compression, **result}


def _strip_quoted_text(line: str) -> Column:
    return when(
        col(line).contains('"'), regexp_replace(line, _QUOTED_TEXT, "")
    ).otherwise(col(line))


def _count_occurrences(text: Column | str, delimiter: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(delimiter)))


def _looks_like_header(line: str, delimiter_col: str) -> Column:
    """Check whether a line looks like a header: most fields contain letters and none is a number or date."""
    fields = split(line, concat(lit("["), col(delimiter_col), lit("]")))
    has_number_or_date = exists(
        fields, lambda field: field.rlike(r'\A[\s"]*+[-+$]?+\.?+\d[-+\d\s.,:/eET"]*+\z')
    )
    text_field_count = array_size(F.filter(fields, lambda field: field.rlike(r"\p{L}")))
    return ~has_number_or_date & (text_field_count * 2 > array_size(fields))


def _count_block_lines(blocks_df: DataFrame) -> DataFrame:
    """Replace each block with its ``line_count`` and, per delimiter, how many lines match the first line's count."""

    def score_delimiter(delimiter: str) -> Column:
        expected_count = _count_occurrences("bare_first_line", delimiter)
        delimiter_counts = transform(
            "bare_lines", lambda line: _count_occurrences(line, delimiter)
        )
        match_count = array_size("bare_lines") - array_size(
            array_remove(delimiter_counts, expected_count)
        )
        return struct(
            when(expected_count > 0, match_count).otherwise(0).alias("lines"),
            (expected_count + 1).alias("columns"),
        )

    non_blank_lines = F.filter(split("block", "\n"), lambda line: trim(line) != "")
    stripped_cols = {
        "bare_first_line": _strip_quoted_text("first_line"),
        "bare_lines": split(_strip_quoted_text("block"), "\n"),
    }
    stats_cols = {
        "line_count": array_size(non_blank_lines),
        "fits": array(*map(score_delimiter, DELIMITERS)),
    }
    return (
        blocks_df.withColumns(stripped_cols)
        .withColumns(stats_cols)
        .drop("block", *stripped_cols)
    )


def _delimiter_consistency(place: int) -> Column:
    """Count the lines across a file's blocks whose ``DELIMITERS[place]`` count matches the first line's."""
    score = col("fits")[place]
    delimiter = lit(DELIMITERS[place])
    return struct(
        F.sum(score["lines"]).alias("lines"),
        F.max(score["columns"]).alias("columns"),
        delimiter.alias("mark"),
    )


def _file_format() -> Column:
    first_line = col("first_line")
    text_format = (
        when(first_line.rlike(_HTML_START), "html")
        .when(first_line.rlike(_XML_START), "xml")
        .when(first_line.rlike(_JSON_START), "json")
        .when(col("best.lines") >= MIN_CONSISTENT_RATIO * col("line_count"), "csv")
        .otherwise("text")
    )
    return coalesce("kind", text_format)


def detect_formats(files_df: DataFrame, pack_bytes: int = PACK_BYTES) -> DataFrame:
    """Detect each file's format. The non-``body`` columns must include ``file_id`` and form a unique key.

    Adds ``format`` (csv, json, html, xml, text, parquet, orc, avro, binary, empty or damaged) and
    ``compression``; for text, ``encoding`` and ``line_count``; and for csv, ``delimiter``,
    ``column_count`` and ``has_header``. Compressed files are classified by their decompressed content; a ZIP
    produces one row per ``member``, with its ``position``. Members of a stored ZIP are distributed across
    tasks in packs of about ``pack_bytes``; an inline ZIP is extracted by the task that reads its row.
    """
    key_cols = [name for name in files_df.columns if name != "body"]
    if "body" not in files_df.columns:
        packs_df = map_files(
            files_df,
            partial(_split_member_ranges, pack_bytes=pack_bytes),
            "_start int, _end int",
        )
        files_df = repartition_by_keys(packs_df, "file_id", "_start")
    blocks_df = map_files(
        files_df, _inspect_file, _BLOCK_SCHEMA, key_cols, _BLOCKS_PER_BATCH
    )
    file_stats_df = (
        _count_block_lines(
            repartition_by_keys(blocks_df, "file_id", "position", "block_number")
        )
        .groupBy(*key_cols, "position", "member", "compression")
        .agg(
            # latin-1 sorts first, so a single non-UTF-8 block marks the whole file as latin-1.
            *(F.min(name).alias(name) for name in ("kind", "encoding", "first_line")),
            F.sum("line_count").alias("line_count"),
            greatest(*map(_delimiter_consistency, range(len(DELIMITERS)))).alias(
                "best"
            ),
        )
    )
    is_text = col("kind").isNull()
    is_csv = col("format") == "csv"
    return file_stats_df.withColumn("format", _file_format()).select(
        *key_cols,
        "position",
        "member",
        "format",
        coalesce("compression", lit("none")).alias("compression"),
        when(is_text, col("encoding")).alias("encoding"),
        when(is_text, col("line_count")).alias("line_count"),
        when(is_csv, col("best.mark")).alias("delimiter"),
        when(is_csv, col("best.columns")).alias("column_count"),
        when(is_csv, _looks_like_header("first_line", "best.mark")).alias("has_header"),
    )
