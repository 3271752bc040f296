import bz2
import gzip
import lzma
import zipfile

import pyarrow as pa
from pyspark import TaskContext

from stagelake.sources import formats
from stagelake.sources.files import list_files
from stagelake.sources.formats import detect_formats
from tests.helpers import to_multiset, make_df, make_parquet, make_zip

CSV_TEXT = 'Name,Größe\n"a,b",1\n\nc,2\n'
CSV = ("csv", "utf-8", ",", 2, True)
NON_TEXT_PROPERTIES = (None, None, None, None)

# All files are synthetic; the "cut" samples are intentionally truncated.
SAMPLES = {
    "plain": (CSV_TEXT.encode(), "none", *CSV),
    "gzip": (gzip.compress(CSV_TEXT.encode()), "gzip", *CSV),
    "bzip2": (bz2.compress(CSV_TEXT.encode()), "bzip2", *CSV),
    "xz": (lzma.compress(CSV_TEXT.encode()), "xz", *CSV),
    "zstd": (pa.compress(CSV_TEXT.encode(), "zstd", asbytes=True), "zstd", *CSV),
    "zip": (make_zip({"a/": "", "b": CSV_TEXT}), "zip", *CSV),
    "empty zip": (make_zip({}), "zip", "empty", *NON_TEXT_PROPERTIES),
    "mark": (CSV_TEXT.encode("utf-8-sig"), "none", "csv", "utf-8-sig", ",", 2, True),
    "wide": (CSV_TEXT.encode("utf-16"), "none", "csv", "utf-16", ",", 2, True),
    "late latin": (
        b"a,b\n" * 100_000 + "é,b\n".encode("latin-1"),
        "none",
        "csv",
        "latin-1",
        ",",
        2,
        True,
    ),
    "semicolons": (b"a;1,5;x\r\nb;2;y\r\nc;3;z", "none", "csv", "utf-8", ";", 3, False),
    "tabs": (b"ORCHARD\tTrees\nx\t1\n", "none", "csv", "utf-8", "\t", 2, True),
    "pipes": (b"1/5/2014|a\n1/6/2014|b\n", "none", "csv", "utf-8", "|", 2, False),
    "prose": (
        b"Dear all, hello.\nNothing today.\nBye.",
        "none",
        "text",
        "utf-8",
        None,
        None,
        None,
    ),
    "json": (
        b'{"a": 1, "b": 2}\n{"a": 3, "b": 4}',
        "none",
        "json",
        "utf-8",
        None,
        None,
        None,
    ),
    "page": (b"\n<!DOCTYPE html><p>a,b", "none", "html", "utf-8", None, None, None),
    "xml": (b"<?xml version='1.0'?><a/>", "none", "xml", "utf-8", None, None, None),
    "parquet": (make_parquet(a=[1]), "none", "parquet", *NON_TEXT_PROPERTIES),
    "zipped parquet": (
        gzip.compress(make_parquet(a=[1])),
        "gzip",
        "parquet",
        *NON_TEXT_PROPERTIES,
    ),
    "cut parquet": (make_parquet(a=[1])[:-9], "none", "damaged", *NON_TEXT_PROPERTIES),
    "cut zip": (
        make_zip({"b": CSV_TEXT})[:-30],
        "zip",
        "damaged",
        *NON_TEXT_PROPERTIES,
    ),
    "cut gzip": (
        gzip.compress(CSV_TEXT.encode() * 50_000)[:-30],
        "gzip",
        "damaged",
        *NON_TEXT_PROPERTIES,
    ),
    "bytes": (bytes(range(256)), "none", "binary", *NON_TEXT_PROPERTIES),
    "blank": (b" \n", "none", "empty", *NON_TEXT_PROPERTIES),
}


def collect_classifications(files_df, key_column):
    formats_df = detect_formats(files_df).select(
        key_column,
        "compression",
        "format",
        "encoding",
        "delimiter",
        "column_count",
        "has_header",
    )
    return {row[0]: tuple(row[1:]) for row in formats_df.collect()}


def test_packed_files_are_classified_by_content(spark):
    rows = [(name, sample[0]) for name, sample in SAMPLES.items()] + [("null", None)]
    expected = {name: sample[1:] for name, sample in SAMPLES.items()} | {
        "null": ("none", "empty", *NON_TEXT_PROPERTIES)
    }
    assert (
        collect_classifications(
            make_df(spark, rows, "file_id string, body binary"), "file_id"
        )
        == expected
    )


def test_stored_files_are_classified_by_content(spark, tmp_path):
    for name, sample in SAMPLES.items():
        (tmp_path / name).write_bytes(sample[0])
    assert collect_classifications(list_files(spark, str(tmp_path)), "file_name") == {
        name: sample[1:] for name, sample in SAMPLES.items()
    }


def test_archive_members_are_classified_independently(spark):
    archive = make_zip(
        {"a.txt": "hi", "b": "intact", "c": CSV_TEXT}, zipfile.ZIP_STORED
    )
    # The second member is intentionally corrupted.
    files_df = make_df(
        spark, [(1, archive.replace(b"intact", b"broken"))], "file_id int, body binary"
    )
    formats_df = detect_formats(files_df).select("position", "member", "format")
    assert to_multiset(formats_df) == to_multiset(
        [(1, "a.txt", "text"), (2, "b", "damaged"), (3, "c", "csv")]
    )


def test_stored_archive_members_are_distributed_across_tasks_and_read_once(
    spark, tmp_path, monkeypatch
):
    members = {f"{line_count}.csv": "a,b\n" * line_count for line_count in range(1, 41)}
    (tmp_path / "many.zip").write_bytes(make_zip({"folder/": "", **members}))
    files_df = list_files(spark, str(tmp_path))
    formats_df = detect_formats(files_df, pack_bytes=200_000).select(
        "position", "member", "line_count"
    )
    assert to_multiset(formats_df) == to_multiset(
        (n + 1, f"{n}.csv", n) for n in range(1, 41)
    )

    def emit_partition_id(open_content, is_compressed):
        yield {"kind": str(TaskContext.get().partitionId())}

    monkeypatch.setattr(formats, "_inspect_content", emit_partition_id)
    assert (
        detect_formats(files_df, pack_bytes=200_000).select("format").distinct().count()
        > 1
    )
