import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from stagelake.llm import warc
from stagelake.llm.dictionaries import Codec, train_dictionary
from stagelake.llm.warc_format import (
    dictionary_frame,
    format_record,
    read_archive,
    split_archive,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string, payload string"
FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-05-06T07:08:09Z",
    "WARC-Target-URI": "http://a.example/",
    "WARC-Block-Digest": "sha1:"
    + base64.b32encode(hashlib.sha1(b"body").digest()).decode(),
}
VALID_RECORD = format_record(FIELDS, b"body")
DICTIONARY = train_dictionary(
    format_record(FIELDS, generate_text(seed).encode()) for seed in range(200)
)


def records(archive: bytes, limit_bytes: int = 1 << 20) -> list[dict]:
    return list(read_archive(io.BytesIO(archive), limit_bytes))


def make_archive(*contents: bytes) -> bytes:
    return dictionary_frame(DICTIONARY) + b"".join(
        map(Codec(DICTIONARY).compressor().compress, contents)
    )


def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, without_broadcasts
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_html = generate_text(0, 200_000) + "\r\n\r\nWARC/1.1\r\n"
    responses = [
        (3, at_threshold),
        (5, below_threshold),
        (6, below_threshold),
        (7, None),
        (8, ""),
        (9, long_html),
        (9, long_html),
    ]
    responses += [(page_id, generate_text(page_id)) for page_id in range(100, 300)]
    revisits = [(page_id, at_threshold) for page_id in (4, None, *range(300, 400))]
    urls = [None, "http://a.example/ü x\r\nWARC-Type: forged"]
    pages = [
        (page_id, urls[(page_id or 0) % 2], html, "", "")
        for page_id, html in revisits + responses
    ]

    manifest = warc.write_archives(
        make_df(spark, pages, PAGE_SCHEMA), str(tmp_path), archive_bytes=10_000
    )
    assert sum(file.n_records for file in manifest.collect()) == len(pages)
    assert all(
        path.read_bytes()[:4] == struct.pack("<I", 0x184D2A5D)
        for path in tmp_path.iterdir()
    )
    resolved_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path)), ["payload"]
    )
    assert to_multiset(
        resolved_df.select("page_id", "record_type", "refers_to", "payload")
    ) == to_multiset(
        [
            (page_id, "response", None, (html or "").encode())
            for page_id, html in responses
        ]
        + [(page_id, "revisit", 3, html.encode()) for page_id, html in revisits]
    )


def test_reads_third_party_archives():
    raw_dictionary_frame = struct.pack("<II", 0x184D2A5D, len(DICTIONARY)) + DICTIONARY
    skippable_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    folded_header_record = VALID_RECORD.replace(
        b"WARC/1.1", b"WARC/1.0\r\nX-Note: one\r\n\ttwo"
    )
    repeated_byte_record = format_record(
        {**FIELDS, "WARC-Block-Digest": None}, b"a" * 500_000
    )
    unsized_frame = zstandard.ZstdCompressor(write_content_size=False).compress(
        repeated_byte_record
    )
    first, second = records(
        raw_dictionary_frame
        + skippable_frame
        + Codec(DICTIONARY).compressor().compress(folded_header_record)
        + unsized_frame
    )
    assert (first["headers"]["x-note"], first["offset"]) == (
        "one two",
        len(raw_dictionary_frame + skippable_frame),
    )
    assert second["payload"] == b"a" * 500_000


# All corruption in the tests below is simulated.
@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"HTTP/1.1", "WARC version"),
        (b"Content-Length: 4", b"Content-Length: 3", "does not end there"),
        (b"Content-Length: 4", b"Content-Length: 40", "does not end there"),
        (
            b"Content-Length: 4",
            b"Content-Length: 4\r\nContent-Length: 4",
            "content-length is missing, repeated",
        ),
        (b"2024-05-06T", b"yesterday ", "warc-date"),
        (b"WARC-Target-URI", b"Other", "needs warc-target-uri"),
        (b"WARC-Type:", b"WARC Type", "malformed header line"),
        (b"body", b"bodx", "warc-block-digest"),
        (
            b"WARC-Block-Digest: sha1:",
            b"WARC-Payload-Digest: sha1:A",
            "warc-payload-digest",
        ),
        (b"body", b"b" * 2_000_000, "larger than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_invalid_record_and_continues(old, new, complaint):
    invalid_record, next_record = records(
        make_archive(VALID_RECORD.replace(old, new), VALID_RECORD)
    )
    assert complaint in invalid_record["error"] and next_record["payload"] == b"body"


def test_corrupt_frames_are_reported():
    valid_archive = make_archive(VALID_RECORD, VALID_RECORD)
    assert "ends inside" in records(valid_archive[:-2])[-1]["error"]
    assert (
        "checksum"
        in records(valid_archive[:-1] + bytes([valid_archive[-1] ^ 1]))[-1]["error"]
    )
    assert "no Zstandard frame" in records(valid_archive + b"junk")[-1]["error"]
    assert all(
        "ictionary" in record["error"]
        for record in records(valid_archive[len(dictionary_frame(DICTIONARY)) :])
    )


def test_read_archives_is_strict_by_default(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        make_archive(VALID_RECORD, VALID_RECORD)[:-2]
    )
    permissive_df = warc.read_archives(spark, str(tmp_path), strict=False)
    assert to_multiset(permissive_df.select("payload", "error")) == to_multiset(
        [(b"body", None), (None, "the archive ends inside a frame")]
    )
    with pytest.raises(PythonException, match="cut.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("range_bytes", [1, 300, 5000, 1 << 20])
def test_range_reads_return_same_records_and_errors_as_full_read(range_bytes):
    # Random bytes are incompressible, so the frame embedded in this payload appears verbatim in the archive.
    inner_frame = Codec(DICTIONARY).compressor().compress(VALID_RECORD)
    random_bytes = random.Random(0).randbytes
    outer_record = format_record(
        {**FIELDS, "WARC-Block-Digest": None},
        random_bytes(200_000) + inner_frame + random_bytes(100_000),
    )
    base_archive = make_archive(
        *[VALID_RECORD] * 20, outer_record, b"no record", *[VALID_RECORD] * 20
    )
    assert base_archive.count(inner_frame) == 41
    for archive in (
        base_archive,
        base_archive[:-2],
        base_archive + b"junk" + base_archive,
        base_archive[:30] + b"?" * 9 + base_archive[39:],
        b"",
    ):
        ranges = split_archive(io.BytesIO(archive), range_bytes, 1 << 20)
        range_records = [
            record
            for byte_range in ranges
            for record in read_archive(io.BytesIO(archive), 1 << 20, [byte_range])
        ]
        assert range_records == records(archive)


def make_numbered_archive(count: int) -> bytes:
    return make_archive(
        *(
            format_record({**FIELDS, "Page-ID": page_id}, b"body")
            for page_id in range(count)
        )
    )


def test_large_archive_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.warc.zst").write_bytes(make_numbered_archive(500))
    records_df = warc.read_archives(spark, str(tmp_path), range_bytes=2000)
    page_ids, partition_ids = zip(
        *records_df.selectExpr("page_id", "spark_partition_id()").collect()
    )
    assert sorted(page_ids) == list(range(500)) and len(set(partition_ids)) == 4


def test_fetch_records_reads_only_indexed_frames(spark, tmp_path):
    archive = make_numbered_archive(10)
    path = tmp_path / "indexed.warc.zst"
    index_rows = [
        (str(path), record["offset"], record["frame_bytes"], "x")
        for record in records(archive)
    ]
    path.write_bytes(
        archive[: index_rows[4][1]]
        + b"junk"
        + archive[index_rows[4][1] + 4 : index_rows[9][1]]
    )

    def fetch(rows):
        index_df = make_df(
            spark, rows, "path string, offset int, frame_bytes int, ranges string"
        )
        return to_multiset(
            warc.fetch_records(index_df, strict=False).select("page_id", "error")
        )

    assert fetch(
        [index_rows[7], index_rows[2], index_rows[7], (None, 0, 1, "x")]
    ) == to_multiset([(2, None), (7, None)])
    assert fetch([index_rows[4], index_rows[5], index_rows[9]]) == to_multiset(
        [
            (None, "no Zstandard frame starts here"),
            (5, None),
            (None, "the archive ends before this frame"),
        ]
    )
    assert not fetch([])
