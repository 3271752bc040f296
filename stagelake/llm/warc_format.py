"""WARC records (ISO 28500) in Zstandard archives: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO

import zstandard

from stagelake.llm.dictionaries import Codec

_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = {struct.pack("<I", 0x184D2A50 + variant) for variant in range(16)}
_RUN_LENGTH_BLOCK = 1

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
# Fields required in every record, with their patterns, followed by those required per record type.
_MANDATORY_FIELDS = {
    "warc-type": re.compile(r"\S+"),
    "warc-record-id": re.compile(r"<\S+:\S+>"),
    "warc-date": re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?"),
    "content-length": re.compile(r"[0-9]{1,18}"),
}
_FIELDS_BY_TYPE = {
    "request": ["warc-target-uri"],
    "resource": ["warc-target-uri"],
    "response": ["warc-target-uri"],
    "revisit": ["warc-target-uri", "warc-profile"],
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class InvalidRecordError(ValueError):
    """Raised when a Zstandard frame or WARC record is invalid."""


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the archive's leading dictionary frame, or return empty bytes if there is no dictionary."""
    if not dictionary:
        return b""
    content = Codec(b"").compressor().compress(dictionary)
    return _DICTIONARY_MAGIC + struct.pack("<I", len(content)) + content


def format_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC/1.1 record, omitting fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _read_frame(stream: BinaryIO, limit_bytes: int) -> bytes:
    """Read one frame without decompressing it, using the sizes in its block headers. Return empty bytes at EOF."""
    frame = bytearray(stream.read(4))

    def consume(size: int) -> int:
        if len(frame) + size > limit_bytes:
            raise InvalidRecordError(f"the frame is larger than {limit_bytes} bytes")
        content = stream.read(size)
        if len(content) < size:
            raise InvalidRecordError("the archive ends inside a frame")
        frame.extend(content)
        return int.from_bytes(content[:4], "little")

    if bytes(frame) in _SKIPPABLE_MAGICS:
        consume(consume(4))
    elif frame == zstandard.FRAME_HEADER:
        has_checksum = consume(1) & 0b100
        consume(zstandard.frame_header_size(frame) - len(frame))
        is_last = False
        while not is_last:
            block_header = consume(3)
            is_last, block_type, size = (
                block_header & 1,
                block_header >> 1 & 0b11,
                block_header >> 3,
            )
            consume(1 if block_type == _RUN_LENGTH_BLOCK else size)
        consume(4 if has_checksum else 0)
    elif frame:
        raise InvalidRecordError("no Zstandard frame starts here")
    return bytes(frame)


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > limit_bytes:
            raise InvalidRecordError(f"the record is larger than {limit_bytes} bytes")
    return bytes(content)


def _parse_fields(header: bytes) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidRecordError("the record does not start with a WARC version")
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD.fullmatch(line)):
            raise InvalidRecordError(f"malformed header line {line[:80]!r}")
        name = match[1].lower()
        value = match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    for name, pattern in _MANDATORY_FIELDS.items():
        if not pattern.fullmatch(fields.get(name, "")):
            raise InvalidRecordError(f"{name} is missing, repeated or malformed")
    for name in _FIELDS_BY_TYPE.get(fields["warc-type"], []):
        if name not in fields:
            raise InvalidRecordError(f"a {fields['warc-type']} record needs {name}")
    return fields


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise InvalidRecordError(f"{name} does not match the content")


def parse_record(record: bytes) -> dict:
    """Validate a record and return its ``headers``, keyed by lowercase name, and its ``payload``.

    For an HTTP message, the payload is the raw body. A revisit record's payload is stored in another record.
    """
    header, separator, rest = record.partition(_BLANK_LINE)
    if not separator:
        raise InvalidRecordError("the header does not end")
    fields = _parse_fields(header)
    length = int(fields["content-length"])
    if rest[length:] != _BLANK_LINE:
        raise InvalidRecordError(
            f"content-length is {length}, but the record does not end there"
        )
    payload = block = rest[:length]
    _check_digest(fields, "warc-block-digest", block)
    if fields.get("content-type", "").startswith("application/http"):
        http_header_end = re.search(rb"\r?\n\r?\n", block)
        payload = block[http_header_end.end() :] if http_header_end else b""
    is_partial = (
        fields["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & fields.keys()
    )
    if not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return {"headers": fields, "payload": payload}


def split_archive(
    stream: BinaryIO, range_bytes: int, limit_bytes: int
) -> Iterator[tuple[int, int]]:
    """Split an archive into frame-aligned ranges of about ``range_bytes`` each, without decompressing it.

    Frames are scanned from the start because a payload may contain bytes that look like a frame. The last range
    is not scanned. It can be up to twice as long, or cover the rest of the file if no further frame is found.
    """
    size = stream.seek(0, io.SEEK_END)
    start = end = stream.seek(0)
    with suppress(InvalidRecordError, zstandard.ZstdError):
        while size - start >= 2 * range_bytes and (
            frame := _read_frame(stream, limit_bytes)
        ):
            if (end := end + len(frame)) - start >= range_bytes:
                yield start, end
                start = end
    if start < size:
        yield start, size


def _load_dictionary(frame: bytes, limit_bytes: int) -> zstandard.ZstdDecompressor:
    dictionary = frame[8:]
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress(Codec(b"").decompressor(), dictionary, limit_bytes)
    return Codec(dictionary).decompressor()


def _read_decompressor(
    stream: BinaryIO, limit_bytes: int
) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading dictionary frame, if any. The range at offset 0 reports corruption."""
    stream.seek(0)
    if stream.read(4) == _DICTIONARY_MAGIC:
        stream.seek(0)
        with suppress(InvalidRecordError, zstandard.ZstdError):
            return _load_dictionary(_read_frame(stream, limit_bytes), limit_bytes)
    return Codec(b"").decompressor()


def _read_range(
    stream: BinaryIO,
    offset: int,
    end: int,
    decompressor: zstandard.ZstdDecompressor,
    limit_bytes: int,
) -> Iterator[dict]:
    stream.seek(offset)
    while offset < end:
        try:
            if not (frame := _read_frame(stream, limit_bytes)):
                raise InvalidRecordError("the archive ends before this frame")
        except (InvalidRecordError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            return
        frame_metadata = {"offset": offset, "frame_bytes": len(frame)}
        try:
            if frame.startswith(zstandard.FRAME_HEADER):
                yield frame_metadata | parse_record(
                    _decompress(decompressor, frame, limit_bytes)
                )
            elif offset == 0 and frame.startswith(_DICTIONARY_MAGIC):
                _load_dictionary(frame, limit_bytes)
        except (InvalidRecordError, zstandard.ZstdError) as error:
            yield frame_metadata | {"error": str(error)}
        offset += len(frame)


def read_archive(
    stream: BinaryIO, limit_bytes: int, ranges: Sequence[Sequence[int]] | None = None
) -> Iterator[dict]:
    """Yield each record with its frame's ``offset`` and ``frame_bytes``. Invalid records have an ``error``.

    If ``ranges`` of (frame offset, end) are given, only frames that start within them are read. Reading continues
    after an invalid record, but a range stops with an error if the next frame cannot be found.
    """
    decompressor = _read_decompressor(stream, limit_bytes)
    for start, end in [(0, stream.seek(0, io.SEEK_END))] if ranges is None else ranges:
        yield from _read_range(stream, start, end, decompressor, limit_bytes)
