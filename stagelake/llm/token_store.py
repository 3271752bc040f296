"""Compressed storage for token ids with random access by document.

Each document is stored as an independent Zstandard frame. All files share a dictionary trained on token id
arrays, because short documents compress poorly on their own. Directory layout::

    dictionary.zdict    the compression dictionary
    <number>.tokens     header, frames, frame index, footer; file names sort in document order
    manifest/           Parquet, written last: each file's doc_id range and global token offset
"""

from __future__ import annotations

import hashlib
import io
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial
from struct import calcsize, iter_unpack, pack, unpack
from typing import BinaryIO

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, octet_length

from stagelake.llm.dictionaries import (
    SAMPLE_BYTES,
    SAMPLE_ROWS,
    Codec,
    train_dictionary,
)
from stagelake.llm.grouping import bounded_sample, sort_by_doc_id
from stagelake.llm.shard_files import require_empty_folder, write_shards
from stagelake.llm.texts import document_id, sanitize_text
from stagelake.llm.tokenizing import ID_TYPE, CorpusEncoder
from stagelake.operators.partitioning import target_task_count
from stagelake.sources.file_io import FileRow, open_file, publish_file, stage_file
from stagelake.sources.files import map_files
from stagelake.sources.locations import qualify_path
from stagelake.sources.scratch import temporary_folder
from stagelake.sources.tables import scan_parquet, create_small_df

_MAGIC = b"TOKENS\x00\x01"
# Magic bytes, bytes per token id, dictionary SHA-256.
_HEADER = "<8sB32s"
# doc_id non-null flag, doc_id, frame offset, frame size, token offset within the file, token count.
_INDEX_ENTRY = "<?qQIQI"
# Index offset, index SHA-256, magic bytes.
_FOOTER = "<Q32s8s"

_SUMMARY = "first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
MANIFEST_SCHEMA = f"file_name string, size_bytes bigint, {_SUMMARY}, start bigint"

FILE_BYTES = 256 << 20


class CorruptStoreError(ValueError):
    """A token file is damaged, or belongs to another dictionary."""


def _serialize_token_file(
    documents: Iterator[dict],
    summary: dict,
    dictionary: bytes,
    width: int,
    file_bytes: int,
) -> Iterator[bytes]:
    compressor = Codec(dictionary).compressor()
    index = bytearray()
    offset = calcsize(_HEADER)
    n_tokens = 0
    yield pack(_HEADER, _MAGIC, width, hashlib.sha256(dictionary).digest())
    for document in documents:
        doc_id = document["doc_id"]
        ids = _downcast_ids(document["ids"], width)
        frame = compressor.compress(ids)
        yield frame
        index += pack(
            _INDEX_ENTRY,
            doc_id is not None,
            doc_id or 0,
            offset,
            len(frame),
            n_tokens,
            len(ids) // width,
        )
        offset = offset + len(frame)
        n_tokens = n_tokens + len(ids) // width
        if doc_id is not None:
            summary.update(first_id=summary.get("first_id", doc_id), last_id=doc_id)
        if offset + len(index) >= file_bytes:
            break
    yield bytes(index) + pack(_FOOTER, offset, hashlib.sha256(index).digest(), _MAGIC)
    summary.update(n_documents=len(index) // calcsize(_INDEX_ENTRY), n_tokens=n_tokens)


def _downcast_ids(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, ID_TYPE).astype(f"<u{width}").tobytes()


def _write_manifest(files_df: DataFrame, location: str) -> DataFrame:
    """Write the manifest with each file's global token offset. Collects only one small row per file."""
    rows, token_offset = [], 0
    for file in sorted(files_df.drop("path").collect()):
        rows.append((*file, token_offset))
        token_offset += file.n_tokens
    manifest_df = create_small_df(files_df.sparkSession, rows, MANIFEST_SCHEMA)
    manifest_df.write.parquet(f"{location}/manifest")
    return manifest_df


def write_tokens(
    docs_df: DataFrame,
    location: str,
    encoder: CorpusEncoder,
    end_id: int,
    sample_rows: int = SAMPLE_ROWS,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write the token ids in ascending ``doc_id`` order.

    ``location`` must be new or empty. Token ids use two bytes if the vocabulary fits, otherwise four. The
    dictionary is trained on the short documents in a sample of at most ``sample_rows`` and affects only file size.
    Returns the manifest.

    A null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all kept, ordered by a hash of their text. Empty input produces a store with no token files.
    """
    spark = docs_df.sparkSession
    location = require_empty_folder(spark, location)
    width = 2 if max(encoder.vocabulary_size - 1, end_id) < 1 << 16 else 4

    sample_df = bounded_sample(
        docs_df.select(document_id(), sanitize_text()), sample_rows, col("doc_id")
    )
    encoded_sample_df = encoder.encode(
        sample_df.filter(octet_length("text") <= SAMPLE_BYTES), end_id
    )
    dictionary = train_dictionary(
        _downcast_ids(row.ids, width) for row in encoded_sample_df.collect()
    )
    with temporary_folder(spark, location) as staging_dir:
        publish_file(
            stage_file([dictionary], staging_dir)["staged"],
            f"{location}/dictionary.zdict",
        )

    writer = partial(
        _serialize_token_file, dictionary=dictionary, width=width, file_bytes=file_bytes
    )
    encode = partial(encoder.encode_batches, end_id=end_id)
    files_df = write_shards(
        sort_by_doc_id(docs_df), location, ".tokens", writer, _SUMMARY, prepare=encode
    )
    return _write_manifest(files_df, location)


def _read_index(
    stream: BinaryIO, file: FileRow, dictionary: bytes
) -> tuple[int, Iterator[tuple]]:
    """Validate a file's size, header, footer and index; return the bytes per token id and the index entries."""
    if stream.seek(0, io.SEEK_END) != file["size_bytes"]:
        raise CorruptStoreError(
            f"{file['path']} does not have the size that the manifest states"
        )
    stream.seek(0)
    header_magic, width, dictionary_hash = unpack(
        _HEADER, stream.read(calcsize(_HEADER))
    )
    index_end = stream.seek(file["size_bytes"] - calcsize(_FOOTER))
    index_start, index_hash, footer_magic = unpack(
        _FOOTER, stream.read(calcsize(_FOOTER))
    )
    if (
        not header_magic == footer_magic == _MAGIC
        or width not in (2, 4)
        or index_start > index_end
    ):
        raise CorruptStoreError(f"{file['path']} is not a token file")
    if dictionary_hash != hashlib.sha256(dictionary).digest():
        raise CorruptStoreError(f"{file['path']} was written with another dictionary")
    stream.seek(index_start)
    index = stream.read(index_end - index_start)
    if hashlib.sha256(index).digest() != index_hash:
        raise CorruptStoreError(f"the index of {file['path']} is damaged")
    return width, iter_unpack(_INDEX_ENTRY, index)


def _read_file(
    file: FileRow, dictionary: bytes, wanted: list[int] | None
) -> Iterator[FileRow]:
    def range_matches_filter(min_id: int | None, max_id: int | None) -> bool:
        return wanted is None or (
            min_id is not None
            and bisect_left(wanted, min_id) < bisect_left(wanted, max_id + 1)
        )

    if not range_matches_filter(file["first_id"], file["last_id"]):
        return
    decompressor = Codec(dictionary).decompressor()
    with open_file(file) as stream:
        width, index = _read_index(stream, file, dictionary)
        for (
            has_id,
            stored_id,
            frame_offset,
            frame_size,
            token_offset,
            n_tokens,
        ) in index:
            doc_id = stored_id if has_id else None
            if not range_matches_filter(doc_id, doc_id):
                continue
            stream.seek(frame_offset)
            try:
                content = decompressor.decompress(stream.read(frame_size))
            except zstandard.ZstdError as error:
                raise CorruptStoreError(
                    f"document {doc_id} in {file['path']} is damaged: {error}"
                ) from error
            if len(content) != n_tokens * width:
                raise CorruptStoreError(
                    f"document {doc_id} in {file['path']} does not have {n_tokens} ids"
                )
            ids = np.frombuffer(content, f"<u{width}").astype(ID_TYPE).tobytes()
            yield {
                "doc_id": doc_id,
                "start": file["start"] + token_offset,
                "n_tokens": n_tokens,
                "ids": ids,
            }


def read_tokens(
    spark: SparkSession, location: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read a token store as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    If ``doc_ids`` is given, files are pruned by their ``doc_id`` range and only matching documents are decoded.
    Corrupt data or a dictionary mismatch fails the job with ``CorruptStoreError``.
    """
    location = qualify_path(spark, location)
    with open_file({"path": f"{location}/dictionary.zdict"}) as stream:
        dictionary = stream.read()
    manifest_df = scan_parquet(spark, f"{location}/manifest", MANIFEST_SCHEMA)
    files_df = manifest_df.withColumn("path", concat(lit(f"{location}/"), "file_name"))
    reader = partial(
        _read_file,
        dictionary=dictionary,
        wanted=None if doc_ids is None else sorted(doc_ids),
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_files(
        files_df.repartition(target_task_count(spark)),
        reader,
        schema,
        keep=[],
        rows_per_batch=256,
    )
