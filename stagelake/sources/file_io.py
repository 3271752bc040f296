"""Read and write individual files on executors using Arrow file systems.

Files are streamed, so their size is not limited by memory. New files are staged under a random name and
then moved into place, so a failed, retried or speculative task never exposes a partial file.
"""

from __future__ import annotations

import hashlib
import io
import lzma
import posixpath
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO

import pyarrow.fs as pafs

FileRow = dict[str, Any]
"""A file table row as represented inside a task."""

CHUNK_BYTES = 1 << 20

# Exceptions that decoders raise on corrupt content. Storage failures raise StorageError instead.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_file_system_cache: dict[str, tuple[pafs.FileSystem, str]] = {}


class StorageError(Exception):
    """A storage read or write failed. The task must be retried rather than marking the file as corrupt."""


@contextmanager
def _wrap_storage_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as error:
        raise StorageError(f"storage failed at {location}: {error}") from error


def _resolve_file_system(location: str) -> tuple[pafs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow file system and a path within it."""
    if location.startswith(("/", "file:")):
        return pafs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    scheme, _, rest = location.partition("://")
    authority, _, path = rest.partition("/")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    if root_uri not in _file_system_cache:
        _file_system_cache[root_uri] = pafs.FileSystem.from_uri(root_uri)
    file_system, base_path = _file_system_cache[root_uri]
    return file_system, f"{base_path.rstrip('/')}/{path}"


class _StoredFile(io.RawIOBase):
    """A read or write stream over a stored file that raises storage failures as ``StorageError``."""

    def __init__(self, location: str, for_writing: bool = False):
        self._location = location
        self._file = None
        with _wrap_storage_errors(location):
            file_system, path = _resolve_file_system(location)
            if for_writing:
                file_system.create_dir(posixpath.dirname(path))
                self._file = file_system.open_output_stream(path, compression=None)
            else:
                self._file = file_system.open_input_file(path)

    def readinto(self, buffer: memoryview) -> int:
        with _wrap_storage_errors(self._location):
            return self._file.readinto(buffer)

    def write(self, content: bytes) -> int:
        with _wrap_storage_errors(self._location):
            return self._file.write(content)

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        try:
            return self._file.seek(offset, whence)
        except ValueError as error:
            # Not a storage failure: decoders probe short files and expect OSError, as from built-in files.
            raise OSError(f"cannot seek to {offset} in {self._location}") from error

    def readable(self) -> bool:
        return self._file.readable()

    def seekable(self) -> bool:
        return self._file.seekable()

    def close(self) -> None:
        super().close()
        if self._file is not None:
            with _wrap_storage_errors(self._location):
                self._file.close()


def open_file(file: FileRow) -> BinaryIO:
    """Open a file table row as a binary stream. A null body is treated as empty."""
    if "body" in file:
        return io.BytesIO(file["body"] or b"")
    return io.BufferedReader(_StoredFile(file["path"]))


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    """Yield chunks of at most ``CHUNK_BYTES`` from a stream until EOF."""
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def stage_file(chunks: Iterable[bytes], staging: str) -> FileRow:
    """Write a new file under ``staging`` and return its ``staged`` path, ``size_bytes`` and ``sha256``."""
    file_name = uuid.uuid4().hex
    # File systems limit the entries per directory, so shard the files across 256 subdirectories.
    staged_path = f"{staging}/{file_name[:2]}/{file_name}"
    digest, size_bytes = hashlib.sha256(), 0
    with _StoredFile(staged_path, for_writing=True) as output:
        for chunk in chunks:
            output.write(chunk)
            digest.update(chunk)
            size_bytes += len(chunk)
    return {
        "staged": staged_path,
        "size_bytes": size_bytes,
        "sha256": digest.hexdigest(),
    }


def publish_file(staged_path: str, location: str) -> None:
    """Move a staged file to ``location``. Idempotent: succeeds if another task attempt already moved it."""
    with _wrap_storage_errors(location):
        file_system, source = _resolve_file_system(staged_path)
        _, target = _resolve_file_system(location)
        file_system.create_dir(posixpath.dirname(target))
        try:
            file_system.move(source, target)
        except OSError:
            source_exists, target_exists = (
                info.is_file for info in file_system.get_file_info([source, target])
            )
            if source_exists or not target_exists:
                raise
