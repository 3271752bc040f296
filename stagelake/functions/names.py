"""Column expressions for file, dataset and country names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    right,
    sha2,
    substr,
    substring,
    substring_index,
    trim,
    unhex,
    when,
)

from stagelake.functions.quoting import column

# File and directory name limits on common file systems.
MAX_NAME_BYTES = 255
_FORBIDDEN_CHARACTERS = r"\p{Cntrl}:/"
_SUFFIX_LENGTH = 40


def url_file_name(url: Column | str) -> Column:
    """Return the text after the last ``/``, including any query string. The result may be empty."""
    return substring_index(column(url), "/", -1)


def safe_file_name(name: Column | str) -> Column:
    """Build the landing file name by replacing spaces with ``-``. Case is preserved."""
    return replace(column(name), lit(" "), lit("-"))


def dataset_name(file_name: Column | str) -> Column:
    """Extract the dataset name, which is the text before the first dot: ``a.v2.csv`` becomes ``a``."""
    return substring_index(column(file_name), ".", 1)


def fold_name(name: Column | str) -> Column:
    """Normalize a name for comparison by trimming spaces and lowercasing. Accents are preserved."""
    return lower(trim(column(name)))


def fingerprint(text: Column | str) -> Column:
    """Return the SHA-256 digest of a string, a fixed-size key to shuffle instead of the full text."""
    return unhex(sha2(column(text), 256))


def storable_name(name: Column | str) -> Column:
    """Sanitize a file name for storage, leaving valid names unchanged.

    An invalid name (empty, ``.``, ``..``, too long, or containing a control character, ``:`` or ``/``) is
    replaced with its hash and sanitized suffix.
    """
    name = column(name)
    is_valid = name.rlike(rf"\A(?!\.\.?\z)[^{_FORBIDDEN_CHARACTERS}]++\z") & (
        octet_length(name) <= MAX_NAME_BYTES
    )
    return when(is_valid, name).otherwise(_hashed_name(name))


def dataset_folder_name(dataset: Column | str) -> Column:
    """Return a dataset's directory name, hex-encoded with a ``%`` prefix if it would be invalid or hidden.

    Only names that exceed the length limit are hashed, and ``dataset_of_folder`` cannot recover those.
    """
    name = column(dataset)
    encoded = when(
        name.rlike(rf"\A(?![_.%])[^{_FORBIDDEN_CHARACTERS}]++\z"), name
    ).otherwise(concat(lit("%"), F.hex(name)))
    return when(octet_length(encoded) <= MAX_NAME_BYTES, encoded).otherwise(
        _hashed_name(name)
    )


def dataset_of_folder(folder_name: Column | str) -> Column:
    """Decode a directory name to its dataset name. Inverse of ``dataset_folder_name``."""
    name = column(folder_name)
    return when(
        name.rlike(r"\A%([0-9A-F]{2})*\z"), unhex(substr(name, lit(2))).cast("string")
    ).otherwise(name)


def landing_path(folder: str, url: Column | str, file_name: Column | str) -> Column:
    """Build the landing path for a file from ``url``: ``<folder>/<shard>/<hash of url>/<file_name>``.

    Each URL gets its own directory, so identical file names never collide, and the 256 shards can be
    listed in parallel.
    """
    url_hash = _short_hash(column(url))
    return concat_ws(
        "/", lit(folder), substring(url_hash, 1, 2), url_hash, storable_name(file_name)
    )


def _short_hash(text: Column) -> Column:
    return substring(sha2(text, 256), 1, 32)


def _hashed_name(name: Column) -> Column:
    suffix = regexp_replace(
        right(name, lit(_SUFFIX_LENGTH)), f"[{_FORBIDDEN_CHARACTERS}]", "-"
    )
    return concat_ws("-", _short_hash(name), suffix)
