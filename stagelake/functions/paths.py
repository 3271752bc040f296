"""Column expressions for paths in a storage listing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    char,
    coalesce,
    concat,
    conv,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from stagelake.functions.names import MAX_NAME_BYTES
from stagelake.functions.quoting import column

# Placeholder that Spark uses in directory names for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Decoded path of a row's source file. Spark percent-encodes the path but leaves ``+`` unescaped.
SCANNED_FILE_SQL = """
    CASE WHEN contains(_metadata.file_path, '%') THEN url_decode(replace(_metadata.file_path, '+', '%2B'))
    ELSE _metadata.file_path END
"""

_ESCAPE = "%[0-9A-Fa-f]{2}"
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARACTER = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


def path_segment(path: Column | str, index: int) -> Column:
    """Return the path segment at the 0-based ``index``, or null if it is out of range."""
    return get(split(column(path), "/"), index)


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last ``/``, or null if it has no slash."""
    path = column(path)
    parent_length = length(path) - length(substring_index(path, "/", -1)) - 1
    return when(path.contains("/"), left(path, parent_length))


def strip_trailing_slash(folder: Column | str) -> Column:
    """Remove a single trailing ``/`` from a directory path."""
    return regexp_replace(column(folder), r"/\z", "")


def is_data_file(path: Column | str, size_bytes: Column | str) -> Column:
    """Return whether an object is a data file: non-empty, with no path segment starting with ``_`` or ``.``."""
    prefixed_path = concat(lit("/"), column(path))
    return (
        (column(size_bytes) > 0)
        & ~prefixed_path.contains("/_")
        & ~prefixed_path.contains("/.")
    )


def partition_value(escaped: Column | str) -> Column:
    """Unescape the value of a ``key=value`` directory name. Each ``%XX`` is decoded once; ``+`` is preserved."""
    escaped = column(escaped)

    def decode(token: Column) -> Column:
        char_code = conv(substring(token, 2, 2), 16, 10).cast("int")
        return when(token.rlike(_ESCAPE), char(char_code)).otherwise(token)

    tokens = regexp_extract_all(escaped, lit(f"{_ESCAPE}|%|[^%]+"), 0)
    return when(escaped != NULL_PARTITION, array_join(transform(tokens, decode), ""))


def is_valid_partition_value(name: str, value: Column | str) -> Column:
    """Return whether a value can round-trip through a ``name=value`` partition directory name."""
    value = column(value).cast("string")
    size_bytes = (
        len(name.encode())
        + 1
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARACTER))
    )
    is_short = when(3 * octet_length(value) + len(name.encode()) < MAX_NAME_BYTES, True)
    is_valid = (
        is_short.otherwise(size_bytes <= MAX_NAME_BYTES)
        & (value != NULL_PARTITION)
        & ~value.contains("\0")
    )
    return coalesce(is_valid, lit(True))
