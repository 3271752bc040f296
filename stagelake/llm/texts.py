"""Apply vectorized functions to a text column in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stagelake.functions.quoting import column
from stagelake.llm.arrays import lengths_to_offsets, unpack_binary

BLOCK_BYTES = 1 << 20

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
"""A transform over a task's batches that can be chained with others in the same Python worker."""


def sanitize_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit(""))).alias("text")


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint, the type used in results."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_hash(text: Column | str = "text") -> Column:
    """Hash the sanitized text to distinguish rows that share an ID."""
    return xxhash64(sanitize_text(text)).alias("text_hash")


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Slice an array into evenly sized blocks of about ``block_bytes`` or less, without splitting any value."""
    _, offsets = unpack_binary(values)
    targets = np.linspace(0, offsets[-1], int(offsets[-1] // block_bytes) + 2)[1:-1]
    split_points = sorted({*np.searchsorted(offsets, targets).tolist(), len(values)})
    return (slice(start, end) for start, end in pairwise([0, *split_points]))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF from ``compute``, which returns one value per text in a block."""

    def process_blocks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [compute(texts[block]) for block in iter_block_slices(texts, BLOCK_BYTES)]
        )
        release_memory()
        return results

    udf = arrow_udf(process_blocks, data_type)
    return lambda text: udf(sanitize_text(text))


def map_blocks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence],
    schema: StructType | str,
    size_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to the columns returned by ``compute``, which may have any number of rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch[size_col], block_bytes):
                yield pa.record_batch(list(compute(batch[block])), schema=arrow_schema)
            del batch
            release_memory()

    return df.mapInArrow(process_blocks, schema)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a newline after each text, and the text offsets."""
    joined = "\n".join([*texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, "<u4"), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def map_characters(
    codes: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply ``function`` to every character, calling it once per distinct character."""
    counts = np.bincount(codes)
    distinct_codes = np.flatnonzero(counts)
    lookup = np.zeros(len(counts), dtype)
    lookup[distinct_codes] = [function(chr(code)) for code in distinct_codes]
    return lookup.take(codes)
