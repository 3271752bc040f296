"""Pack documents into training sequences by concatenating their token ids and splitting at fixed offsets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stagelake.llm.arrays import lengths_to_offsets
from stagelake.llm.texts import document_id, release_memory
from stagelake.llm.tokenizing import ID_TYPE, CorpusEncoder, id_list, token_count
from stagelake.sources.file_io import CHUNK_BYTES, open_file
from stagelake.sources.files import list_files
from stagelake.sources.locations import escape_glob
from stagelake.sources.scratch import materialize, create_scratch_folder
from stagelake.sources.tables import create_small_df

_BATCH_ROWS = 256


def _add_partition_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each row's partition id (``part``) and its token offset within that partition (``before``)."""
    total = 0
    for batch in batches:
        offsets = total + lengths_to_offsets(batch["doc_tokens"].to_numpy())
        total = offsets[-1]
        partition_ids = np.full(len(batch), TaskContext.get().partitionId(), np.int32)
        yield batch.append_column("part", pa.array(partition_ids)).append_column(
            "before", pa.array(offsets[:-1])
        )


def _with_global_offsets(df: DataFrame) -> DataFrame:
    """Add ``position``, the exclusive prefix sum of ``doc_tokens`` over the whole table.

    The first pass materializes every row with its offset within its partition, so the second pass sees the
    same partitions even after executor loss. Only one total per partition is collected between the passes.
    """
    schema = StructType([*df.schema, *StructType.fromDDL("part int, before bigint")])
    staged_df = materialize(df.mapInArrow(_add_partition_offsets, schema), codec="zstd")
    totals = sorted(staged_df.groupBy("part").agg(F.sum("doc_tokens")).collect())
    partition_starts = zip(
        (part for part, _ in totals),
        accumulate((total for _, total in totals), initial=0),
    )
    offsets_df = broadcast(
        create_small_df(
            df.sparkSession, partition_starts, "part int, part_start bigint"
        )
    )
    return staged_df.join(offsets_df, "part").withColumn(
        "position", col("part_start") + col("before")
    )


def _attach_stored_ids(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Read the staged Parquet rows and attach their positions. Input must be grouped by file and in row order."""
    entries = (
        entry
        for batch in batches
        for entry in zip(batch["file_name"].tolist(), batch["position"].tolist())
    )
    for file_name, group in groupby(entries, itemgetter(0)):
        with open_file({"path": f"{folder}/{file_name}"}) as stream:
            file = pq.ParquetFile(stream, buffer_size=CHUNK_BYTES, pre_buffer=False)
            for rows in file.iter_batches(
                _BATCH_ROWS, columns=["doc_id", "ids", "doc_tokens"], use_threads=False
            ):
                yield rows.append_column(
                    "position",
                    pa.array([position for _, position in islice(group, len(rows))]),
                )
        release_memory()


def _with_offsets_by_doc_id(encoded_df: DataFrame) -> DataFrame:
    """Add each document's ``position`` in ``doc_id`` order without shuffling its token ids.

    Token ids are staged unsorted. Only their counts are sorted and summed, then mapped back to the staged files.
    """
    spark = encoded_df.sparkSession
    folder = create_scratch_folder(encoded_df.sparkSession)
    tokens_df = encoded_df.select(
        "doc_id",
        "ids",
        token_count().alias("doc_tokens"),
        xxhash64("ids").alias("ids_hash"),
    )
    tokens_df.write.mode("append").parquet(folder, compression="zstd")
    staged_df = spark.read.schema(tokens_df.schema).parquet(escape_glob(folder))
    sizes_df = staged_df.select(
        "doc_id", "ids_hash", "_metadata.file_name", "_metadata.row_index", "doc_tokens"
    )
    offsets_df = _with_global_offsets(
        sizes_df.repartitionByRange(*sizes_df.columns).sortWithinPartitions(
            *sizes_df.columns
        )
    )

    # Use more range partitions than files so that most files get their own task.
    num_partitions = 2 * list_files(spark, folder).count() + 1
    by_file_df = offsets_df.select(
        "file_name", "row_index", "position"
    ).repartitionByRange(num_partitions, "file_name")
    return by_file_df.sortWithinPartitions("file_name", "row_index").mapInArrow(
        partial(_attach_stored_ids, folder=folder),
        "doc_id bigint, ids binary, doc_tokens bigint, position bigint",
    )


def _split_at_sequence_boundaries(df: DataFrame, sequence_length: int) -> DataFrame:
    first_seq, last_seq = (
        f"({bound}) DIV {sequence_length}"
        for bound in ("position", "position + doc_tokens - 1")
    )
    exploded_df = df.withColumn(
        "sequence_id", expr(f"explode(sequence({first_seq}, {last_seq}))")
    )

    sequence_start = col("sequence_id") * sequence_length
    segment_start = greatest("position", sequence_start)
    doc_offset = segment_start - col("position")
    length = (
        least(col("position") + col("doc_tokens"), sequence_start + sequence_length)
        - segment_start
    )
    byte_offset, byte_length = (
        (value * ID_TYPE.itemsize).cast("int") for value in (doc_offset, length)
    )
    return exploded_df.select(
        "doc_id",
        doc_offset.alias("start"),
        length.alias("length"),
        substring("ids", byte_offset + 1, byte_length).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
    )


def _validate_sequence_length(sequence_length: int) -> None:
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one id")


def split_into_segments(
    encoded_df: DataFrame, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate the binary ``ids`` of all rows in table order and split them at sequence boundaries.

    Returns one row per document segment: ``doc_id``, ``start`` (the token offset within the document),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` (zero-based) and ``offset`` within the sequence.
    Every sequence except the last is full. Token ids are not shuffled.

    Rows with null or empty ``ids`` produce no segments. Rows with a null or duplicate ``doc_id`` are packed normally.
    """
    _validate_sequence_length(sequence_length)
    tokens_df = encoded_df.select(
        document_id(), "ids", token_count().alias("doc_tokens")
    )
    return _split_at_sequence_boundaries(
        _with_global_offsets(tokens_df.filter("doc_tokens > 0")), sequence_length
    )


def pack_documents(
    docs: DataFrame, encoder: CorpusEncoder, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Encode each text, append ``end_id`` and split like ``split_into_segments``, in ascending ``doc_id`` order.

    The result is independent of input partitioning, and neither texts nor token ids are shuffled.

    Null or empty text encodes to just ``end_id``. Rows with a null ``doc_id`` sort first, and ties are broken
    by content hash. An empty table produces no segments.
    """
    _validate_sequence_length(sequence_length)
    return _split_at_sequence_boundaries(
        _with_offsets_by_doc_id(encoder.encode(docs, end_id)), sequence_length
    )


def assemble_sequences(
    segments_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate the output of ``split_into_segments`` into one row per training sequence.

    ``input_ids`` is padded to ``sequence_length`` unless its length is a power of two. ``n_tokens`` is the
    unpadded length, and ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and
    ``start``. Each group holds at most ``sequence_length`` token ids.
    """
    segment = struct("offset", "length", "doc_id", "start", "ids")
    grouped_df = segments_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    ids = aggregate("pieces", lit(b""), lambda acc, item: concat(acc, item["ids"]))
    padded = rpad(
        ids,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array([pad_id], ID_TYPE).tobytes()),
    )
    return grouped_df.select(
        "sequence_id",
        id_list(when(bit_count("n_tokens") == 1, ids).otherwise(padded)).alias(
            "input_ids"
        ),
        "n_tokens",
        transform("pieces", lambda item: item.dropFields("ids")).alias("boundaries"),
    )
