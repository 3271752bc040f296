import pyarrow as pa
import pytest
from pyspark import TaskContext

from stagelake.llm.packing import (
    assemble_sequences,
    split_into_segments,
    pack_documents,
)
from stagelake.llm.tokenizing import CorpusEncoder
from tests.helpers import to_multiset, make_df, get_physical_plan
from tests.llm.test_tokenizing import as_bytes

# Includes a null id, a duplicate row, a document that exactly fills a sequence and one that spans many.
DOCUMENTS = [
    (1, [1] * 8),
    (None, [2, 3]),
    (4, [4] * 5),
    (4, [4] * 5),
    (5, []),
    (6, list(range(1000))),
    (7, [9]),
]


def make_encoded_df(spark, documents):
    rows = [
        *((doc_id, as_bytes(token_ids), "x", "y") for doc_id, token_ids in documents),
        (99, None, "x", "y"),
    ]
    return make_df(
        spark, rows, "doc_id bigint, ids binary, part string, position string"
    )


def test_segments_cover_documents_and_sequences_without_gaps_or_overlaps(spark):
    segments_df = split_into_segments(
        make_encoded_df(spark, DOCUMENTS), sequence_length=8
    )
    expected, position = [], 0
    for doc_id, token_ids in DOCUMENTS:
        start = 0
        while segment := token_ids[start : start + 8 - position % 8]:
            expected.append(
                (
                    doc_id,
                    start,
                    len(segment),
                    as_bytes(segment),
                    len(token_ids),
                    *divmod(position, 8),
                )
            )
            start = start + len(segment)
            position = position + len(segment)
    assert [
        tuple(row) for row in segments_df.orderBy("sequence_id", "offset").collect()
    ] == expected
    assert "Exchange hash" not in get_physical_plan(segments_df)


@pytest.mark.parametrize("tail, padding", [(3, 5), (4, 0), (8, 0)])
def test_pads_only_last_sequence_unless_length_is_power_of_two(spark, tail, padding):
    segments_df = split_into_segments(
        make_encoded_df(spark, [(1, [1] * 5), (2, [2] * (3 + tail))]), 8
    )
    first, last = (
        assemble_sequences(segments_df, pad_id=300, sequence_length=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert first.input_ids == [1] * 5 + [2] * 3
    assert [tuple(boundary) for boundary in first.boundaries] == [
        (0, 5, 1, 0),
        (5, 3, 2, 0),
    ]
    assert (last.input_ids, last.n_tokens) == ([2] * tail + [300] * padding, tail)


def byte_ids(texts):
    return pa.array(
        [text.encode("utf-32-le") for text in texts.to_pylist()], pa.binary()
    )


def test_shuffled_documents_are_packed_in_id_order(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat(string(id), CAST(id % 7 AS int)) AS text"
    )
    segments_df = pack_documents(
        docs_df.repartition(5),
        CorpusEncoder(byte_ids, 256),
        end_id=1,
        sequence_length=64,
    )
    packed_ids = b"".join(
        segment.ids
        for segment in segments_df.orderBy("sequence_id", "offset").collect()
    )
    assert packed_ids.decode("utf-32-le") == "".join(
        str(doc_id) * (doc_id % 7) + chr(1) for doc_id in range(3000)
    )


def test_packing_is_independent_of_partitioning_and_task_retries(spark, configure):
    encoded_block_sizes = []

    def encode_with_transient_failure(texts):
        if len(encoded_block_sizes) == 2 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up outage")
        encoded_block_sizes.append(len(texts))
        return byte_ids(texts)

    docs_df = spark.range(400).selectExpr(
        "id AS doc_id", "repeat(string(id), CAST(id % 7 AS int)) AS text"
    )
    expected = to_multiset(
        pack_documents(
            docs_df, CorpusEncoder(byte_ids, 256), end_id=1, sequence_length=16
        )
    )
    configure("spark.sql.adaptive.enabled", "false")
    flaky_encoder = CorpusEncoder(encode_with_transient_failure, 256, block_bytes=50)
    assert (
        to_multiset(
            pack_documents(
                docs_df.repartition(7), flaky_encoder, end_id=1, sequence_length=16
            )
        )
        == expected
    )
