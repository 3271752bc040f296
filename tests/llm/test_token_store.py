import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from stagelake.llm import token_store
from stagelake.llm.tokenizing import prepare_hf_encoder, tokenizer_file
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_tokenizing import as_bytes, reference_token_ids

TOKENIZER = "word_bpe_49k.json"
SHORT_ROWS = [(doc_id, generate_text(doc_id, words=30)) for doc_id in range(600)]


@pytest.fixture(scope="module")
def encoder(odd_docs):
    return prepare_hf_encoder(odd_docs, tokenizer_file(TOKENIZER))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_documents_round_trip_in_id_order_with_contiguous_offsets(
    spark, odd_docs, encoder, tmp_path, end_id
):
    token_store.write_tokens(odd_docs, str(tmp_path), encoder, end_id, file_bytes=300)
    rows = token_store.read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, as_bytes([*reference_token_ids(TOKENIZER, text), end_id]))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset((row.doc_id, row.ids) for row in rows) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    assert [row.start for row in rows] == [
        0,
        *(row.start + len(row.ids) // 4 for row in rows[:-1]),
    ]


def test_dictionary_improves_compression_of_short_documents(spark, encoder, tmp_path):
    def measure_store_size(name, sample_rows):
        docs = make_documents_df(spark, SHORT_ROWS)
        manifest = token_store.write_tokens(
            docs, str(tmp_path / name), encoder, 2, sample_rows
        )
        return sum(file.size_bytes for file in manifest.collect())

    assert measure_store_size("with", 500) < 0.85 * measure_store_size("without", 0)


def test_point_lookup_reads_only_matching_shard_and_detects_corruption(
    spark, encoder, tmp_path
):
    token_store.write_tokens(
        make_documents_df(spark, SHORT_ROWS),
        str(tmp_path),
        encoder,
        2,
        file_bytes=20_000,
    )
    first_shard, *_, last_shard = sorted(tmp_path.glob("*.tokens"))

    def read(doc_ids):
        return token_store.read_tokens(spark, str(tmp_path), doc_ids).collect()

    # Simulate corruption: truncate the last shard and flip one bit in document 0.
    last_shard.write_bytes(last_shard.read_bytes()[:-1])
    content = bytearray(first_shard.read_bytes())
    content[70] ^= 1
    first_shard.write_bytes(content)
    assert [(row.doc_id, row.ids) for row in read([5, -1])] == [
        (5, as_bytes([*reference_token_ids(TOKENIZER, SHORT_ROWS[5][1]), 2]))
    ]
    for doc_id, error_pattern in [
        (0, "document 0 .* is damaged"),
        (599, "does not have the size"),
    ]:
        with pytest.raises(PythonException, match=error_pattern):
            read([doc_id])
    dictionary_path = tmp_path / "dictionary.zdict"
    dictionary_path.write_bytes(dictionary_path.read_bytes() + b"x")
    with pytest.raises(PythonException, match="another dictionary"):
        read([5])
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            make_documents_df(spark, SHORT_ROWS), str(tmp_path), encoder, 2
        )


def test_failed_task_attempt_leaves_no_orphan_files(spark, tmp_path):
    def flaky_writer(rows, summary):
        row = next(rows)
        if row["id"] % 3 == 2 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        yield b"%d" % row["id"]

    token_store.write_shards(
        spark.range(0, 6, 1, 2), str(tmp_path), ".txt", flaky_writer, "unused int"
    )
    assert [path.read_bytes() for path in sorted(tmp_path.iterdir())] == [
        b"%d" % i for i in range(6)
    ]
