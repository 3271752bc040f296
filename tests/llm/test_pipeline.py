"""The insults and the personal data here are made up for the tests."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stagelake.sources.scratch import materialize
from tests.helpers import to_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.llm.test_tokenizing import as_bytes, reference_token_ids
from tests.llm.test_toxicity import KNOWN_ABUSE, generate_text_with_words


@pytest.fixture
def folder(tmp_path):
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(labels_schema.empty_table(), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_pipeline_filters_deduplicates_redacts_and_packs_documents(spark, folder):
    clean_texts = {doc_id: generate_text(doc_id) for doc_id in range(300)}
    long_text = generate_text(1000, 8000)
    injected_texts = {
        doc_id: generate_text_with_words(doc_id, KNOWN_ABUSE)
        for doc_id in range(300, 340)
    }
    injected_texts |= {
        -1: clean_texts[7].upper(),
        400: long_text,
        401: long_text + " end",
        402: "write to jo@mail.example " + generate_text(402),
    }
    make_documents_df(spark, (clean_texts | injected_texts).items()).write.parquet(
        f"{folder}/documents.parquet"
    )

    packed = defaultdict(bytes)
    for piece in (
        corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect()
    ):
        packed[piece.doc_id] += piece.ids
    expected = clean_texts | {
        400: long_text,
        402: "write to [EMAIL] " + generate_text(402),
    }
    assert packed == {
        doc_id: as_bytes([*reference_token_ids("byte_bpe_50k.json", text), 1])
        for doc_id, text in expected.items()
    }


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, odd_docs, folder
):
    docs = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == odd_docs.dtypes
    # Deduplication drops the null text, one spelling variant, the repeated row and the second text with no words.
    expected_rows = {row for row in EDGE_CASE_ROWS if row[0] not in (0, 2, 6)}
    assert to_multiset(docs) == to_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert to_multiset(packed_df.filter("start = 0").select("doc_id")) == to_multiset(
        row[:1] for row in expected_rows
    )


def test_empty_corpus_returns_no_rows(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_checkpoints_each_stage_and_reuses_output_on_rerun(spark, folder, capsys):
    make_documents_df(
        spark, [(1, generate_text(1)), (2, generate_text(2)), (3, generate_text(1))]
    ).write.parquet(f"{folder}/documents.parquet")
    for expected_status in ("written", "reused"):
        corpus_pipeline.main(["--tables", folder, "--output", f"{folder}/out"], spark)
        _, counts, statuses, paths = zip(
            *(line.split("\t") for line in capsys.readouterr().out.splitlines())
        )
        assert counts == ("3", "2", "2", "2", "2") and set(statuses) == {
            expected_status
        }
        assert to_multiset(
            spark.read.parquet(paths[-1]).select("doc_id", "sequence_id")
        ) == to_multiset([(2, 0), (3, 0)])
