"""Test the queries against the sample tables and empty tables."""

import hashlib
import zlib
from itertools import accumulate

import duckdb
import pyarrow.parquet as pq
import pytest

from stagelake.llm import queries
from tests.helpers import to_multiset
from tests.llm.test_pii import reference_spans
from tests.llm.test_quality import BASE_COLUMNS, reference_counts
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_tokenizing import as_bytes, reference_token_ids

ALL_QUERIES = [
    queries.archived_pages,
    queries.stored_tokens,
    queries.packed_pieces,
    queries.personal_data,
    queries.document_languages,
    queries.near_copies,
    queries.toxicity_scores,
    queries.exact_copies,
    queries.quality_verdicts,
    queries.byte_pair_round_trip,
]


@pytest.fixture(scope="module")
def corpus(sample_tables):
    """Return the sample documents joined with their labels, sorted by doc_id."""
    docs, labels = (
        pq.read_table(sample_tables / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.join(labels, "doc_id").sort_by("doc_id").to_pylist()


@pytest.fixture
def beside(spark, sample_tables, corpus):
    """Return a function that runs a query and pairs each document with its result row."""
    return lambda query: list(
        zip(corpus, sorted(query(spark, str(sample_tables)).collect()), strict=True)
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def assign_fold(doc, n_folds):
    return zlib.crc32(str(doc["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
    ],
    ids=["archived_pages", "exact_copies"],
)
def test_query_matches_reference_sql(spark, sample_tables, tmp_path, query, sql):
    conn = duckdb.connect()
    for name, key_col, content_col in [
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ]:
        table = f"'{sample_tables}/{name}.parquet'"
        duplicates_sql = f"SELECT * REPLACE (-1 - {key_col} AS {key_col}, if({key_col} % 2 = 0, {content_col}, NULL) AS {content_col})"
        conn.sql(
            f"CREATE TABLE {name} AS FROM {table} UNION ALL {duplicates_sql} FROM {table} WHERE {key_col} < 40"
        )
        conn.table(name).write_parquet(str(tmp_path / f"{name}.parquet"))
    result = query(spark, str(tmp_path))
    expected = conn.sql(sql)
    assert result.columns == expected.columns and to_multiset(result) == to_multiset(
        expected.fetchall()
    )


def test_stored_tokens(beside, corpus):
    ids = [
        [*reference_token_ids("word_bpe_49k.json", doc["text"]), 2] for doc in corpus
    ]
    expected = zip(
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        (zlib.crc32(as_bytes(doc_tokens)) for doc_tokens in ids),
    )
    assert [row[1:] for _, row in beside(queries.stored_tokens)] == list(expected)


def test_packed_pieces(spark, sample_tables, corpus):
    tokens_by_doc = {
        doc["doc_id"]: [*reference_token_ids("byte_bpe_50k.json", doc["text"]), 1]
        for doc in corpus
    }
    stream = []
    for piece in (
        queries.packed_pieces(spark, str(sample_tables))
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        tokens = tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert (piece.sequence_id, piece.offset) == divmod(
            len(stream), 2048
        ) and piece.offset + len(tokens) <= 2048
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(as_bytes(tokens)),
            len(tokens_by_doc[piece.doc_id]),
        )
        stream += tokens
    assert stream == [token for tokens in tokens_by_doc.values() for token in tokens]


def test_personal_data(beside):
    for doc, row in beside(queries.personal_data):
        spans = [":".join(map(str, span)) for span in reference_spans(doc["text"])]
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (*counts, sha256(",".join(spans).encode()))
        assert set(spans) <= set(row.spans.split(","))
        assert not row.spans or any(map(str.isdigit, doc["text"]))


def test_document_languages(beside):
    pairs = beside(queries.document_languages)
    assert all(row.held_out == (assign_fold(doc, 5) == 0) for doc, row in pairs)
    is_correct = [row.lang_pred == doc["lang"] for doc, row in pairs if row.held_out]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_near_duplicate_fingerprints_match_reference(beside):
    assert all(
        row.fingerprint == f"{reference_fingerprint(doc['text']):016x}"
        for doc, row in beside(queries.near_copies)
    )


def test_toxicity_scores(beside):
    pairs = beside(queries.toxicity_scores)
    assert all(
        row.held_out == (assign_fold(doc, 3) == 1)
        and row.predicted == (row.score >= 0.7)
        for doc, row in pairs
    )
    confusion_matrix = to_multiset(
        (doc["toxic"], row.predicted) for doc, row in pairs if row.held_out
    )
    assert confusion_matrix[1, 1] > 2 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_quality_verdicts(beside):
    pairs = beside(queries.quality_verdicts)
    assert all(
        tuple(row[name] for name in BASE_COLUMNS[1:]) == reference_counts(doc["text"])
        for doc, row in pairs
    )
    is_correct = [
        row.kept == doc["quality"]
        for doc, row in pairs
        if doc["quality"] is not None and not row.base_failed
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_byte_pair_round_trip(beside):
    for doc, row in beside(queries.byte_pair_round_trip):
        ids = reference_token_ids("byte_bpe_50k.json", doc["text"])
        assert row[1:] == (
            len(ids),
            sha256(as_bytes(ids)),
            sha256(doc["text"].encode()),
        )


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, sample_tables, tmp_path, query):
    for name in queries.SCHEMAS:
        pq.write_table(
            pq.read_table(sample_tables / f"{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
