"""Queries that run each corpus operator on a full input table and return a compact, auditable result."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from stagelake.llm import (
    exact_dedup,
    merge_replay,
    packing,
    quality,
    simhash,
    token_store,
    toxicity,
    warc,
)
from stagelake.llm.language_id import LanguageIdentifier
from stagelake.llm.pii import bootstrap_tagger
from stagelake.llm.pii_patterns import PATTERN_KINDS
from stagelake.llm.tokenizing import prepare_hf_encoder, token_count, tokenizer_file
from stagelake.queries.inputs import input_table_path
from stagelake.sources.scratch import create_scratch_folder
from stagelake.sources.tables import scan_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

_SQL_FOLDER = resources.files("stagelake.llm") / "sql"
EXACT_DUPLICATES_SQL = (_SQL_FOLDER / "exact_copies.sql").read_text("utf-8")
ARCHIVED_PAGES_SQL = (_SQL_FOLDER / "archived_pages.sql").read_text("utf-8")


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Load a table from the corpus folder using its declared schema."""
    return scan_parquet(spark, input_table_path(tables, name), SCHEMAS[name])


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_toxicity(
    spark: SparkSession, docs: DataFrame, tables: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, holding out a third for evaluation."""
    return toxicity.train_model(
        docs, load(spark, tables, "labels").filter(~_in_fold(3, 1))
    )


def pack(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` by ``doc_id`` into 2048-token byte-level BPE sequences (EOS id 1) and return the segments."""
    encoder = prepare_hf_encoder(docs, tokenizer_file("byte_bpe_50k.json"))
    segments_df = packing.pack_documents(docs, encoder, end_id=1, sequence_length=2048)
    return segments_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the pages as Zstandard WARC archives, read them back and return each page's metadata."""
    archive_dir = create_scratch_folder(spark)
    warc.write_archives(load(spark, tables, "pages"), archive_dir)
    payload = {
        "payload_bytes": octet_length("payload").cast("bigint"),
        "payload_digest": sha2("payload", 256),
    }
    records_df = warc.read_archives(spark, archive_dir).withColumns(payload)
    metadata_df = records_df.select(
        "page_id", "record_id", "record_type", "refers_to_record", *payload
    )
    return warc.resolve_revisits(metadata_df, list(payload)).select(
        "page_id", *payload, "record_type", "refers_to"
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write token ids to a token store, read them back and return each document's offset and checksum."""
    docs = load(spark, tables, "documents")
    store_dir = create_scratch_folder(spark)
    encoder = prepare_hf_encoder(docs, tokenizer_file("word_bpe_49k.json"))
    token_store.write_tokens(docs, store_dir, encoder, end_id=2)
    tokens_df = token_store.read_tokens(spark, store_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the documents into training sequences and return each segment's position and checksum."""
    return pack(load(spark, tables, "documents")).drop("ids")


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the regex-matched spans."""
    docs = load(spark, tables, "documents")
    tagged_df = docs.select("doc_id", bootstrap_tagger(docs).spans().alias("spans"))
    regex_spans = F.filter("spans", lambda span: span["by_pattern"])

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(regex_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return tagged_df.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = load(spark, tables, "documents")
    held_out = _in_fold(5, 0)
    predictions_df = LanguageIdentifier.train(docs.filter(~held_out)).identify(docs)
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "entropy",
        "rejected",
    )


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster, linked by Hamming distance <= 3."""
    return simhash.find_near_duplicates(load(spark, tables, "documents")).drop(
        "text_hash"
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = load(spark, tables, "documents")
    score = train_toxicity(spark, docs, tables).score()
    scored_df = docs.select(
        "doc_id", _in_fold(3, 1).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.find_exact_duplicates(load(spark, tables, "documents")).drop(
        "text_hash"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.evaluate_quality(load(spark, tables, "documents"))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each document by merge replay, decode it and return digests of the token ids and decoded bytes."""
    vocabulary = merge_replay.Vocabulary.load(tokenizer_file("byte_bpe_50k.tiktoken"))
    return merge_replay.round_trip(load(spark, tables, "documents"), vocabulary).select(
        "doc_id",
        token_count().alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
