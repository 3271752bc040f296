"""Preprocess raw documents into packed training sequences.

The pipeline filters toxic documents, removes exact and near duplicates, redacts PII, then tokenizes
and packs the text. Each stage is materialized as Parquet, and its full output feeds the next stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stagelake.llm import exact_dedup, queries, simhash
from stagelake.llm.pii import bootstrap_tagger
from stagelake.llm.resuming import run_stages
from stagelake.session import build_session
from stagelake.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier scores as toxic. Null text is treated as empty."""
    return queries.train_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and treating null as empty. Keep the row with the largest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return bootstrap_tagger(docs).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token IDs into sequences of 2048, with one row per document chunk. Empty text yields only EOS."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage except the last preserves extra columns, regardless of name. Empty input yields empty output.
    """
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline, write the results to a persistent directory and print a summary of each stage."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; a rerun reuses complete stages",
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    options = parser.parse_args(argv)
    spark = spark or build_session("corpus-pipeline", options.local_cores)
    for stage in run_stages(spark, STAGES, options.tables, options.output):
        print(
            stage.name,
            stage.rows.count(),
            "reused" if stage.reused else "written",
            stage.location,
            sep="\t",
        )


if __name__ == "__main__":
    main()
