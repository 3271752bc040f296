"""Country name standardization. Each variant spelling creates its own gold partition and splits a country's metrics.

``country_names`` is a lookup table mapping each accepted ``spelling`` to its canonical ``country`` and ``region``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct

from stagelake.functions.names import fingerprint, fold_name
from stagelake.functions.quoting import column
from stagelake.operators.cleaning import drop_duplicates
from stagelake.operators.components import with_component_id
from stagelake.operators.joins import prepare_lookup_table
from stagelake.operators.similarity import single_edit_edges, edit_distance_join
from stagelake.plans.gold import BY_COUNTRY
from stagelake.sources.results import report_findings
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import scan_parquet, write_partitioned


def _count_spellings(df: DataFrame) -> DataFrame:
    by_spelling = df.filter(col("country") != "").groupBy(
        col("country").alias("spelling")
    )
    return by_spelling.agg(count("*").alias("row_count")).withColumn(
        "folded", fold_name("spelling")
    )


def _unmatched_spellings(df: DataFrame, country_names: DataFrame) -> DataFrame:
    # An anti join would be pushed below the aggregation, normalizing and looking up every input row.
    known_spellings = country_names.select(
        fold_name("spelling").alias("listed")
    ).distinct()
    joined = _count_spellings(df).join(
        known_spellings, col("folded") == col("listed"), "left"
    )
    return joined.filter("listed IS NULL").drop("listed")


def standardize_countries(
    df: DataFrame, country_names: DataFrame, gold_path: str, report_dir: str
) -> DataFrame:
    """Map typed rows to their canonical country and region, deduplicate, and overwrite ``gold_path``.

    Matching ignores case and leading or trailing spaces. Unmatched spellings are reported, and their rows
    are left unchanged. Returns the written table.
    """
    country_lookup = country_names.groupBy(fold_name("spelling").alias("_folded")).agg(
        F.min(struct("spelling", "country", "region")).alias("_official")
    )
    joined = df.join(
        prepare_lookup_table(country_lookup),
        fold_name("country") == col("_folded"),
        "left",
    )
    standardized = joined.withColumns(
        {name: coalesce(f"_official.{name}", name) for name in ("country", "region")}
    )
    write_partitioned(
        drop_duplicates(standardized.select(*map(column, df.columns))),
        gold_path,
        BY_COUNTRY,
    )
    report_findings(
        _unmatched_spellings(df, country_names).drop("folded"),
        report_dir,
        "unlisted_spellings",
    )
    return scan_parquet(df.sparkSession, gold_path, df.schema)


def match_country_names(
    df: DataFrame, country_names: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest canonical name by edit distance for each unmatched spelling, and count tied candidates."""
    unmatched = materialize(_unmatched_spellings(df, country_names))
    candidates = country_names.select(
        "country", fold_name("country").alias("candidate")
    ).distinct()
    matches = edit_distance_join(
        unmatched.select("folded").distinct(), candidates.select("candidate"), max_edits
    )
    best_matches = (
        matches.join(candidates, "candidate")
        .groupBy("text", "edits")
        .agg(F.min("country").alias("suggestion"), count("*").cast("int").alias("tied"))
        .groupBy(col("text").alias("folded"))
        .agg(F.min(struct("edits", "suggestion", "tied")).alias("best"))
    )
    return unmatched.join(best_matches, "folded", "left").select(
        "spelling",
        "row_count",
        "best.suggestion",
        "best.edits",
        coalesce("best.tied", lit(0)).alias("tied_candidates"),
    )


def cluster_country_spellings(df: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster spellings transitively linked by single edits, labeling each cluster with its most frequent spelling.

    Spellings shorter than ``min_length`` are mostly country codes, where one edit means a different country,
    so they are linked only if they are equal ignoring case and leading or trailing spaces.
    """
    spellings = materialize(
        _count_spellings(df).withColumn("node", fingerprint("folded"))
    )
    candidates = (
        spellings.filter(length("folded") >= min_length)
        .select("node", "folded")
        .distinct()
    )
    clustered = with_component_id(spellings, "node", single_edit_edges(candidates))
    clusters = clustered.groupBy("component").agg(
        F.min(struct(-col("row_count"), "spelling"))["spelling"].alias("cluster_name"),
        count("*").alias("cluster_size"),
    )
    labeled = clustered.join(prepare_lookup_table(clusters), "component")
    return labeled.select("spelling", "row_count", "cluster_name", "cluster_size")
