"""Quality filtering: two fixed rules, followed by outlier detection per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    to_json,
)

from stagelake.llm.grouping import join_lookup
from stagelake.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariances,
    squared_distance,
)
from stagelake.llm.text_statistics import COUNTS, text_statistics
from stagelake.llm.texts import document_id
from stagelake.sources.scratch import materialize

# Feature expressions, each mapped to the deviation considered negligible. The arcsine square root transform
# stabilizes the variance of proportions. Text length is excluded because it does not indicate quality.
_FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.05,
    "asin(sqrt(n_symbols / (word_chars + 1)))": 0.04,
    "asin(sqrt(n_capitals / (word_chars + 1)))": 0.06,
    "asin(sqrt(n_digits / (word_chars + 1)))": 0.12,
    "asin(sqrt(n_stops / (word_chars + 1)))": 0.04,
    "asin(sqrt(n_repeat_words / (n_words + 1)))": 0.13,
    "asin(sqrt(n_dup_lines / (n_lines + 5)))": 0.12,
}


def _cohort_key(*columns: str) -> Column:
    return to_json(array(*(col(name).cast("string") for name in columns)))


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.999,
    min_cohort: int = 50,
    support: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` for every row.

    A text fails the base rules if it has fewer than ``min_words`` words (including null or empty text) or if more
    than ``max_repeat_percent`` of its words are in repeats. Other texts are kept unless their Mahalanobis
    ``distance`` from the robust estimate for their ``lang`` and ``source`` exceeds the chi-square cutoff at
    ``confidence``.

    Null is treated as a regular language or source. Duplicates count only once in an estimate, so they cannot
    skew it. A source with fewer than ``min_cohort`` distinct texts falls back to the estimate for its language;
    if that cohort is also too small, ``distance`` is null and the text is not treated as an outlier.
    """
    cohorts = {"own": _cohort_key("lang", "source"), "wider": _cohort_key("lang")}
    cohort_cols = (cohort.alias(name) for name, cohort in cohorts.items())
    stats_df = docs.select(
        document_id(), *cohort_cols, text_statistics().alias("counts")
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    features_df = materialize(
        stats_df.select("doc_id", *cohorts, "counts.*")
        .withColumn("base_failed", (col("n_words") < min_words) | too_repetitive)
        .withColumn("vector", array(*map(expr, _FEATURES)))
    )

    valid_df = features_df.filter("NOT base_failed").select(
        explode(array(*cohorts)).alias("cohort"), "vector"
    )
    fits_df = fit_robust_covariances(
        materialize(valid_df.distinct()), list(_FEATURES.values()), support
    )
    usable_fits_df = fits_df.filter(col("n") >= min_cohort).select("cohort", "fit")
    for name in cohorts:
        features_df = join_lookup(
            features_df, usable_fits_df.toDF(name, "fit"), name, spread=["doc_id"]
        )
        features_df = features_df.withColumn(
            name, squared_distance("fit", len(_FEATURES))
        ).drop("fit")

    distance_sq = coalesce(*cohorts)
    is_outlier = coalesce(
        distance_sq > chi_square_quantile(confidence, len(_FEATURES)), lit(False)
    )
    is_kept = ~col("base_failed") & ~is_outlier
    return features_df.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        sqrt(distance_sq).alias("distance"),
        is_kept.alias("kept"),
    )
