import re
from collections import Counter

import numpy as np
import pytest

from stagelake.llm.quality import evaluate_quality
from stagelake.llm.robust_covariance import chi_square_quantile, fit_robust_covariances
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_and_small_corpus_uses_only_base_rules(odd_docs):
    results = evaluate_quality(odd_docs).collect()
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        [row[name] for name in BASE_COLUMNS] for row in results
    ) == to_multiset(expected)
    assert all(row.kept != row.base_failed and row.distance is None for row in results)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_robust_covariance_tolerates_20_percent_outliers_and_uses_all_rows(
    spark, without_broadcasts
):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.6], [1.6, 1]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, -2], covariance, 8000),
            rng.normal([0, 6], 0.5, (2000, 2)),
        ]
    )
    rows = [
        *(("hot", point) for point in points.tolist()),
        ("single", [1.0, 1.0]),
        *[("flat", [2.0, 3.0])] * 5,
    ]
    fits_df = fit_robust_covariances(
        make_df(spark, rows, "cohort string, vector array<double>"), [0.01, 0.01]
    )
    by_cohort = {row.cohort: row for row in fits_df.collect()}

    whitening_matrix = np.reshape(by_cohort["hot"].fit.whitener, (2, 2))
    assert by_cohort["hot"].n == 10_000
    assert by_cohort["hot"].fit.center == pytest.approx([1, -2], abs=0.06)
    assert np.linalg.inv(whitening_matrix.T @ whitening_matrix) == pytest.approx(
        covariance, rel=0.12
    )
    assert by_cohort["flat"].fit.center == pytest.approx([2, 3])


def test_outliers_are_detected_per_source_and_duplicates_do_not_skew_baseline(spark):
    def generate_table_text(seed):
        return generate_text(seed, 200).replace(" ", " | ")

    rows = [(seed, generate_text(seed, 200), "en", None) for seed in range(200)]
    rows += [
        (seed, generate_table_text(seed), "en", "tables") for seed in range(200, 255)
    ]
    rows += [
        (300, generate_text(300, 200), "en", "small"),
        (301, generate_text(301, 20_000), "en", None),
    ]
    outlier_rows = [
        (400, generate_text(400, 200).upper(), "en", None),
        (401, generate_table_text(401), "en", "small"),
    ]
    outlier_rows += [
        (doc_id, generate_table_text(500), "en", None) for doc_id in range(500, 1500)
    ]
    rejected_df = (
        evaluate_quality(make_documents_df(spark, rows + outlier_rows))
        .filter("NOT kept")
        .select("doc_id")
    )
    assert to_multiset(rejected_df) == to_multiset(row[:1] for row in outlier_rows)
