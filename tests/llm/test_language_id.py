import math
import re
from collections import Counter

import pytest

from stagelake.llm import kneser_ney
from stagelake.llm.kneser_ney import CharacterModels, count_ngrams
from stagelake.llm.language_id import LanguageIdentifier
from stagelake.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text


def reference_ngrams(text, order):
    symbols = " " * (order - 1) + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


def reference_entropy(training_texts, text, order):
    """Compute cross-entropy per symbol directly from the definition of interpolated Kneser-Ney smoothing."""
    counts_by_order = [
        Counter(
            ngram
            for sample in training_texts
            for ngram in reference_ngrams(sample, order)
        )
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 1 / 0x110000
        counts = counts_by_order[len(ngram) - 1]
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * probability(ngram[1:])
        ) / sum(context_counts)

    ngrams = reference_ngrams(text, order)
    return sum(-math.log2(probability(ngram)) for ngram in ngrams) / max(len(ngrams), 1)


@pytest.mark.parametrize("order, window", [(1, 2), (4, 1), (4, 5)])
def test_ngram_counts_are_independent_of_window_boundaries(
    spark, monkeypatch, order, window
):
    monkeypatch.setattr(kneser_ney, "WINDOW_CHARACTERS", window)
    texts = [
        "abcd",
        "",
        "a",
        "12345678 b ........ c",
        generate_text(1, 12, "de"),
        "",
        "漢字 🙂 é",
    ] * 4
    expected = Counter(
        (doc_id, ngram[::-1])
        for doc_id, text in enumerate(texts)
        for ngram in reference_ngrams(text, order)
    )
    counts_df = count_ngrams(
        make_documents_df(spark, enumerate(texts)), "doc_id", order
    )
    assert {(doc_id, ngram): n for doc_id, ngram, n in counts_df.collect()} == expected


@pytest.mark.parametrize("window", [7, kneser_ney.WINDOW_CHARACTERS])
def test_broadcast_and_joined_models_match_reference_entropy(
    spark, monkeypatch, window
):
    monkeypatch.setattr(kneser_ney, "WINDOW_CHARACTERS", window)
    training_rows = [
        (seed, generate_text(seed, 30, lang), lang)
        for seed, lang in enumerate(["de", "en"] * 2)
    ]
    models = CharacterModels.estimate(
        materialize(count_ngrams(make_documents_df(spark, training_rows), "lang", 3)), 3
    )
    texts = [generate_text(9, 12), generate_text(9, 12, "de"), "Zzz, 漢 42", ""]
    expected = [
        reference_entropy(
            [sample for _, sample, sample_lang in training_rows if sample_lang == lang],
            text,
            3,
        )
        for text in texts
        for lang in models.languages
    ]
    for broadcast_grams in (10**6, 150, 0):
        scored_df = models.entropies(
            make_documents_df(spark, enumerate(texts)), "doc_id", broadcast_grams
        )
        assert [
            value for row in sorted(scored_df.collect()) for value in row.entropies
        ] == pytest.approx(expected)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 10 + seed % 90, lang), lang)
        for seed, lang in enumerate(["de", "en"] * 1000)
    ]
    rows += [
        (None, None, "fr"),
        (1, "123", "es"),
        (2, generate_text(2, 50, "ru"), None),
    ]
    return LanguageIdentifier.train(make_documents_df(spark, rows), rejection_rate=0.02)


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    langs = ["de", "en", "ru"] * 100
    rows = [
        (doc_id, generate_text(5000 + doc_id, 40, lang), "misleading")
        for doc_id, lang in enumerate(langs)
    ]
    results = list(
        zip(
            langs, sorted(identifier.identify(make_documents_df(spark, rows)).collect())
        )
    )
    assert identifier.models.languages == ["de", "en"]
    assert all(
        row.nearest == lang and row.score > 0.9 for lang, row in results if lang != "ru"
    )
    assert all(
        row.rejected and row.language == "und" for lang, row in results if lang == "ru"
    )
    assert sum(row.rejected for lang, row in results if lang != "ru") <= 14


def test_partially_broadcast_model_leaves_few_ngrams_to_join(spark, identifier):
    models = identifier.models
    docs_df = make_documents_df(
        spark, [(seed, generate_text(seed, 200)) for seed in range(7000, 7020)]
    )
    results = models.score_common_grams(
        docs_df, "doc_id", broadcast_grams=models.size - 1
    ).collect()
    assert (
        0
        < sum(ngram.n for row in results for ngram in row.rare)
        < 0.2 * sum(row.n_symbols for row in results)
    )


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*EDGE_CASE_ROWS, (70, "́")]
    results = identifier.identify(make_documents_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in results) == Counter(row[0] for row in rows)
    assert {
        row.doc_id: row.score for row in results if row.nearest == "und"
    } == dict.fromkeys([0, 1, 2, 5, 70], 0)
    assert all(0 <= row.score <= 1 for row in results)


def test_ties_break_alphabetically_and_empty_training_set_returns_undetermined(
    spark, no_docs
):
    docs_df = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert LanguageIdentifier.train(docs_df).identify(docs_df).select(
        "nearest", "score"
    ).first() == ("a", 0.5)
    assert LanguageIdentifier.train(no_docs).identify(docs_df).select(
        "nearest", "score"
    ).first() == ("und", 0)
