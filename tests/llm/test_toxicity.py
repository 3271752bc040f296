"""The abusive texts here are made up for the tests."""

import random

import numpy as np
import pytest

from stagelake.llm.label_model import LabelModel
from stagelake.llm.toxicity import train_model
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import make_documents_df, generate_text

KNOWN_ABUSE = ["idiot", "moron", "scum", "worthless", "bastard"]


def generate_text_with_words(seed, words, count=3):
    rng = random.Random(seed)
    tokens = generate_text(seed).split(" ")
    for word in rng.choices(words, k=count):
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def score_texts(spark, model, texts):
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, enumerate(texts))
            .select("doc_id", model.score())
            .collect()
        )
    ]


def test_label_model_estimates_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.3, 0.05], [0.02, 0.05, 0.01, 0.2, 0.7]
    )
    votes = (rng.random(vote_rates.shape) < vote_rates)[:, [0, 1, 2, 3, 3, 3, 4]]
    polarities = np.array([True] * 6 + [False])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)

    true_accuracies = [
        (y_true[votes[:, i]] == polarity).mean()
        for i, polarity in enumerate(polarities)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.04)
    assert model.class_balance == pytest.approx(0.2, abs=0.02)
    assert model.dependence[3, 4] > 50 * model.dependence[0, 1]
    majority_vote = votes @ np.where(polarities, 1, -1) > 0
    assert ((model.posterior(votes) > 0.5) != y_true).mean() < (
        majority_vote != y_true
    ).mean() / 3


def test_weakly_supervised_classifier_learns_term_unknown_to_labeling_functions(spark):
    rows = [(seed, generate_text(seed)) for seed in range(600)]
    rows += [
        (seed, generate_text_with_words(seed, KNOWN_ABUSE) + " grolp")
        for seed in range(600, 700)
    ]
    model = train_model(make_documents_df(spark, rows))
    clean_score, new_term_score, toxic_score = score_texts(
        spark,
        model,
        [
            generate_text(900),
            generate_text(900) + " grolp",
            generate_text_with_words(901, KNOWN_ABUSE),
        ],
    )
    assert "grolp" in model.vocabulary and 2 * clean_score < new_term_score
    assert clean_score < 0.05 and toxic_score > 0.7


def test_model_learns_lexicons_from_labels_without_bias_from_duplicates(
    spark, odd_docs
):
    slang = ["zarg" + suffix for suffix in ("o", "ul", "ish", "ette")] + ["Wug"]
    rows = [
        (
            seed,
            (
                generate_text_with_words(seed, slang)
                if seed % 8 == 0
                else generate_text(seed)
            ),
        )
        for seed in range(800)
    ]
    rows += [
        (8 * seed, generate_text_with_words(0, slang) + " quiet meadow")
        for seed in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if doc_id % 3] + [
        (None, 1),
        (1, None),
        (8, 0),
    ]
    model = train_model(
        make_documents_df(spark, rows),
        make_df(spark, labels, "doc_id bigint, toxic int"),
    )

    held_out = [generate_text_with_words(seed, slang) for seed in range(5000, 5050)]
    text_with_toxic_suffix = generate_text(1, 20_000) + " zargo Wug" * 400
    assert min(score_texts(spark, model, [*held_out, text_with_toxic_suffix])) >= 0.7
    assert (
        max(
            score_texts(
                spark,
                model,
                [generate_text(seed) + " quiet meadow" for seed in range(5000, 5050)],
            )
        )
        < 0.2
    )
    assert to_multiset(model.drop_toxic(odd_docs)) == to_multiset(odd_docs)


def test_max_terms_keeps_most_informative_terms(spark):
    rows = [(seed, generate_text(seed)) for seed in range(200)]
    rows += [
        (seed, generate_text_with_words(seed, KNOWN_ABUSE) + " wug")
        for seed in range(200, 240)
    ]
    assert train_model(make_documents_df(spark, rows), max_terms=1).vocabulary == [
        "wug"
    ]
