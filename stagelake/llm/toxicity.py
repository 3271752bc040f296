"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on each text. A label model combines their votes into probabilistic
labels, which train a logistic regression that can also use terms the labeling functions do not cover.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stagelake.llm.fitting import minimize_adam, sigmoid
from stagelake.llm.grouping import bounded_sample, join_lookup
from stagelake.llm.label_model import LabelModel
from stagelake.llm.terms import (
    TokenizedTexts,
    TermWeights,
    select_predictive_terms,
    collect_weights,
)
from stagelake.llm.texts import document_id, make_text_udf, sanitize_text
from stagelake.llm.voters import SEED_LEXICONS, LabelingFunctions, mine_lexicons
from stagelake.sources.scratch import materialize
from stagelake.sources.tables import empty_table

THRESHOLD = 0.7
SAMPLE_ROWS = 20_000
MAX_TERMS = 2000

_PENALTY = 1.0


def _summary_features(
    labeling_functions: LabelingFunctions, tokenized: TokenizedTexts
) -> np.ndarray:
    """Build per-text features: intercept, votes, lexicon hit count and lexicon hit density."""
    votes, hits = labeling_functions.poll(tokenized)
    density = np.log1p(np.minimum(200 * hits / (tokenized.n_words + 20), 8))
    return np.column_stack(
        [np.ones(len(hits)), votes, np.log1p(np.minimum(hits, 8)), density]
    )


def _log_odds(
    coefficients: np.ndarray, features: np.ndarray, weights: TermWeights
) -> np.ndarray:
    summary_coefs, term_coefs = np.split(coefficients, [features.shape[1]])
    return features @ summary_coefs + np.bincount(
        weights.text, weights.weight * term_coefs[weights.term], len(features)
    )


def _fit_logistic(
    features: np.ndarray, weights: TermWeights, targets: np.ndarray, n_terms: int
) -> np.ndarray:
    def gradient(coefficients: np.ndarray) -> np.ndarray:
        errors = sigmoid(_log_odds(coefficients, features, weights)) - targets
        term_gradient = np.bincount(
            weights.term, weights.weight * errors[weights.text], n_terms
        )
        return (
            np.concatenate([errors @ features, term_gradient]) + _PENALTY * coefficients
        )

    return minimize_adam(gradient, features.shape[1] + n_terms, steps=400, rate=0.2)


def _unpack_votes(
    bitmasks: np.ndarray, labeling_functions: LabelingFunctions
) -> np.ndarray:
    return (bitmasks[:, None] >> np.arange(len(labeling_functions.names)) & 1).astype(
        bool
    )


def _fit_label_model(
    texts_df: DataFrame,
    gold_labels_df: DataFrame,
    labeling_functions: LabelingFunctions,
) -> LabelModel:
    """Fit the label model on the votes for all texts. Collects only the counts per vote pattern and label."""

    def compute_vote_bitmasks(block: pa.Array) -> pa.Array:
        return pa.array(
            labeling_functions.poll(TokenizedTexts(block))[0]
            @ (1 << np.arange(len(labeling_functions.names)))
        )

    votes_df = materialize(
        texts_df.select(
            "doc_id",
            make_text_udf(compute_vote_bitmasks, "bigint")("text").alias("ballot"),
        )
    )
    counts_df = (
        join_lookup(votes_df, gold_labels_df, "doc_id", spread=["ballot"])
        .groupBy("ballot", "label")
        .count()
    )
    table = counts_df.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    bitmasks, labels, counts = (
        table[name].to_numpy() for name in ("ballot", "label", "count")
    )
    return LabelModel.fit(
        _unpack_votes(bitmasks, labeling_functions),
        counts,
        labels,
        labeling_functions.says_toxic,
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear toxicity classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: list[str]
    coefficients: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Texts are scored independently; null counts as empty."""

        def score_block(block: pa.Array) -> pa.Array:
            tokenized = TokenizedTexts(block)
            weights = tokenized.weights(pa.array(self.vocabulary, pa.string()))
            return pa.array(
                sigmoid(
                    _log_odds(
                        self.coefficients,
                        _summary_features(self.voters, tokenized),
                        weights,
                    )
                )
            )

        return make_text_udf(score_block, "double")(text)

    def drop_toxic(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving all columns, duplicates and null ids."""
        return docs_df.filter(self.score() < threshold)


def train_model(
    docs_df: DataFrame,
    labels_df: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] | None = None,
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on a corpus. ``lexicons`` replaces the built-in seed lexicons.

    The optional gold labels in ``labels_df`` (``doc_id``, ``toxic``) are used to mine more lexicons and anchor the
    label model. Rows with a null label or id are ignored, and a document with conflicting labels counts as toxic.

    The label model is fitted on all texts. Lexicons are mined from at most ``sample_rows`` labeled texts, and the
    classifier is fitted on at most ``sample_rows`` texts, using posteriors where there is no gold label. Both
    samples are deduplicated by text. Every term in a sample is scored, and the top ``max_terms`` become lexicon
    candidates or classifier features, respectively.
    """
    labels_df = (
        empty_table(docs_df.sparkSession, "doc_id bigint, toxic int")
        if labels_df is None
        else labels_df
    )
    binary_labels_df = labels_df.select(
        document_id(), (col("toxic").cast("int") > 0).cast("double").alias("label")
    )
    gold_labels_df = materialize(
        binary_labels_df.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts_df = docs_df.select(document_id(), sanitize_text())

    labeled_df = texts_df.join(
        broadcast(bounded_sample(gold_labels_df, sample_rows, col("doc_id"))), "doc_id"
    )
    mined_lexicons = mine_lexicons(
        materialize(labeled_df.groupBy("text").agg(F.max("label").alias("target"))),
        max_terms,
    )
    seed_lexicons = (
        {name: terms.split() for name, terms in SEED_LEXICONS.items()}
        if lexicons is None
        else lexicons
    )
    labeling_functions = LabelingFunctions({**seed_lexicons, **mined_lexicons})
    label_model = _fit_label_model(texts_df, gold_labels_df, labeling_functions)

    def featurize_and_label(block: pa.Array) -> pa.Array:
        features = _summary_features(labeling_functions, TokenizedTexts(block))
        posterior = label_model.posterior(
            features[:, 1 : 1 + len(labeling_functions.names)]
        )
        return pa.StructArray.from_arrays(
            [features.tolist(), posterior], ["summary", "posterior"]
        )

    sample_df = join_lookup(
        bounded_sample(texts_df, sample_rows, col("text")),
        gold_labels_df,
        "doc_id",
        spread=["text"],
    )
    featurize_udf = make_text_udf(
        featurize_and_label, "summary array<double>, posterior double"
    )
    features_df = sample_df.withColumn("seen", featurize_udf("text"))
    train_df = materialize(
        features_df.selectExpr(
            "text", "coalesce(label, seen.posterior) AS target", "seen.summary"
        )
    )

    vocabulary = select_predictive_terms(
        train_df.drop("summary"), max_terms, min_precision=0.6
    )
    rows, weights = collect_weights(train_df, vocabulary)
    features = np.array(rows["summary"].to_pylist()).reshape(
        len(rows), len(labeling_functions.names) + 3
    )
    coefficients = _fit_logistic(
        features, weights, rows["target"].to_numpy(), len(vocabulary)
    )
    return ToxicityModel(labeling_functions, label_model, vocabulary, coefficients)
