"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Held-out texts are used to calibrate the confidence score and the entropy threshold above which a text is
rejected as an unknown language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from stagelake.llm.kneser_ney import MAX_BROADCAST_NGRAMS, CharacterModels, count_ngrams
from stagelake.llm.texts import document_id, sanitize_text
from stagelake.sources.scratch import materialize

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-12, 5)]
# Text length at which sampling noise and topic contribute equally to the variance of a text's entropy.
_NOISY_SYMBOLS = 200


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _inverse_probability(entropy: Column, sharpness: float) -> Column:
    """Return the reciprocal of the softmax probability of the language with the given entropy.

    Adjacent characters are highly correlated, so logits scale only with the square root of the text length.
    """
    scale = sharpness * sqrt("n_symbols")
    return aggregate(
        "entropies", lit(0.0), lambda acc, x: acc + exp(scale * (entropy - x))
    )


def _excess_entropy(entropy: Column, mean_entropy: Column) -> Column:
    """Return the entropy in excess of the language's mean, scaled down for short texts to allow for noise."""
    return (entropy - mean_entropy) / sqrt(
        1 + _NOISY_SYMBOLS / greatest("n_symbols", lit(1))
    )


def _calibrate(
    scored: DataFrame, languages: list[str], rejection_rate: float
) -> tuple[float, dict, float]:
    """Fit the softmax sharpness, mean entropies and rejection threshold to ``entropies`` labeled with ``lang``."""
    lang_position = array_position(lit(languages), col("lang")).cast("int")
    labeled = materialize(
        scored.filter(lang_position > 0).withColumn(
            "own", element_at("entropies", lang_position)
        )
    )
    mean_entropies = dict(labeled.groupBy("lang").agg(F.round(avg("own"), 6)).collect())
    if not mean_entropies:
        return 1.0, {}, math.inf

    # Clip the per-text loss so that a few mislabeled texts cannot flatten all scores.
    losses = (
        F.sum(log(least(_inverse_probability(col("own"), value), lit(1e3))))
        for value in _SHARPNESS_GRID
    )
    _, sharpness = min(
        zip((round(loss, 6) for loss in labeled.agg(*losses).first()), _SHARPNESS_GRID)
    )

    mean_by_language = create_map(
        *(lit(item) for pair in mean_entropies.items() for item in pair)
    )
    excess_bucket = ceil(
        100 * _excess_entropy(col("own"), mean_by_language[col("lang")])
    )
    histogram = sorted(labeled.groupBy(excess_bucket).count().collect())
    rejection_budget = rejection_rate * (sum(count for _, count in histogram) + 1) - 1
    if rejection_budget < 0:
        return sharpness, mean_entropies, math.inf
    while histogram[-1][1] <= rejection_budget:
        rejection_budget -= histogram.pop()[1]
    return sharpness, mean_entropies, histogram[-1][0] / 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier built from character models and their calibration parameters."""

    models: CharacterModels
    sharpness: float
    usual_entropies: dict[str, float]
    excess_limit: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 4,
        rejection_rate: float = 0.01,
        broadcast_grams: int = MAX_BROADCAST_NGRAMS,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

        10% of the texts, along with their duplicates, are held out and scored by models trained on the rest. The
        threshold rejects at most ``rejection_rate`` of the holdout set; if that set is too small, it rejects
        nothing. The final models are then fitted on all texts, without deduplication.
        """
        if not 0 <= rejection_rate < 1:
            raise ValueError("the rejection rate must be at least 0 and below 1")
        texts = docs.select(col("lang").cast("string"), sanitize_text())
        labeled = texts.filter(col("lang").isNotNull() & _has_letter())
        is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
        holdout = materialize(labeled.filter(is_holdout))
        train_counts = materialize(
            count_ngrams(labeled.filter(~is_holdout), "lang", order)
        )

        models = CharacterModels.estimate(train_counts, order)
        calibration = 1.0, {}, math.inf
        if models.languages:
            calibration = _calibrate(
                models.entropies(holdout, "lang", broadcast_grams),
                models.languages,
                rejection_rate,
            )
        all_counts = train_counts.union(
            materialize(count_ngrams(holdout, "lang", order))
        )
        return cls(CharacterModels.estimate(all_counts, order), *calibration)

    def identify(
        self, docs: DataFrame, broadcast_grams: int = MAX_BROADCAST_NGRAMS
    ) -> DataFrame:
        """Return ``doc_id``, ``nearest``, ``score``, ``entropy``, ``rejected`` and ``language`` for each row.

        ``nearest`` is the language with the lowest ``entropy`` (ties broken by name), and ``score`` is its
        probability. ``language`` equals ``nearest``, or ``und`` if the text is ``rejected``. Both are ``und``,
        with a score of 0, if the text is null or has no letters, or if no languages were trained.
        """
        texts = docs.select(document_id(), sanitize_text()).withColumn(
            "text", when(_has_letter(), col("text"))
        )
        languages = self.models.languages
        min_entropy = when(col("n_symbols") > 0, array_min("entropies"))
        scored = self.models.entropies(texts, "doc_id", broadcast_grams).withColumn(
            "entropy", min_entropy
        )

        def select_nearest(values: list, data_type: str) -> Column:
            lang_position = array_position("entropies", col("entropy")).cast("int")
            return get(lit(values).cast(f"array<{data_type}>"), lang_position - 1)

        nearest = coalesce(select_nearest(languages, "string"), lit(UNDETERMINED))
        mean_entropy = select_nearest(
            [self.usual_entropies.get(lang, math.inf) for lang in languages], "double"
        )
        is_rejected = coalesce(
            _excess_entropy(col("entropy"), mean_entropy) > self.excess_limit, lit(True)
        )
        score = when(
            col("entropy").isNotNull(),
            1 / _inverse_probability(col("entropy"), self.sharpness),
        )
        return scored.select(
            "doc_id",
            nearest.alias("nearest"),
            coalesce(score, lit(0.0)).alias("score"),
            "entropy",
            is_rejected.alias("rejected"),
            when(is_rejected, UNDETERMINED).otherwise(nearest).alias("language"),
        )
