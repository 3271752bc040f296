"""Cheap, noisy labeling functions for toxicity. Each one either votes for a fixed label or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stagelake.llm.terms import TokenizedTexts, select_predictive_terms, collect_weights

# Common abusive terms in English, German, French and Spanish. A trailing * matches any suffix.
SEED_LEXICONS = {
    "insults": "idiot* moron* stupid* imbecil* dumb loser losers jerk cretin* trottel dummkopf abruti* estúpid*",
    "contempt": "scum* trash vermin filth worthless pathetic disgusting subhuman abschaum ordure* escoria",
    "profanity": "fuck* shit shitty bitch* asshole* bastard* scheiße arschloch merde connard* mierda cabrón",
    "violence": "kill murder strangle slaughter lynch exterminate umbringen crève matarte",
}

# Regexes matched against lowercased text, each paired with its label (True for toxic, False for non-toxic).
PATTERNS = {
    "name_calling": (
        r"\byou(?:'re| are)? (?:such )?(?:an? )?(?:\w+ )?(?:fool|clown|idiot|moron|loser|liar|pig)",
        True,
    ),
    "threat": (
        r"\bi(?:'ll| will| am going to) (?:kill|hurt|beat|destroy|find) you",
        True,
    ),
    "dismissal": (
        r"\b(?:shut up|go to hell|go die|kill yourself|drop dead|nobody likes you)",
        True,
    ),
    "masked_profanity": (
        r"\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
        True,
    ),
    "courtesy": (
        r"\b(?:thank you|kind regards|you're welcome|vielen dank|merci beaucoup|muchas gracias)",
        False,
    ),
}

# Rules based on hit counts across all lexicons, each mapped to its label as above.
_HIT_COUNT_RULES = {
    "repeated_hits": True,
    "dense_hits": True,
    "varied_hits": True,
    "stray_hits": False,
    "no_hits": False,
}
# Maximum words per hit for hits to trigger a toxic vote and to count as dense, respectively.
_MAX_VOTING_WORDS = 500
_DENSE_WORDS = 100

MAX_LABELING_FUNCTIONS = 22

_MINED_LEXICONS = 6


@dataclass(frozen=True)
class LabelingFunctions:
    """One labeling function per lexicon and per ``PATTERNS`` entry, plus five hit count rules."""

    lexicons: Mapping[str, Sequence[str]]

    def __post_init__(self):
        if len(self.names) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"there may be at most {MAX_LABELING_FUNCTIONS} voters; merge some lexicons"
            )

    @property
    def names(self) -> list[str]:
        """Labeling function names, in the column order of the vote matrix."""
        return [*self.lexicons, *PATTERNS, *_HIT_COUNT_RULES]

    @property
    def says_toxic(self) -> np.ndarray:
        """The polarity of each labeling function: True if it votes toxic, False if it votes non-toxic."""
        return np.array(
            [
                *(True for _ in self.lexicons),
                *(vote for _, vote in PATTERNS.values()),
                *_HIT_COUNT_RULES.values(),
            ]
        )

    def poll(self, tokenized: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote matrix (texts by labeling functions) and each text's count of words in any lexicon."""
        vocabulary = sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon}
        )
        # The last row is an all-False sentinel for out-of-vocabulary terms (index -1).
        membership = np.zeros((len(vocabulary) + 1, len(self.lexicons)), bool)
        for index, lexicon in enumerate(self.lexicons.values()):
            membership[:-1, index] = np.isin(vocabulary, lexicon)
        word_membership = membership[
            tokenized.places(pa.array(vocabulary, pa.string()))
        ].any(axis=0)
        is_hit = word_membership.any(axis=1)[tokenized.codes]
        hits = np.zeros((len(tokenized.n_words), len(self.lexicons)), np.int64)
        np.add.at(
            hits,
            tokenized.text_of_word[is_hit],
            word_membership[tokenized.codes[is_hit]],
        )
        total_hits = np.bincount(tokenized.text_of_word[is_hit], minlength=len(hits))

        lexicon_votes = (hits > 0) & (
            hits * _MAX_VOTING_WORDS >= tokenized.n_words[:, None]
        )
        pattern_votes = [
            pc.match_substring_regex(tokenized.lowered, pattern)
            for pattern, _ in PATTERNS.values()
        ]
        is_repeated, is_dense = (
            (total_hits > 1) & (total_hits * words_per_hit >= tokenized.n_words)
            for words_per_hit in (_MAX_VOTING_WORDS, _DENSE_WORDS)
        )
        hit_count_votes = [
            is_repeated,
            is_dense,
            lexicon_votes.sum(axis=1) > 1,
            (total_hits > 0) & ~is_repeated,
            total_hits == 0,
        ]
        return (
            np.column_stack(
                [lexicon_votes, *map(np.asarray, pattern_votes), *hit_count_votes]
            ),
            total_hits,
        )


def mine_lexicons(labeled_df: DataFrame, max_terms: int) -> dict[str, list[str]]:
    """Mine corpus-specific abusive terms from a bounded sample with ``text`` and ``target`` (0 or 1) columns.

    Terms are selected greedily from the ``max_terms`` most predictive of toxicity. Each selection downweights the
    toxic texts containing the term, so benign words from a heavily duplicated toxic text are not also selected.
    Terms are assigned round-robin to several lexicons, whose agreement lets the label model estimate their accuracy.
    """
    candidates = select_predictive_terms(labeled_df, max_terms, min_precision=0.4)
    rows, (text_idx, term_idx, weights) = collect_weights(labeled_df, candidates)
    residuals = rows["target"].to_numpy().copy()
    cost = (
        np.bincount(term_idx, weights * (1 - residuals[text_idx]), len(candidates)) / 4
    )
    toxic_mask = residuals[text_idx] > 0
    text_idx = text_idx[toxic_mask]
    term_idx = term_idx[toxic_mask]
    weights = weights[toxic_mask]
    selected_terms = []
    for _ in candidates:
        gains = (
            np.bincount(term_idx, weights * residuals[text_idx], len(candidates)) - cost
        )
        best_idx = int(gains.argmax())
        if gains[best_idx] < 1.5:
            break
        selected_terms.append(candidates[best_idx])
        cost[best_idx] = np.inf
        residuals[text_idx[term_idx == best_idx]] *= (
            1 - weights[term_idx == best_idx] / 2
        )
    return {
        f"mined_{i}": selected_terms[i::_MINED_LEXICONS]
        for i in range(min(_MINED_LEXICONS, len(selected_terms)))
    }
