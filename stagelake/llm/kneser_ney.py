"""Per-language interpolated Kneser-Ney character models, trained and applied on Spark.

Texts are normalized to lowercase letters, with one space after each run of letters. N-grams are stored reversed,
with the predicted character first, so that every lower-order n-gram and every context is a substring.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)

from stagelake.llm.arrays import (
    HASH_BASE,
    lengths_to_offsets,
    factorize,
    find_sorted,
    segment_sums,
)
from stagelake.llm.grouping import most_frequent, join_lookup
from stagelake.llm.texts import map_blocks, map_characters, sanitize_text
from stagelake.operators.joins import broadcast_if_small
from stagelake.sources.scratch import materialize

# Models with up to this many n-grams are broadcast as sorted arrays, using at most 32 bytes per n-gram.
MAX_BROADCAST_NGRAMS = 2_000_000

_BLOCK_BYTES = 3 << 20
# A typical block fits in one window; only very long texts span several.
WINDOW_CHARACTERS = 4 << 20
_SPACE = ord(" ")
_UNIFORM_PROBABILITY = 1 / 0x110000


def _char_to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Trailing zero padding does not affect the hash."""
    return ngrams.astype(np.uint64) @ np.cumprod(
        np.full(ngrams.shape[1], HASH_BASE, np.uint64)
    )


def _as_strings(ngrams: np.ndarray) -> pa.Array:
    return pa.array(ngrams.view(f"<U{ngrams.shape[1]}").ravel().tolist(), pa.string())


def _as_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    return np.array(ngrams.to_pylist(), f"<U{order}").view("<u4").reshape(-1, order)


def _distinct_ngrams(
    symbols: np.ndarray, end_positions: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams ending at ``end_positions`` as rows of code points, and the inverse indices."""
    rolling_hashes = np.zeros(len(symbols), np.uint64)
    for lag in range(order):
        rolling_hashes[lag:] += symbols[: len(symbols) - lag]
        rolling_hashes *= np.uint64(HASH_BASE)
    ngram_ids, unique_hashes = factorize(rolling_hashes[end_positions])
    unique_ends = np.zeros(len(unique_hashes), np.int64)
    unique_ends[ngram_ids] = end_positions
    return symbols[unique_ends[:, None] - np.arange(order)], ngram_ids


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the ``_distinct_ngrams`` result and the per-text symbol offsets for each window over ``texts``.

    The last symbols of each window carry over as context, so the n-grams are independent of the window size.
    """
    joined = "\n".join([*texts.to_pylist(), ""])
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
    context = np.full(order, _SPACE, np.uint32)
    for start in range(0, len(joined) or 1, WINDOW_CHARACTERS):
        code_points = np.frombuffer(
            joined[start : start + WINDOW_CHARACTERS].encode("utf-32-le"), "<u4"
        )
        symbols = map_characters(code_points, _char_to_symbol, np.uint32)
        is_letter = np.append(context[-1] != _SPACE, symbols != _SPACE)
        keep_mask = is_letter[1:] | is_letter[:-1]
        lengths = segment_sums(
            keep_mask, np.clip(text_offsets - start, 0, len(code_points))
        )
        offsets = lengths_to_offsets(lengths)

        # Left-pad each text with spaces to provide context for its first symbols.
        padding = (order - 1) * (
            text_offsets[:-1] // WINDOW_CHARACTERS == start // WINDOW_CHARACTERS
        )
        symbols = np.append(
            context,
            np.insert(symbols[keep_mask], np.repeat(offsets[:-1], padding), _SPACE),
        )
        end_positions = np.arange(offsets[-1]) + np.repeat(
            order + np.cumsum(padding), lengths
        )
        context = symbols[-order:].copy()
        yield *_distinct_ngrams(symbols, end_positions, order), offsets


def _count_block_ngrams(block: pa.RecordBatch, order: int) -> list:
    """Count the n-grams in each window, grouped by the block's first column."""
    group_ids, groups = factorize(block.column(0))
    chunks = []
    for ngrams, ngram_ids, offsets in _iter_ngram_windows(block["text"], order):
        pairs = pc.value_counts(
            np.repeat(group_ids.astype(np.int64) << 32, np.diff(offsets)) | ngram_ids
        )
        keys = pairs.field("values").to_numpy()
        chunks.append(
            [
                groups.take(keys >> 32),
                _as_strings(ngrams).take(keys & 0xFFFFFFFF),
                pairs.field("counts"),
            ]
        )
    return list(map(pa.concat_arrays, zip(*chunks)))


def count_ngrams(df: DataFrame, by: str, order: int) -> DataFrame:
    """Return the count ``n`` of each ``gram`` of length ``order`` in the texts, grouped by the ``by`` column."""
    texts = df.select(by, sanitize_text())
    schema = f"{by} {texts.schema[by].dataType.simpleString()}, gram string, n bigint"
    partial_counts = map_blocks(
        texts,
        partial(_count_block_ngrams, order=order),
        schema,
        block_bytes=_BLOCK_BYTES,
    )
    return partial_counts.groupBy(by, "gram").agg(F.sum("n").alias("n"))


def _build_lookup_arrays(entries: pa.Table, order: int) -> tuple[np.ndarray, ...]:
    """Return one language's n-gram hashes, probability masses, context hashes and backoff weights.

    Each value array ends with the default to use for missing hashes.
    """
    ngrams = _as_code_points(entries["gram"], order)
    ngram_keys, ngram_indices = np.unique(_hash_ngrams(ngrams), return_index=True)
    context_keys, context_indices = np.unique(
        _hash_ngrams(ngrams[:, 1:]), return_index=True
    )
    masses = entries["mass"].to_numpy()[ngram_indices]
    backoffs = entries["backoff"].to_numpy()[context_indices]
    return ngram_keys, np.append(masses, 0), context_keys, np.append(backoffs, 1)


def _ngram_surprisals(
    ngrams: np.ndarray, models: list[tuple[np.ndarray, ...]]
) -> Iterator[np.ndarray]:
    """Yield, for each model, the surprisal in bits of each n-gram's predicted character."""
    # Deduplicate and sort the keys: lower-order n-grams repeat, and sorted keys are faster to look up.
    keys_by_order = [
        [
            np.unique(_hash_ngrams(ngrams[:, start:length]), return_inverse=True)
            for start in (0, 1)
        ]
        for length in range(1, ngrams.shape[1] + 1)
    ]
    for ngram_keys, masses, context_keys, backoffs in models:
        probs = np.full(len(ngrams), _UNIFORM_PROBABILITY)
        for (query_ngrams, ngram_ids), (query_contexts, context_ids) in keys_by_order:
            probs *= backoffs[find_sorted(context_keys, query_contexts)][context_ids]
            probs += masses[find_sorted(ngram_keys, query_ngrams)][ngram_ids]
        yield -np.log2(probs)


def _block_entropies(
    texts: pa.Array, models: list[tuple[np.ndarray, ...]], order: int
) -> list:
    lengths = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), len(models)))
    for ngrams, ngram_ids, offsets in _iter_ngram_windows(texts, order):
        lengths += np.diff(offsets)
        for model_index, surprisals in enumerate(_ngram_surprisals(ngrams, models)):
            bits[:, model_index] += segment_sums(surprisals.take(ngram_ids), offsets)
    entropies = bits / np.maximum(lengths, 1)[:, None]
    return [lengths, pa.array(entropies.tolist(), pa.list_(pa.float64()))]


def _score_frequent_ngrams(
    texts: pa.Array, keys: np.ndarray, surprisals: np.ndarray, order: int
) -> list:
    """Return each text's symbol count, per-model surprisal for n-grams in ``keys``, and counts of other n-grams."""
    lengths = np.zeros(len(texts), np.int64)
    bits = np.zeros((len(texts), surprisals.shape[1]))
    rare = []
    rare_per_text = np.zeros(len(texts), np.int64)
    for ngrams, ngram_ids, offsets in _iter_ngram_windows(texts, order):
        key_indices = find_sorted(keys, _hash_ngrams(ngrams))
        lengths += np.diff(offsets)
        for model_index, model_surprisals in enumerate(surprisals[key_indices].T):
            bits[:, model_index] += segment_sums(
                model_surprisals.take(ngram_ids), offsets
            )
        rare_positions = np.flatnonzero((key_indices == len(keys))[ngram_ids])
        text_indices = offsets.searchsorted(rare_positions, "right") - 1
        pairs, counts = np.unique(
            text_indices << 32 | ngram_ids[rare_positions], return_counts=True
        )
        rare.append(
            pa.StructArray.from_arrays(
                [_as_strings(ngrams[pairs & 0xFFFFFFFF]), counts], ["gram", "n"]
            )
        )
        rare_per_text += np.bincount(pairs >> 32, minlength=len(texts))
    rare_counts = pa.ListArray.from_arrays(
        lengths_to_offsets(rare_per_text).astype(np.int32), pa.concat_arrays(rare)
    )
    return [lengths, pa.array(bits.tolist(), pa.list_(pa.float64())), rare_counts]


@dataclass(frozen=True)
class CharacterModels:
    """Character n-gram models for a sorted list of ``languages``.

    ``entries`` has one row per ``lang`` and ``gram``, for all lengths up to ``order``. A character's probability
    is its n-gram's ``mass`` plus its context's ``backoff`` times its probability at the next lower order.
    """

    languages: list[str]
    order: int
    entries: DataFrame
    size: int

    @classmethod
    def estimate(cls, counts: DataFrame, order: int) -> CharacterModels:
        """Estimate smoothed, unpruned models from materialized ``count_ngrams`` output grouped by ``lang``."""
        # Lower-order n-grams use continuation counts: the number of distinct preceding characters.
        prefixes = array(
            *(substring("gram", 1, length) for length in range(2, order + 1))
        ).cast("array<string>")
        higher_order = counts.select("lang", explode(prefixes).alias("gram")).distinct()
        lower_order = higher_order.selectExpr(
            "lang", "left(gram, length(gram) - 1) AS gram", "1L AS n"
        )
        adjusted_counts = (
            lower_order.union(counts).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        ngrams = materialize(adjusted_counts.withColumn("length", F.length("gram")))

        singletons, doubletons = (count_if(col("n") == count) for count in (1, 2))
        discount = ((singletons + 1) / (singletons + 2 * doubletons + 2)).alias(
            "discount"
        )
        order_stats = materialize(
            ngrams.groupBy("lang", "length").agg(discount, F.count("*").alias("size"))
        )
        sizes = order_stats.select("lang", "size").collect()

        # Window partitions are bounded: each context has at most one row per character.
        context_window = Window.partitionBy("lang", expr("substring(gram, 2)"))
        total = F.sum("n").over(context_window)
        continuations = F.count("*").over(context_window)
        entries = ngrams.join(
            broadcast_if_small(order_stats), ["lang", "length"]
        ).select(
            "lang",
            "gram",
            "n",
            ((col("n") - col("discount")) / total).alias("mass"),
            (col("discount") * continuations / total).alias("backoff"),
        )
        return cls(
            sorted({lang for lang, _ in sizes}),
            order,
            materialize(entries),
            sum(size for _, size in sizes),
        )

    def entropies(
        self, df: DataFrame, key: str, broadcast_grams: int = MAX_BROADCAST_NGRAMS
    ) -> DataFrame:
        """Return ``key``, ``n_symbols`` and per-language ``entropies`` in bits per symbol for each row.

        If the models exceed ``broadcast_grams`` n-grams, only the surprisals of the most frequent are broadcast.
        The remaining n-grams are scored by joining to the models, which gives the same result.
        """
        texts = df.select(key, sanitize_text())
        if self.size > broadcast_grams:
            return self._entropies_by_join(texts, key, broadcast_grams)
        table = self.entries.drop("n").toArrow()
        order = self.order
        arrays = [
            _build_lookup_arrays(table.filter(pc.field("lang") == lang), order)
            for lang in self.languages
        ]
        broadcast_models = df.sparkSession.sparkContext.broadcast(arrays)

        def score_block(block: pa.RecordBatch) -> list:
            return [
                block[key],
                *_block_entropies(block["text"], broadcast_models.value, order),
            ]

        schema = f"{key} {texts.schema[key].dataType.simpleString()}, n_symbols bigint, entropies array<double>"
        return map_blocks(texts, score_block, schema, block_bytes=_BLOCK_BYTES)

    def _costs(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct ``gram`` with its per-language surprisals in bits (``costs``)."""
        probs = (
            ngrams.select("gram")
            .distinct()
            .withColumn("lang", explode(lit(self.languages)))
        )
        probs = probs.withColumn("chance", lit(_UNIFORM_PROBABILITY))
        masses = self.entries.selectExpr("array(lang, gram) AS entry", "mass")
        contexts = self.entries.selectExpr(
            "array(lang, substring(gram, 2)) AS entry", "backoff"
        )
        backoffs = materialize(contexts.distinct())
        for length in range(1, self.order + 1):
            for lookup, start in ((masses, 1), (backoffs, 2)):
                join_key = array("lang", substring("gram", start, length + 1 - start))
                probs = join_lookup(
                    probs.withColumn("entry", join_key),
                    lookup,
                    "entry",
                    spread=["gram"],
                )
            interpolated = "coalesce(mass, 0) + coalesce(backoff, 1) * chance AS chance"
            probs = materialize(probs.selectExpr("lang", "gram", interpolated))

        by_language = sort_array(
            collect_list(struct("lang", (-log2("chance")).alias("bits")))
        )
        return materialize(
            probs.groupBy("gram").agg(by_language["bits"].alias("costs"))
        )

    def score_common_grams(
        self, texts: DataFrame, key: str, broadcast_grams: int
    ) -> DataFrame:
        """Return each row's ``key``, ``n_symbols``, frequent n-gram surprisal (``bits``) and ``rare`` n-gram counts."""
        order = self.order
        num_languages = len(self.languages)
        ngram_counts = (
            self.entries.filter(F.length("gram") == order)
            .groupBy("gram")
            .agg(F.sum("n").alias("count"))
        )
        table = self._costs(
            most_frequent(
                materialize(ngram_counts), lit(num_languages), broadcast_grams
            )
        ).toArrow()
        keys, sort_indices = np.unique(
            _hash_ngrams(_as_code_points(table["gram"], order)), return_index=True
        )
        surprisals = (
            table["costs"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, num_languages)[sort_indices]
        )
        lookup = texts.sparkSession.sparkContext.broadcast(
            (keys, np.vstack([surprisals, np.zeros(num_languages)]))
        )

        def score_block(block: pa.RecordBatch) -> list:
            return [
                block[key],
                *_score_frequent_ngrams(block["text"], *lookup.value, order),
            ]

        score_fields = "n_symbols bigint, bits array<double>, rare array<struct<gram: string, n: bigint>>"
        schema = f"{key} {texts.schema[key].dataType.simpleString()}, {score_fields}"
        return map_blocks(
            texts.select(key, sanitize_text()),
            score_block,
            schema,
            block_bytes=_BLOCK_BYTES,
        )

    def _entropies_by_join(
        self, texts: DataFrame, key: str, broadcast_grams: int
    ) -> DataFrame:
        partial_scores = self.score_common_grams(texts, key, broadcast_grams)
        scores_with_id = materialize(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        rare = scores_with_id.select("row", inline("rare"))
        lang_indices = range(len(self.languages))
        sums = array(*(F.sum(col("n") * col("costs")[index]) for index in lang_indices))
        totals = (
            join_lookup(rare, self._costs(rare), "gram", spread=["row"])
            .groupBy("row")
            .agg(sums.alias("rest"))
        )
        means = (
            f"(bits[{index}] + coalesce(rest[{index}], 0)) / greatest(n_symbols, 1)"
            for index in lang_indices
        )
        entropies = array(*map(expr, means)).alias("entropies")
        return scores_with_id.join(totals, "row", "left").select(
            key, "n_symbols", entropies
        )
