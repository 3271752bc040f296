"""Exact similarity joins that generate candidate pairs from blocking keys to avoid a cross join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from stagelake.functions.names import fingerprint
from stagelake.operators.partitioning import repartition_by_keys
from stagelake.sources.scratch import materialize

# Sets with the same signature are compared in salted buckets of about this size.
SETS_PER_SHARE = 1000

# A signature combines as many elements as possible, up to four, within the per-set signature limit.
_MAX_DEPTH = 4
_MAX_SIGNATURES = 256


def _explode_range(first: Column | int, last: Column | int) -> Column:
    """Generate one row per integer from ``first`` to ``last``, inclusive."""
    return explode(sequence(lit(first), lit(last)))


def edit_distance_join(
    texts: DataFrame, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return all (``text``, ``candidate``) pairs within ``max_edits``, with the Levenshtein distance as ``edits``.

    Both inputs have a single string column. Each candidate is split into ``max_edits + 1`` segments, so a
    match must contain one segment unchanged, near its original position (Li et al., Pass-Join, 2011).
    """
    segment_start = expr(f"CAST(length * piece DIV {max_edits + 1} AS int)")
    segment_length = (
        expr(f"CAST(length * (piece + 1) DIV {max_edits + 1} AS int)") - segment_start
    )
    segments = (
        candidates.toDF("candidate")
        .withColumn("length", length("candidate"))
        .withColumn("piece", _explode_range(0, max_edits))
        .withColumn(
            "letters", substring("candidate", segment_start + 1, segment_length)
        )
    )

    # Probe every segment of every feasible candidate length. Edits before a segment shift its position,
    # and the edits after it must account for the remaining difference in length.
    text_length = length("text")
    shift = col("shift")
    probes = (
        texts.toDF("text")
        .withColumn(
            "length",
            _explode_range(
                greatest(text_length - max_edits, lit(0)), text_length + max_edits
            ),
        )
        .withColumn("shift", _explode_range(-max_edits, max_edits))
        .filter(F.abs(shift) + F.abs(text_length - col("length") - shift) <= max_edits)
        .withColumn("piece", _explode_range(0, max_edits))
        .filter(segment_start + shift >= 0)
        .withColumn(
            "letters", substring("text", segment_start + shift + 1, segment_length)
        )
    )
    return (
        probes.join(segments, ["length", "piece", "letters"])
        .select(
            "text",
            "candidate",
            levenshtein("text", "candidate", max_edits).alias("edits"),
        )
        .filter("edits >= 0")
        .distinct()
    )


def single_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges (ID pairs) whose connected components are the strings transitively linked by single edits.

    ``texts`` has an ID and a string column, both unique. Strings one edit apart share a blocking key: the
    prefix and suffix around the edit. All strings in a block are within one edit of each other, so linking
    each to one representative is enough. A block holds at most one string per character of the alphabet.
    """
    prefix_length = col("before")
    skip_length = col("skipped")
    deletion_variant = concat(
        left("text", prefix_length), substr("text", prefix_length + skip_length + 1)
    )
    return (
        texts.toDF("id", "text")
        .withColumn("before", _explode_range(0, length("text")))
        .withColumn(
            "skipped", _explode_range(0, least(lit(1), length("text") - prefix_length))
        )
        .withColumn("rest", fingerprint(deletion_variant))
        .select(
            "id", F.min("id").over(Window.partitionBy("before", "rest")).alias("other")
        )
        .filter("id != other")
    )


def _meets_similarity_threshold(
    overlap: Column, first: str, second: str, min_percent: int
) -> Column:
    """Check whether two sets with ``overlap`` common elements would meet the Jaccard similarity threshold."""
    return (
        overlap * (100 + min_percent)
        >= (array_size(first) + array_size(second)) * min_percent
    )


def _is_similar(first: str, second: str, min_percent: int) -> Column:
    return _meets_similarity_threshold(
        array_size(array_intersect(first, second)), first, second, min_percent
    )


def _signature_length_sql(size: str, min_percent: int) -> str:
    """Build SQL for the signature length used to match a set against sets of equal or greater size."""
    cases = []
    for depth in range(_MAX_DEPTH, 1, -1):
        max_mismatches = max(
            n
            for n in range(_MAX_SIGNATURES)
            if math.comb(n + depth, depth) <= _MAX_SIGNATURES
        )
        has_min_overlap = f"{size} * {min_percent} > {100 * (depth - 1)}"
        cases.append(
            f"WHEN {has_min_overlap} AND {size} * {100 - min_percent} <= {max_mismatches * min_percent} THEN {depth}"
        )
    return f"CASE {' '.join(cases)} ELSE 1 END"


def generate_signatures(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per set and ``signature``, a hashed combination of the set's rarest elements.

    Similar sets share at least one signature. Elements are encoded as integers for faster comparison.
    ``remaining`` counts the signature's elements plus those that follow them.
    """
    values = sets.toDF("id", "values").select("id", explode("values").alias("value"))
    vocabulary = materialize(
        values.groupBy("value")
        .count()
        .withColumn("number", monotonically_increasing_id())
    )
    rarest_first = sort_array(collect_list(struct("count", "number")))["number"]
    encoded = materialize(
        values.join(vocabulary, "value")
        .groupBy("id")
        .agg(rarest_first.alias("elements"))
    )

    candidate_sizes = (
        f"sequence((size(elements) * {min_percent} + 99) DIV 100, size(elements))"
    )
    depths = expr(
        f"array_distinct(transform({candidate_sizes}, n -> {_signature_length_sql('n', min_percent)}))"
    )
    signatures = encoded.select(
        "*",
        explode(depths).alias("depth"),
        lit(-1).alias("place"),
        expr("0L AS signature"),
    )
    max_mismatches = expr(f"CAST(size(elements) * {100 - min_percent} DIV 100 AS int)")
    for step in range(_MAX_DEPTH):
        next_positions = when(
            col("depth") > step, sequence(col("place") + 1, max_mismatches + step)
        )
        signatures = signatures.withColumn(
            "place", explode(next_positions.otherwise(array("place")))
        )
        signatures = signatures.withColumn(
            "signature", xxhash64("signature", get("elements", "place"))
        )
    remaining = col("depth") + array_size("elements") - col("place") - 1
    return signatures.select(
        "id", "elements", "signature", remaining.alias("remaining")
    )


def _match_leaders(members: DataFrame, min_percent: int) -> DataFrame:
    """Compare each set with its signature's smallest set, recording that set as ``leader`` if they are similar."""
    leaders = members.groupBy("signature").agg(
        F.min(struct(array_size("elements"), "id", "elements")).alias("smallest"),
        ceil(count("*") / SETS_PER_SHARE).alias("shares"),
    )
    leader_id = when(
        _is_similar("elements", "smallest.elements", min_percent), col("smallest.id")
    )
    return materialize(
        members.join(leaders, "signature")
        .withColumn("leader", leader_id)
        .drop("smallest")
    )


def _unmatched_set_edges(leader_matches: DataFrame, min_percent: int) -> DataFrame:
    """Return edges from sets without a leader to similar sets with the same signature, using a salted join."""
    join_keys = ["signature", "share"]
    candidates = leader_matches.select(
        "signature",
        pmod(xxhash64("id"), "shares").alias("share"),
        struct("id", "elements", "remaining", "leader").alias("other"),
    )
    unmatched = leader_matches.filter("leader IS NULL").withColumn(
        "share", _explode_range(0, col("shares") - 1)
    )
    is_canonical_pair = col("other.leader").isNotNull() | (col("id") < col("other.id"))
    # Positional filter: a pair only needs to match on the signature of its first common elements, so the
    # overlap is bounded by those elements plus the ones that follow.
    max_overlap = least("remaining", "other.remaining")
    is_candidate = is_canonical_pair & _meets_similarity_threshold(
        max_overlap, "elements", "other.elements", min_percent
    )
    return (
        repartition_by_keys(unmatched, *join_keys)
        .join(repartition_by_keys(candidates, *join_keys), join_keys)
        .filter(is_candidate & _is_similar("elements", "other.elements", min_percent))
        .select("id", "other.id")
    )


def set_similarity_edges(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return edges (ID pairs) whose connected components are the sets transitively linked by similarity.

    ``sets`` has a unique ID and an array of distinct elements. Two sets are similar if their Jaccard
    similarity is at least ``min_percent`` percent.

    Elements are sorted by ascending frequency, and candidates are pruned by prefix filtering (Wang, Li and
    Feng, 2012) and positional filtering (Xiao et al., 2008). Each candidate is first compared with its
    signature's leader. Matches are connected through the leader and are not compared with each other, so
    a large group of near-duplicates costs one comparison per set.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            f"min_percent must be above 0 and at most 100, not {min_percent}"
        )
    leader_matches = _match_leaders(generate_signatures(sets, min_percent), min_percent)
    leader_edges = leader_matches.select("id", col("leader").alias("other")).dropna()
    return (
        leader_edges.union(_unmatched_set_edges(leader_matches, min_percent))
        .filter("id != other")
        .distinct()
    )
