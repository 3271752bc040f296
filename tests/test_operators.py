import random
from collections import defaultdict
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    lit,
    sequence,
    spark_partition_id,
)

from stagelake import sales
from stagelake.operators import (
    aggregates,
    changes,
    cleaning,
    components,
    joins,
    ranking,
    similarity,
)
from stagelake.operators.ranking import ascending, descending
from tests import brute_force as plain
from tests.helpers import (
    RAW_SCHEMA,
    to_multiset,
    make_df,
    get_physical_plan,
    make_sale,
    collect_tuples,
)

SCORE_SCHEMA = "team string, id int, score int"


@pytest.fixture
def many_slices(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "9")


@pytest.fixture
def scores():
    """Return score rows skewed toward one team, with many ties and nulls."""
    rng = random.Random(1)
    teams = ["hot"] * 6 + ["a", "b", None, None, None]
    return [
        (rng.choice(teams), n, rng.choice([None, 0, rng.randint(-500, 500)]))
        for n in range(900)
    ]


def sort_by_score_desc(rows):
    return sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))


def group_by_team(rows):
    rows_by_team = defaultdict(list)
    for row in sort_by_score_desc(rows):
        rows_by_team[row[0]].append(row)
    return rows_by_team


def generate_random_words(seed, count, alphabet="abé😀"):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.randint(0, 8))) for _ in range(count)}
    )


def test_column_names_are_normalized_but_not_trimmed(spark):
    df = (
        spark.range(1)
        .select(*[lit(1)] * 4)
        .toDF("Order ID", "Unit  Price", " Region", "Net.Amt")
    )
    assert cleaning.normalize_names(df).columns == [
        "order_id",
        "unit__price",
        "_region",
        "net.amt",
    ]
    with pytest.raises(ValueError, match="'A B', 'a_b'"):
        cleaning.normalize_names(df.toDF("A B", "a_b", "c", "d"))


def test_clean_keeps_unknown_columns_and_skips_missing_columns(spark):
    df = make_df(
        spark,
        [("1.0", " x"), ("1", " x"), ("1", ""), ("1", None)],
        "`Units Sold` string, `Net.Amt` string",
    )
    cleaned_df = cleaning.clean(df, sales.TYPE_RULES)
    assert cleaned_df.dtypes == [("units_sold", "int"), ("net.amt", "string")]
    assert to_multiset(cleaned_df) == to_multiset([(1, " x"), (1, None)])


def test_cast_sales_produces_declared_types(spark):
    assert (
        dict(sales.cast_sales(make_df(spark, [make_sale()], RAW_SCHEMA)).dtypes)
        == sales.TYPES
    )


def test_group_row_numbers_and_running_totals_span_partitions(
    spark, many_slices, scores
):
    order_by = descending("score") + ascending("id")
    numbered_df = ranking.add_group_row_number(
        make_df(spark, scores, SCORE_SCHEMA),
        ["team"],
        order_by,
        running_totals={"so_far": "score"},
    )
    expected = [
        (*row, n, running_total)
        for rows in group_by_team(scores).values()
        for n, (row, running_total) in enumerate(
            zip(rows, accumulate(row[2] or 0 for row in rows)), start=1
        )
    ]
    assert to_multiset(numbered_df) == to_multiset(expected)


def test_global_row_numbers_are_ordered_and_partitions_are_balanced(
    spark, many_slices, scores
):
    numbered_df = ranking.add_global_row_number(
        make_df(spark, scores, SCORE_SCHEMA), descending("score") + ascending("id")
    )
    assert collect_tuples(numbered_df) == [
        (n, *row) for n, row in enumerate(sort_by_score_desc(scores), start=1)
    ]
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < len(scores) / 4


@pytest.mark.parametrize("limit_threshold", ["1000", "1"])
def test_top_n_per_group(spark, configure, scores, limit_threshold):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", limit_threshold)
    top_df = ranking.top_n_per_group(
        make_df(spark, scores, SCORE_SCHEMA),
        ["team"],
        descending("score") + ascending("id"),
        3,
    )
    assert to_multiset(top_df) == to_multiset(
        (*row, n)
        for rows in group_by_team(scores).values()
        for n, row in enumerate(rows[:3], start=1)
    )
    assert ("Partial" in get_physical_plan(top_df)) == (limit_threshold == "1000")


@pytest.mark.parametrize("band_width", [None, 7, 1000])
def test_quantiles_are_exact(spark, scores, band_width):
    histogram_df = (
        make_df(spark, scores, SCORE_SCHEMA)
        .dropna(subset="score")
        .groupBy("team", "score")
        .count()
    )
    cumulative_df = aggregates.with_cumulative_counts(
        histogram_df, ["team"], "score", band_width
    )
    quantiles_df = cumulative_df.groupBy("team").agg(
        *(aggregates.quantile("score", percent) for percent in (1, 50, 95))
    )
    scores_by_team = {
        team: sorted(row[2] for row in rows if row[2] is not None)
        for team, rows in group_by_team(scores).items()
    }
    expected = [
        (
            team,
            *(
                team_scores[-(-len(team_scores) * percent // 100) - 1]
                for percent in (1, 50, 95)
            ),
        )
        for team, team_scores in scores_by_team.items()
    ]
    assert to_multiset(quantiles_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "value, data_type",
    [
        ("x" * 500, "string"),
        (["x" * 500], "array<string>"),
        ({"key": "x" * 500}, "map<string, string>"),
    ],
    ids=["text", "array", "map"],
)
def test_table_is_broadcast_only_within_size_limit(spark, value, data_type):
    lookup_df = make_df(spark, [(1, value), (2, None)], f"id bigint, texts {data_type}")
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(9).join(joins.broadcast_if_small(lookup_df, 1000), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(9).join(joins.broadcast_if_small(lookup_df, 500), "id")
    )


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_rows_not_in_is_null_safe_and_handles_hash_collisions(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", limit)
    existing_df = make_df(spark, [("x", None), (None, None)], "a string, b string")
    batch_df = make_df(
        spark, [("x", None), (None, "x"), (None, None), ("x", "")], "a string, b string"
    )
    assert to_multiset(changes.rows_not_in(batch_df, existing_df)) == to_multiset(
        [(None, "x"), ("x", "")]
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(7, 7), (999, 999), (2, 1)]
    )
    edges += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(50)]
    labels = components.connected_components(
        make_df(spark, edges, "a int, b int")
    ).collect()
    nodes_by_component = {
        component: frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert set(nodes_by_component.values()) == plain.find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, max_edits):
    texts = generate_random_words(3, 150)
    candidates = generate_random_words(4, 150)
    matches_df = similarity.edit_distance_join(
        make_df(spark, zip(texts), "t string"),
        make_df(spark, zip(candidates), "c string"),
        max_edits,
    )
    pairs = (
        (text, candidate, plain.edit_distance(text, candidate))
        for text in texts
        for candidate in candidates
    )
    assert to_multiset(matches_df) == to_multiset(
        pair for pair in pairs if pair[2] <= max_edits
    )


def test_single_edit_edges_match_brute_force_components(spark):
    texts = generate_random_words(5, 400, alphabet="abcé😀")
    edges = similarity.single_edit_edges(
        make_df(spark, zip(texts, texts), "id string, text string")
    ).collect()
    assert plain.find_connected_components(edges) == plain.find_connected_components(
        pair for pair in combinations(texts, 2) if plain.edit_distance(*pair) == 1
    )


@pytest.mark.parametrize("min_percent", [50, 70, 100])
def test_set_similarity_edges_match_brute_force_components(
    spark, monkeypatch, min_percent
):
    monkeypatch.setattr(similarity, "SETS_PER_SHARE", 10)
    rng = random.Random(6)
    sets = [set(rng.sample(range(18), rng.randint(1, 10))) for _ in range(250)]
    df = make_df(
        spark,
        [(n, list(elements)) for n, elements in enumerate(sets)],
        "id int, elements array<int>",
    )
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
    )
    edges = similarity.set_similarity_edges(df, min_percent).collect()
    assert plain.find_connected_components(edges) == plain.find_connected_components(
        similar_pairs
    )


def test_edge_count_is_linear_for_near_duplicate_sets(spark):
    near_duplicates_df = spark.range(3000).select(
        "id", array_append(sequence(lit(-13), lit(-1)), col("id").cast("int"))
    )
    assert similarity.set_similarity_edges(near_duplicates_df, 70).count() <= 5 * 3000


def test_set_similarity_components_are_exact_for_widely_varying_set_sizes(spark):
    rng = random.Random(8)
    bases = [
        rng.sample(range(300), size) for size in (3, 9, 14, 17, 23, 30, 48, 55, 90)
    ]
    sets = [
        set(rng.sample(base, rng.randint(len(base) * 2 // 3, len(base))))
        for base in bases * 4
    ]
    pairs = combinations(enumerate(sets), 2)
    similar_pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in pairs
        if 10 * len(set_a & set_b) >= 7 * len(set_a | set_b)
    ]
    df = make_df(spark, enumerate(map(list, sets)), "id int, elements array<int>")
    signatures = dict(
        similarity.generate_signatures(df, 70)
        .groupBy("id")
        .agg(collect_set("signature"))
        .collect()
    )
    assert all(set(signatures[a]) & set(signatures[b]) for a, b in similar_pairs)
    assert plain.find_connected_components(
        similarity.set_similarity_edges(df, 70).collect()
    ) == plain.find_connected_components(similar_pairs)


def test_dissimilar_sets_produce_few_candidate_pairs(spark):
    rng = random.Random(7)
    df = make_df(
        spark,
        [(n, rng.sample(range(213), 13)) for n in range(4000)],
        "id int, elements array<int>",
    )
    signature_counts_df = (
        similarity.generate_signatures(df, 70).groupBy("signature").count()
    )
    assert (
        signature_counts_df.selectExpr("sum(count * (count - 1) / 2)").first()[0]
        < 5 * 4000
    )
