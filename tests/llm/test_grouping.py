from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from stagelake.llm.grouping import bounded_sample, join_lookup
from tests.helpers import to_multiset, make_df


def test_join_lookup_distributes_skewed_key_across_partitions(
    spark, configure, without_broadcasts
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(3000).withColumn(
        "key", when(col("id") % 10 > 0, 7).when(col("id") > 0, col("id"))
    )
    joined_df = join_lookup(
        df,
        make_df(spark, [(7, "hot"), (10, "rare")], "key bigint, name string"),
        "key",
        ["id"],
    )
    assert to_multiset(joined_df.groupBy("name").count()) == to_multiset(
        [("hot", 2700), ("rare", 1), (None, 299)]
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1700
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        to_multiset(bounded_sample(spark.range(0, 5000, 1, partitions), 100, col("id")))
        for partitions in (1, 7)
    )
    assert first == second and 70 < len(first) <= 100
    assert bounded_sample(spark.range(40), 100, col("id")).count() == 40


def test_sample_deduplicates_by_key(spark):
    df = spark.range(200).withColumn("key", greatest("id", lit(150)))
    sample_df = bounded_sample(df, 200, col("key"))
    assert sorted(row.id for row in sample_df.collect()) == [0, *range(151, 200)]
