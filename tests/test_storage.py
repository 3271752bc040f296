import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from stagelake.operators.ranking import descending
from stagelake.plans import compaction, gold
from stagelake.sources import locations, results, scratch, tables
from tests.helpers import (
    to_multiset,
    read_data_files,
    make_df,
    to_local_path,
    make_parquet,
)
from tests.odd_rows import TEXTS


def test_partitioned_write_overwrites_whole_table_despite_dynamic_overwrite_mode(
    spark, configure, lake
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    location = f"{lake.gold}/odd [name]"
    tables.write_partitioned(
        make_df(spark, [("gone", 1)], "country string, n int"), location, ["country"]
    )
    df = make_df(spark, [("007", 1), ("010", 2), (None, 3)], "country string, n int")
    tables.write_partitioned(df, location, ["country"])
    assert to_multiset(tables.scan_parquet(spark, location, df.schema)) == to_multiset(
        df
    )


def test_partitioned_write_splits_only_skewed_partitions_across_tasks(
    spark, configure, lake
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    configure("spark.sql.shuffle.partitions", "50")
    df = spark.range(0, 1_200_000, numPartitions=8).withColumn(
        "country", expr("if(id % 1000 = 0, 'small', 'hot')")
    )
    tables.write_partitioned(df, lake.gold, ["country"])
    partition_dirs = [path.split("/")[0] for path in read_data_files(lake.gold)]
    assert (
        partition_dirs.count("country=small") == 1
        and partition_dirs.count("country=hot") > 3
    )


def test_small_table_is_written_in_parallel_with_one_file_per_partition(spark, lake):
    df = spark.range(0, 100_000, numPartitions=8).withColumn("country", col("id") % 20)
    tables.write_partitioned(df, lake.gold, ["country"])
    partition_dirs, file_names = zip(
        *(path.split("/") for path in read_data_files(lake.gold))
    )
    task_ids = {name.split("-")[1] for name in file_names}
    assert len(partition_dirs) == len(set(partition_dirs)) == 20 and len(task_ids) > 1


@pytest.mark.parametrize(
    "country, n, complaint",
    [
        ("if(id = 0, 'old', repeat('x', 300))", "id", "no folder can be named"),
        ("repeat('/', 90)", "id", "no folder can be named"),
        ("'__HIVE_DEFAULT_PARTITION__'", "id", "no folder can be named"),
        ("'old'", "if(id = 1, raise_error('made-up fault'), id)", "made-up fault"),
        ("'new'", "if(id = 1, raise_error('made-up fault'), id)", "made-up fault"),
    ],
)
def test_failed_partitioned_write_preserves_existing_table(
    spark, lake, country, n, complaint
):
    tables.write_partitioned(
        spark.range(2).selectExpr("'old' AS country", "id AS n"), lake.gold, ["country"]
    )
    files_before = read_data_files(lake.gold)
    with pytest.raises(Exception, match=complaint):
        tables.write_partitioned(
            spark.range(2).selectExpr(f"{country} country", f"{n} n"),
            lake.gold,
            ["country"],
        )
    assert read_data_files(lake.gold) == files_before


def test_save_result_round_trips_text_and_preserves_other_results(spark, lake):
    rng = random.Random(3)
    texts = TEXTS + [
        "".join(rng.choices('"\\,\n\r\t #aé', k=rng.randint(1, 5))) for _ in range(3000)
    ]
    df = make_df(
        spark,
        [*zip(texts, reversed(texts)), (None, None), ("a", "b")],
        "a string, b string",
    )
    other_df = results.save_result(spark.range(3), lake.results, "other")
    results.save_result(spark.range(9), lake.results, "texts")
    assert to_multiset(results.save_result(df, lake.results, "texts")) == to_multiset(
        df
    )
    assert other_df.count() == 3


def test_save_result_round_trips_single_column_with_nulls(spark, lake):
    df = make_df(spark, [(None,), ("a",), (" ",), (None,)], "text string")
    assert to_multiset(results.save_result(df, lake.results, "texts")) == to_multiset(
        df
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_save_result_rejects_path_traversal_in_name(spark, lake, name):
    with pytest.raises(ValueError):
        results.save_result(spark.range(1), lake.results, name)


@pytest.mark.parametrize(
    "target", ["/data/a", "file:/data/a/", "/data", "/data/a/b", "/data/x/../a"]
)
def test_rejects_overlapping_source_and_target_paths(spark, target):
    locations.require_disjoint_paths(spark, "/data/a", "/data/ab")
    with pytest.raises(ValueError, match="overlaps"):
        locations.require_disjoint_paths(spark, "/data/a", target)


def test_export_is_sorted_when_read_in_file_name_order(
    spark, configure, lake, monkeypatch
):
    monkeypatch.setattr(gold, "FILES_PER_FOLDER", 2)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    gold.export_sorted(spark.range(5), lake.results, descending("id"))
    gold.export_sorted(spark.range(1000), lake.results, descending("id"))
    paths = sorted(read_data_files(lake.results))
    rows = [
        row
        for path in paths
        for row in pq.ParquetFile(to_local_path(lake.results) / path).read().to_pylist()
    ]
    assert [path.split("/")[0] for path in paths] == ["file_group=000000"] * 2 + [
        "file_group=000001"
    ] * 2
    assert rows == [{"position": n + 1, "id": 999 - n} for n in range(1000)]


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = scratch.create_scratch_folder(spark)
    with scratch.scratch_scope(spark):
        scoped_dir = scratch.create_scratch_folder(spark)
    assert str(to_local_path(unscoped_dir)).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (
        to_local_path(unscoped_dir).exists() and not to_local_path(scoped_dir).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_compaction_removes_stale_output_when_dataset_becomes_empty(spark, lake):
    for numbers in ([1], []):
        rows = [
            (1, "a", make_parquet(n=pa.array(numbers, pa.int64()))),
            (2, "b", make_parquet(n=[2])),
        ]
        files_df = make_df(spark, rows, "file_id bigint, dataset string, body binary")
        compacted_df, _ = compaction.compact_files(
            files_df, StructType().add("n", "long"), lake.silver, lake.reports
        )
    assert to_multiset(compacted_df.select("dataset", "n")) == to_multiset([("b", 2)])


def test_compacts_only_partitions_with_multiple_small_files(spark, lake):
    batches = [[("a=b", 1), (None, 1), ("tidy", 1)], [("a=b", 1), (None, 2)]]
    for rows in batches:
        tables.write_partitioned(
            make_df(spark, rows, "country string, n int"),
            lake.gold,
            ["country"],
            "nothing",
        )
    files_before = read_data_files(lake.gold)

    compaction.compact_partitions(spark, lake.gold, "country", small_file_bytes=1)
    assert read_data_files(lake.gold) == files_before

    file_counts_df = compaction.compact_partitions(spark, lake.gold, "country")
    assert to_multiset(file_counts_df) == to_multiset(
        [("a=b", 2, 1), (None, 2, 1), ("tidy", 1, 1)]
    )
    assert to_multiset(
        tables.scan_parquet(spark, lake.gold, "country string, n int")
    ) == to_multiset(batches[0] + batches[1])
    assert [
        path.split("/")[0]
        for path in read_data_files(lake.gold)
        if path in files_before
    ] == ["country=tidy"]
