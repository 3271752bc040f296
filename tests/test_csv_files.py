import random

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, spark_partition_id, when

from stagelake.plans import deliveries, silver
from stagelake.sources import packed_csv
from stagelake.sources.csv_files import escape_line_breaks, scan_csv
from stagelake.sources.packed_csv import PackedCsv
from stagelake.sources.results import write_csv
from stagelake.sources.stored_csv import StoredCsv
from tests import brute_force as plain
from tests.helpers import to_multiset, make_df
from tests.odd_rows import BOM, CSV_FILES


def generate_random_csv(rng):
    fields = ["", '""', " ", "a", " b ", '"c,d"', '"e""f"', "é\\", "1", "-2.5", "#"]
    lines = [
        ",".join(
            rng.choices(
                ["A", "b", '"C,x"', "D d", "d_d", "Net.Amt", ""], k=rng.randint(1, 4)
            )
        )
    ]
    lines += [
        ",".join(rng.choices(fields, k=rng.randint(0, 5)))
        for _ in range(rng.randint(0, 9))
    ]
    lines.insert(rng.randint(0, len(lines)), rng.choice(["", "  ", lines[0]]))
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", BOM]) + line_ending.join(lines) + rng.choice(["", line_ending])
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(11)
    edge_cases = {
        name: content for name, content in CSV_FILES.items() if name.startswith("Odd")
    }
    return {
        **edge_cases,
        **{f"Set {n % 2}.{n}.csv": generate_random_csv(rng) for n in range(120)},
    }


@pytest.fixture(params=["packed", "stored"])
def files(request, spark, contents, tmp_path, monkeypatch):
    monkeypatch.setattr(packed_csv, "LINES_PER_BLOCK", 3)
    if request.param == "stored":
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content.encode())
        (tmp_path / "Odd.zip").write_text("not,a\ncsv,file")
        return StoredCsv.read(spark, str(tmp_path))
    rows = [
        (file_id, name, content)
        for file_id, (name, content) in enumerate(contents.items())
    ]
    make_df(
        spark, rows, "file_id bigint, file_name string, content string"
    ).write.parquet(f"{tmp_path}/files")
    return PackedCsv.read(spark, f"{tmp_path}/files")


def parse_dataset_rows(contents, prefix):
    return [
        row
        for name, content in contents.items()
        if name.startswith(prefix)
        for row in plain.read_csv(content)[1]
    ]


def cast_to_inferred_type(values):
    """Cast non-empty values to float if they are all numeric; otherwise return the values unchanged."""
    try:
        return [value and float(value) for value in values]
    except ValueError:
        return values


def test_each_file_is_parsed_with_its_own_header(files, contents):
    parsed = {name: plain.read_csv(content) for name, content in contents.items()}
    columns = files.columns()
    assert sorted(columns) == sorted(
        {name for header, _ in parsed.values() for name in header or []}
    )
    expected = [
        (name, *map(row.get, columns))
        for name, (_, rows) in parsed.items()
        for row in rows
    ]
    assert to_multiset(files.table(columns, keep=["file_name"])) == to_multiset(
        expected
    )
    assert {row.file_name for row in files.refused().collect()} == {
        name for name, (header, _) in parsed.items() if not header
    }


def test_clean_datasets_uses_separate_schema_per_dataset(lake, files, contents):
    cleaned = {
        entry.dataset: entry
        for entry in silver.clean_datasets(files, lake.silver, lake.reports)
    }
    assert sorted(cleaned) == ["Odd", "Set 0", "Set 1"]
    df = cleaned["Set 0"].table
    raw_rows = parse_dataset_rows(contents, "Set 0.")
    assert sorted(df.columns) == ["", "a", "b", "c,x", "d_d", "net.amt"]
    assert cleaned["Set 0"].raw_rows == len(raw_rows)
    assert to_multiset(df) == to_multiset(
        {tuple(map(row.get, df.columns)) for row in raw_rows}
    )


def test_line_numbers_include_blank_lines_and_continue_across_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(packed_csv, "LINES_PER_BLOCK", 2)
    content = f'{BOM} \n\r\nA,B\n1,2\n\n1\r\n"A","B"\n"1,2",3\n1,2,'
    csv_source = PackedCsv(
        make_df(
            spark,
            [(1, "a.csv", content)],
            "file_id bigint, file_name string, content string",
        )
    )
    assert to_multiset(
        deliveries.find_malformed_lines(csv_source).drop("file_id")
    ) == to_multiset(
        [
            (6, "short", 2, 1, "1"),
            (7, "repeated_header", 2, 2, '"A","B"'),
            (9, "long", 2, 3, "1,2,"),
        ]
    )


def test_large_stored_file_is_split_and_only_first_header_is_dropped(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "a.csv").write_text("N\n" + "".join(f"{n}\nN\n" for n in range(2000)))
    df = StoredCsv.read(spark, str(tmp_path)).table(["n"])
    assert df.rdd.getNumPartitions() > 3
    assert to_multiset(df) == to_multiset(
        [("N",)] * 2000 + [(str(n),) for n in range(2000)]
    )


def test_scan_csv_rejects_mismatched_column_order(spark, tmp_path):
    (tmp_path / "first.csv").write_text("A,B\n1,2\n")
    (tmp_path / "second.csv").write_text("B,A\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_csv(spark, str(tmp_path)).collect()


def test_large_export_is_splittable_and_preserves_embedded_line_breaks(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    df = make_df(
        spark,
        [(str(n), f'a\n"b",\r\n%0A %25 {n}%\r') for n in range(500)],
        "n string, `a.b` string",
    )
    write_csv(escape_line_breaks(df).coalesce(1), str(tmp_path))
    result_df = scan_csv(spark, str(tmp_path), escaped_breaks=True)
    assert result_df.rdd.getNumPartitions() > 3 and to_multiset(
        result_df
    ) == to_multiset(df)


def test_large_packed_file_in_skewed_input_is_parsed_by_multiple_tasks(spark):
    content = concat(
        lit("N\n"), repeat(lit("1\n"), when(col("id") == 0, 40_000).otherwise(1))
    )
    files_df = (
        spark.range(0, 40, 1, 40)
        .select("id", lit("a.csv"), content)
        .toDF("file_id", "file_name", "content")
    )
    large_file_df = (
        PackedCsv(files_df).table(["n"], keep=["file_id"]).filter("file_id = 0")
    )
    partition_sizes = [
        size
        for _, size in large_file_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and len(partition_sizes) > 2
