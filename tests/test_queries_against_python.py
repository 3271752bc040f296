"""Compare queries over archives and Parquet files with plain Python reference implementations."""

import io
import zipfile
from collections import Counter, defaultdict
from datetime import datetime

from stagelake import sales
from stagelake.queries import catalog, files, ingestion, stages, steps, streams
from tests import brute_force as plain
from tests.helpers import to_multiset


def list_zip_entries(body):
    try:
        return list(
            enumerate(zipfile.ZipFile(io.BytesIO(body or b"")).infolist(), start=1)
        )
    except zipfile.BadZipFile:
        return []


def get_accepted_parquet_files(tables):
    readable_files = plain.read_valid_parquet_files(tables)
    rejected_datasets = {
        dataset
        for dataset, _, table in readable_files
        for field in table.schema
        if plain.to_spark_type_name(field.type)
        != files.EVOLVED_TYPES.get(field.name, plain.to_spark_type_name(field.type))
        and (field.name, plain.to_spark_type_name(field.type)) != ("units_sold", "int")
    }
    assert rejected_datasets
    return [entry for entry in readable_files if entry[0] not in rejected_datasets]


def test_select_members(spark, tables):
    expected = []
    for url, body in plain.get_successful_downloads(tables).items():
        for position, entry in list_zip_entries(body):
            is_selected = entry.filename.endswith(".csv") and "/" not in entry.filename
            file_name = entry.filename.replace(" ", "-")
            output_names = (
                (file_name, file_name.split(".")[0]) if is_selected else (None, None)
            )
            if not entry.is_dir():
                expected.append(
                    (
                        url,
                        position,
                        entry.filename,
                        entry.file_size,
                        is_selected,
                        *output_names,
                    )
                )
    assert to_multiset(ingestion.select_members(spark, tables)) == to_multiset(expected)


def test_safe_file_name(spark, tables):
    expected = [
        (row["url"], position, entry.filename, entry.filename.replace(" ", "-"))
        for row in plain.table(tables, "remote_files")
        for position, entry in list_zip_entries(row["body"])
    ]
    assert to_multiset(steps.safe_file_name(spark, tables)) == to_multiset(expected)


def test_unzip_archives(spark, tables):
    expected = [
        (url, member, file_name, *plain.fingerprint(content))
        for url, body in plain.get_successful_downloads(tables).items()
        for member, file_name, content in plain.unzip(body, nested=True)[1]
    ]
    assert to_multiset(ingestion.unzip_archives(spark, tables)) == to_multiset(expected)


def test_ingest_raw(spark, tables):
    expected = [
        (url, url.split("/")[-1], status, *file_info)
        for url, (status, extracted_files) in plain.ingest(tables).items()
        for file_info in [
            (name, *plain.fingerprint(content)) for _, name, content in extracted_files
        ]
        or [(None, None, None)]
    ]
    assert {row[2] for row in expected} == {
        "landed",
        "fetch_failed",
        "bad_archive",
        "no_csv",
        "name_clash",
    }
    assert to_multiset(ingestion.ingest_raw(spark, tables)) == to_multiset(expected)


def test_ingest_new_sources(spark, tables):
    source_rows = plain.table(tables, "source_urls")
    first_run_urls = {
        row["url"]
        for row in source_rows
        if row["listed_at"] and row["listed_at"] < datetime(2025, 2, 15)
    }
    expected = [
        (
            url,
            1 if url in first_run_urls else 2,
            2 if url in first_run_urls and not extracted_files else 1,
            status,
            len(extracted_files),
        )
        for url, (status, extracted_files) in plain.ingest(tables).items()
    ]
    assert to_multiset(ingestion.ingest_new_sources(spark, tables)) == to_multiset(
        expected
    )


def test_source_overlap(spark, tables):
    rows_by_url = {
        url: list(map(plain.typed, plain.read_csv_rows(extracted_files)))
        for url, (_, extracted_files) in plain.ingest(tables).items()
        if extracted_files
    }
    source_counts = Counter(row for rows in rows_by_url.values() for row in set(rows))
    expected = []
    for url, rows in rows_by_url.items():
        exclusive_rows = [row for row in set(rows) if source_counts[row] == 1]
        expected.append(
            (
                url,
                len(rows),
                len(set(rows)),
                len(exclusive_rows),
                plain.sum_or_none(row[-1] for row in exclusive_rows) or 0,
            )
        )
    assert to_multiset(ingestion.source_overlap(spark, tables)) == to_multiset(expected)


def test_run_workflow(spark, tables):
    rows = [
        row
        for _, extracted_files in plain.ingest(tables).values()
        for row in plain.read_csv_rows(extracted_files, visible_only=True)
    ]
    expected = [
        typed_row
        for typed_row, _ in {
            (plain.typed(row), plain.get_extra_fields(row)) for row in rows
        }
    ]
    assert to_multiset(stages.run_workflow(spark, tables)) == to_multiset(expected)


def test_stream_archives_to_gold(spark, tables):
    extracted_files = [
        file
        for body in plain.get_successful_downloads(tables).values()
        for file in plain.unzip(body, nested=False)[1]
    ]
    assert to_multiset(streams.stream_archives_to_gold(spark, tables)) == to_multiset(
        set(map(plain.typed, plain.read_csv_rows(extracted_files)))
    )


def test_clean_datasets(spark, tables):
    files_by_dataset = defaultdict(list)
    for file in plain.table(tables, "raw_files"):
        columns, rows = plain.read_csv(file["content"])
        if columns:
            files_by_dataset[file["file_name"].split(".")[0]].append((columns, rows))
    expected = []
    for dataset, dataset_files in files_by_dataset.items():
        rows = [row for _, file_rows in dataset_files for row in file_rows]
        silver_rows = [
            typed_row
            for typed_row, _ in {
                (plain.typed(row), plain.get_extra_fields(row)) for row in rows
            }
        ]
        column_count = len({name for columns, _ in dataset_files for name in columns})
        totals = (
            plain.sum_or_none(row[col_index] for row in silver_rows)
            for col_index in (7, 12)
        )
        expected.append(
            (
                dataset,
                len(dataset_files),
                column_count,
                len(rows),
                len(silver_rows),
                *totals,
            )
        )
    assert to_multiset(stages.clean_datasets(spark, tables)) == to_multiset(expected)


def merged(entries):
    types = {data_type for data_type, _ in entries}
    return (
        "bigint"
        if types == {"int", "bigint"}
        else "conflict" if len(types) > 1 else types.pop()
    )


def test_extract_and_crawl(spark, tables):
    csv_contents = [
        content.decode()
        for _, extracted_files in plain.ingest(tables).values()
        for _, _, content in extracted_files
    ]
    assert to_multiset(catalog.extract_and_crawl(spark, tables)) == to_multiset(
        plain.raw_columns(csv_contents)
    )


def test_crawl_lake(spark, tables):
    contents_by_dataset = defaultdict(list)
    column_stats = defaultdict(list)
    row_counts = Counter()
    for file in plain.table(tables, "raw_files"):
        contents_by_dataset[file["file_name"].split(".")[0]].append(file["content"])
    expected = [
        ("raw", dataset, name, data_type, False, row_count, non_null_count)
        for dataset, csv_contents in contents_by_dataset.items()
        for name, data_type, _, row_count, non_null_count in plain.raw_columns(
            csv_contents
        )
    ]
    for dataset, _, table in plain.read_valid_parquet_files(tables):
        row_counts[dataset] += table.num_rows
        for field in table.schema:
            column_stats[dataset, field.name].append(
                (
                    plain.to_spark_type_name(field.type),
                    len(table[field.name].drop_null()),
                )
            )
    conflicting_datasets = {
        dataset
        for (dataset, _), entries in column_stats.items()
        if merged(entries) == "conflict"
    }
    for (dataset, name), entries in column_stats.items():
        counts = (
            (None, None)
            if dataset in conflicting_datasets
            else (row_counts[dataset], sum(n for _, n in entries))
        )
        expected.append(("silver", dataset, name, merged(entries), False, *counts))
    gold_rows = plain.silver(tables)
    for name, data_type in sales.TYPES.items():
        non_null_count = sum(row[name] is not None for row in gold_rows)
        expected.append(
            (
                "gold",
                "sales",
                name,
                data_type,
                name == "country",
                len(gold_rows),
                non_null_count,
            )
        )
    assert to_multiset(catalog.crawl_lake(spark, tables)) == to_multiset(expected)


def test_crawl_silver(spark, tables):
    column_stats = defaultdict(list)
    for dataset, _, table in plain.read_valid_parquet_files(tables):
        for field in table.schema:
            column_stats[dataset, field.name].append(
                (plain.to_spark_type_name(field.type), table.num_rows)
            )
    conflicting_datasets = {
        dataset
        for (dataset, _), entries in column_stats.items()
        if merged(entries) == "conflict"
    }
    expected = [
        (
            *key,
            merged(entries),
            len(entries),
            sum(row_count for _, row_count in entries),
            key[0] not in conflicting_datasets,
        )
        for key, entries in column_stats.items()
    ]
    assert to_multiset(catalog.crawl_silver(spark, tables)) == to_multiset(expected)


def test_combine_schemas(spark, tables):
    expected = [
        (dataset, file_id, *map(row.get, files.EVOLVED_TYPES))
        for dataset, file_id, table in get_accepted_parquet_files(tables)
        for row in table.to_pylist()
    ]
    assert to_multiset(files.combine_schemas(spark, tables)) == to_multiset(expected)


def test_compact_files(spark, tables):
    accepted_files = get_accepted_parquet_files(tables)
    expected = []
    for dataset, file_count in Counter(
        dataset for dataset, _, _ in accepted_files
    ).items():
        rows = [
            row
            for name, _, table in accepted_files
            if name == dataset
            for row in table.to_pylist()
        ]
        totals = (
            plain.sum_or_none(row.get(name) for row in rows)
            for name in ("units_sold", "total_profit")
        )
        if rows:
            expected.append((dataset, file_count, 1, len(rows), *totals))
    assert to_multiset(files.compact_files(spark, tables)) == to_multiset(expected)


def test_detect_file_formats(spark, tables):
    rows = files.detect_file_formats(spark, tables).collect()
    formats_by_file = {(row.source, row.file_id): row for row in rows}
    sources = ("remote_files", "raw_files", "parquet_files")
    assert len(rows) == len({(row.source, row.file_id, row.position) for row in rows})
    assert to_multiset(
        (row.file_id, row.position, row.member) for row in rows if row.position
    ) == to_multiset(
        (download["url"], position, entry.filename)
        for download in plain.table(tables, "remote_files")
        for position, entry in list_zip_entries(download["body"])
        if not entry.is_dir()
    )
    assert len(formats_by_file) == sum(
        len(plain.table(tables, source)) for source in sources
    )

    valid_parquet_keys = {
        ("parquet_files", str(file_id))
        for _, file_id, _ in plain.read_valid_parquet_files(tables)
    }
    assert {
        key for key, row in formats_by_file.items() if row.format == "parquet"
    } == valid_parquet_keys
    for url, body in plain.get_successful_downloads(tables).items():
        assert (formats_by_file["remote_files", url].compression == "zip") == (
            body or b""
        ).startswith(b"PK")
    for file in plain.table(tables, "raw_files"):
        columns, csv_rows = plain.read_csv(file["content"])
        if len(csv_rows) > 5:
            row = formats_by_file["raw_files", str(file["file_id"])]
            assert (row.format, row.delimiter, row.has_header) == ("csv", ",", True)
            assert (row.column_count, row.line_count) == (
                len(columns),
                len(csv_rows) + 1,
            )
