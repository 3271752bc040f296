import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stagelake.functions import conversion, names, paths
from stagelake.functions.quoting import sql_string_literal
from tests import brute_force as plain
from tests.helpers import make_df
from tests.odd_rows import DATES, NUMBERS

EXTREME_EXPONENTS = [
    "1e999999999",
    "1e-999999999",
    "0e999",
    "1e2147483647",
    "-1e-2147483648",
    "0.0001e4",
    "12345e-2",
]


def apply_column_function(spark, function, inputs):
    result_df = make_df(spark, zip(inputs), "text string").select(function("text"))
    return [value for (value,) in result_df.collect()]


def generate_random_texts(tokens, count=3000):
    rng = random.Random(7)
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, expected",
    [(conversion.to_int, plain.to_int), (conversion.to_decimal, plain.to_decimal)],
)
def test_number_parsing_matches_python_reference_in_both_ansi_modes(
    spark, configure, ansi, function, expected
):
    configure("spark.sql.ansi.enabled", ansi)
    inputs = (
        NUMBERS
        + EXTREME_EXPONENTS
        + generate_random_texts([*"0159..e+- ", "995", "99999"])
    )
    assert dict(zip(inputs, apply_column_function(spark, function, inputs))) == {
        text: expected(text) for text in inputs
    }


def test_to_int_truncates_and_to_decimal_rounds(spark):
    assert apply_column_function(
        spark, conversion.to_int, ["-12.7", ".", "1e3", "2147483648"]
    ) == [-12, 0, None, None]
    amounts = apply_column_function(
        spark, conversion.to_decimal, ["-1.005", "1e3", "99999999.995", "."]
    )
    assert amounts == [Decimal("-1.01"), 1000, None, None]


@pytest.mark.parametrize("policy", ["CORRECTED", "EXCEPTION", "LEGACY"])
def test_date_parsing_matches_python_reference_for_all_parser_policies(
    spark, configure, policy
):
    configure("spark.sql.legacy.timeParserPolicy", policy)
    inputs = DATES + generate_random_texts(
        ["/", "2/", "02/", "29/", "31/", "13/", "2024", "1900", "0"]
    )
    parsed = apply_column_function(
        spark, lambda col: conversion.parse_date(col, "M/d/yyyy"), inputs
    )
    assert dict(zip(inputs, parsed)) == {text: plain.to_date(text) for text in inputs}


def test_date_parsing_uses_first_format_that_yields_valid_date(spark):
    formats = ["M/d/yyyy", "d/M/yyyy", "d MMM yyyy"]
    inputs = ["3/4/2021", "13/4/2021", "5 May 2021", "31/31/2021"]
    parsed = apply_column_function(
        spark, lambda col: conversion.parse_date_any(col, formats), inputs
    )
    assert parsed == [date(2021, 3, 4), date(2021, 4, 13), date(2021, 5, 5), None]
    assert apply_column_function(
        spark, lambda col: conversion.date_format_index(col, formats), inputs
    ) == [1, 2, 3, None]


@pytest.mark.parametrize("precision", [20, 28, 38])
@pytest.mark.parametrize(
    "rounding, expected",
    [("half_up", [3, 2, -3, 3, None]), ("truncate", [2, 2, -2, 2, None])],
)
def test_scale_to_int_is_exact_at_rounding_boundaries(
    spark, precision, rounding, expected
):
    def scale_to_billions(col):
        return conversion.scale_to_int(
            F.col(col).cast(f"decimal({precision},2)"), 10**9, rounding
        )

    amounts = [
        "2500000000.00",
        "2499999999.99",
        "-2500000000.00",
        "2999999999.99",
        None,
    ]
    assert apply_column_function(spark, scale_to_billions, amounts) == expected


def test_scale_to_int_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="rounding"):
        conversion.scale_to_int("amount", 1000, "down")
    with pytest.raises(ValueError, match="unit"):
        conversion.scale_to_int("amount", 0)


def test_file_and_dataset_names(spark):
    urls = ["h://a/b.zip?c=d", "h://a/", "b", None]
    assert apply_column_function(spark, names.url_file_name, urls) == [
        "b.zip?c=d",
        "",
        "b",
        None,
    ]
    assert apply_column_function(spark, names.safe_file_name, ["2m Sales  É.csv"]) == [
        "2m-Sales--É.csv"
    ]
    assert apply_column_function(
        spark, names.dataset_name, ["a.v2.csv", "a", ".csv"]
    ) == ["a", "a", ""]
    assert apply_column_function(spark, names.fold_name, ["  ÉIRE ", "\tA"]) == [
        "éire",
        "\ta",
    ]


def test_storable_name_sanitizes_only_invalid_names_without_collisions(spark):
    invalid_names = [
        "",
        ".",
        "..",
        "a:b.csv",
        "a/b.csv",
        "a\0b.csv",
        "😀" * 200 + ".csv",
    ]
    valid_names = ["a-b.csv", "é (1).csv", "_a.csv", ".csv", "n" * 251 + ".csv"]
    results = apply_column_function(
        spark, names.storable_name, invalid_names + valid_names
    )
    assert results[len(invalid_names) :] == valid_names and len(set(results)) == len(
        results
    )
    sanitized = results[: len(invalid_names)]
    assert all(
        name[0] not in "._" and not set(name) & set(":/\0") and len(name.encode()) < 250
        for name in sanitized
    )


def test_dataset_folder_name_round_trips(spark):
    datasets = ["Web Orders", "", "_hidden", "../up", "a:b", "%41", "é"]
    folders = apply_column_function(spark, names.dataset_folder_name, datasets)
    assert folders[0] == "Web Orders" and all(
        name[0] not in "._" and not set(name) & set(":/") for name in folders
    )
    assert apply_column_function(spark, names.dataset_of_folder, folders) == datasets


def test_path_functions(spark):
    escaped = ["a%2Fb", "%2525", "%e9+%", "008", "", paths.NULL_PARTITION]
    assert apply_column_function(spark, paths.partition_value, escaped) == [
        "a/b",
        "%25",
        "é+%",
        "008",
        "",
        None,
    ]
    assert apply_column_function(
        spark, paths.parent_folder, ["a/b/c", "a/", "/a", "a"]
    ) == ["a/b", "a", "", None]
    is_data = apply_column_function(
        spark,
        lambda path: paths.is_data_file(path, lit(1)),
        ["a/b_c", "_a/b", "a/.b", "a/x=_y/b"],
    )
    assert is_data == [True, False, False, True]


def test_sql_string_literal_round_trips(spark):
    text = "it's \\n ${env:HOME} {x}"
    assert spark.sql(f"SELECT {sql_string_literal(text)}").first()[0] == text
