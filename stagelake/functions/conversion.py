"""Parse string columns into numbers and dates.

Invalid input becomes null regardless of the session's ANSI mode or date parser policy. Each
conversion validates the format before casting: Spark's casts also accept non-ASCII digits
and control characters, and a failed cast constructs an exception, which is slow on dirty columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    lit,
    nullif,
    regexp_replace,
    substring_index,
    try_to_date,
    when,
)

from stagelake.functions.quoting import column

# A decimal number with an optional sign and exponent, such as 12., -.5 or 1e3.
NUMBER_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"

# Fast path: these match nearly all counts and amounts, so try them before the full patterns.
_SIMPLE_INTEGER_PATTERN = r"\d+"
_SIMPLE_AMOUNT_PATTERN = r"\d+\.\d\d"

# Regex for each field of a numeric date format. Year 0 is invalid.
_DATE_FIELD_DIGITS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_NUMERIC_DATE_FORMAT = re.compile(
    r"(?:yyyy|MM?|dd?)([-/. ])(?:yyyy|MM?|dd?)\1(?:yyyy|MM?|dd?)"
)


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches a regular expression."""
    return column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return nullif(column(text), lit(""))


def to_int(text: Column | str) -> Column:
    """Parse a 32-bit integer, truncating any fraction: ``' -12.7'`` becomes -12 and ``'1e3'`` becomes null."""
    text = column(text)
    integer_part = regexp_replace(text, r"(\d*+)\.\d*+", "0$1")
    return (
        when(matches(text, _SIMPLE_INTEGER_PATTERN), text)
        .when(matches(text, r"\s*+[+-]?+(?:\d*+\.\d*+|\d++)\s*+"), integer_part)
        .try_cast("int")
    )


def to_decimal(text: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on overflow."""
    text = column(text)
    # Range-check uncommon formats as doubles first: rounding 1e-999999999 exactly would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    bounded = when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude <= 10.0 ** (precision - scale), text
    )
    return (
        when(matches(text, _SIMPLE_AMOUNT_PATTERN), text)
        .when(matches(text, rf"\s*+{NUMBER_PATTERN}\s*+"), bounded)
        .try_cast(f"decimal({precision},{scale})")
    )


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse the entire, untrimmed string as a date using a Spark format such as ``M/d/yyyy``.

    Numeric formats are reordered to year-month-day and cast, which is stricter and faster than
    Spark's date parser. Other formats, such as ``d MMM yyyy``, fall back to that parser.
    """
    text = column(text)
    numeric_match = _NUMERIC_DATE_FORMAT.fullmatch(date_format)
    if not numeric_match:
        return try_to_date(text, date_format)
    separator = numeric_match.group(1)
    fields = date_format.split(separator)
    parts = (
        substring_index(text, separator, 1),
        substring_index(substring_index(text, separator, 2), separator, -1),
        substring_index(text, separator, -1),
    )
    parts_by_symbol = {field[0]: part for field, part in zip(fields, parts)}
    pattern = re.escape(separator).join(_DATE_FIELD_DIGITS[field] for field in fields)
    ymd_text = concat_ws(
        "-", parts_by_symbol["y"], parts_by_symbol["M"], parts_by_symbol["d"]
    )
    return when(matches(text, pattern), ymd_text.try_cast("date"))


def parse_date_any(text: Column | str, date_formats: Sequence[str]) -> Column:
    """Parse the string using the first format that yields a valid date."""
    return coalesce(*(parse_date(text, date_format) for date_format in date_formats))


def date_format_index(text: Column | str, date_formats: Sequence[str]) -> Column:
    """Return the 1-based index of the format ``parse_date_any`` uses, or null if none matches."""
    return coalesce(
        *(
            when(parse_date(text, date_format).isNotNull(), index)
            for index, date_format in enumerate(date_formats, start=1)
        )
    )


def scale_to_int(
    amount: Column | str,
    unit: int,
    rounding: Literal["half_up", "truncate"] = "half_up",
) -> Column:
    """Scale a decimal or integer amount to whole units, such as millions, and return a bigint.

    Round half away from zero by default, or toward zero if ``rounding`` is ``"truncate"``. Integer division
    is used because Spark's standard division would first round a high-precision decimal to six places.
    """
    if rounding not in ("half_up", "truncate"):
        raise ValueError(f"rounding must be 'half_up' or 'truncate', not {rounding!r}")
    if unit < 1 or unit != int(unit):
        raise ValueError(f"unit must be a positive whole number, not {unit!r}")
    amount, divisor = column(amount), lit(int(unit))
    quotient = call_function("div", amount, divisor)
    if rounding == "truncate":
        return quotient
    return quotient + call_function("div", amount % divisor * 2, divisor)
