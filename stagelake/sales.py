"""Schema, type rules and keys for the sales export.

Operators and stage jobs take column names and rules as arguments. This module provides their
defaults.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, when

from stagelake.functions.conversion import parse_date, to_decimal, to_int
from stagelake.operators.cleaning import TypeRules, clean, enforce_types

DATASET = "sales"

# Export columns, in order, with their data types after cleaning.
TYPES = {
    "region": "string",
    "country": "string",
    "item_type": "string",
    "order_priority": "string",
    "order_date": "date",
    "order_id": "string",
    "ship_date": "date",
    "units_sold": "int",
    "unit_price": "decimal(10,2)",
    "unit_cost": "decimal(10,2)",
    "total_revenue": "decimal(10,2)",
    "total_cost": "decimal(10,2)",
    "total_profit": "decimal(10,2)",
}
COLUMNS = tuple(TYPES)
SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in TYPES.items())
TEXT_SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)

# Column names as they appear in the export's header row.
HEADER = tuple(name.replace("_", " ").title() for name in COLUMNS)

# Export dates are month-first, with or without zero padding.
DATE_FORMAT = "M/d/yyyy"

# The standard date format and its fallbacks, in the order they are tried.
KNOWN_DATE_FORMATS = (DATE_FORMAT, "yyyy-MM-dd", "dd.MM.yyyy", "d/M/yyyy")

# Casts for two dates, a count and five decimal(10,2) amounts. All other columns remain strings.
TYPE_RULES: TypeRules = {
    "order_date": partial(parse_date, date_format=DATE_FORMAT),
    "ship_date": partial(parse_date, date_format=DATE_FORMAT),
    "units_sold": to_int,
    "unit_price": to_decimal,
    "unit_cost": to_decimal,
    "total_revenue": to_decimal,
    "total_cost": to_decimal,
    "total_profit": to_decimal,
}

PARTITION_COLUMN = "country"

# Merge key that matches a correction to the order line it replaces.
LINE_KEY = ("order_id", "item_type")

# Versions of an order line are ordered by these columns; the highest is current.
VERSION_COLUMNS = ("sent_at", "update_id")

# Longer order-to-ship intervals are treated as date errors.
MAX_SHIPPING_DAYS = 365


def cast_sales(df: DataFrame) -> DataFrame:
    """Select and cast the sales columns without deduplicating."""
    return enforce_types(df.select(*COLUMNS), TYPE_RULES)


def clean_sales(df: DataFrame) -> DataFrame:
    """Select and cast the sales columns and deduplicate the rows for the silver layer."""
    return clean(df.select(*COLUMNS), TYPE_RULES)


def shipping_days() -> Column:
    """Return the days from order to shipment, or null if a date is missing or the interval is out of range."""
    days = datediff("ship_date", "order_date")
    return when(days.between(0, MAX_SHIPPING_DAYS), days)
