"""Fixed schemas of the raw input tables and of the typed tables built from them.

Raw tables are read with these schemas, never inferred.  Typed tables carry
money as ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from encore.functions.money import MONEY


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "theatres": _schema(
        ("theatre_id", LongType()), ("capacity", IntegerType()), ("opening_budget", DoubleType()), ("city", StringType())
    ),
    "shows": _schema(
        ("show_id", LongType()), ("name", StringType()), ("production_cost", DoubleType()), ("distribution_cost", DoubleType())
    ),
    "productions": _schema(("theatre_id", LongType()), ("show_id", LongType())),
    "bookings": _schema(
        ("host_id", LongType()),
        ("company_id", LongType()),
        ("show_id", LongType()),
        ("date_start", DateType()),
        ("date_end", DateType()),
        ("travel_cost", DoubleType()),
        ("staging_cost", DoubleType()),
        ("daily_fee", DoubleType()),
    ),
    "tickets": _schema(("show_id", LongType()), ("ticket_date", DateType()), ("price", DoubleType())),
    "sponsors": _schema(
        ("sponsor_id", LongType()),
        ("name", StringType()),
        ("amount", DoubleType()),
        ("anchor_date", DateType()),
        ("theatre_id", LongType()),
        ("donation_type", StringType()),
    ),
    "ticket_sales": _schema(
        ("sale_id", LongType()),
        ("show_id", LongType()),
        ("ticket_date", DateType()),
        ("ts", TimestampType()),
        ("received_at", TimestampType()),
        ("quantity", IntegerType()),
        ("channel", StringType()),
    ),
}

# Money columns per table; typed tables hold them as decimal(18,2).
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "theatres": ("opening_budget",),
    "shows": ("production_cost", "distribution_cost"),
    "productions": (),
    "bookings": ("travel_cost", "staging_cost", "daily_fee"),
    "tickets": ("price",),
    "sponsors": ("amount",),
    "ticket_sales": (),
}

# Primary keys: a row with a null in one of them is rejected.
KEYS: dict[str, tuple[str, ...]] = {
    "theatres": ("theatre_id",),
    "shows": ("show_id",),
    "sponsors": ("sponsor_id",),
    "tickets": ("show_id", "ticket_date"),
    "bookings": ("host_id", "company_id", "show_id"),
}

# Keys that must be carried by one row only; all rows sharing one are rejected.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "theatres": ("theatre_id",),
    "shows": ("show_id",),
    "sponsors": ("sponsor_id",),
    "tickets": ("show_id", "ticket_date"),
}

# Money that must be present for a row to be settled.
REQUIRED_MONEY: dict[str, tuple[str, ...]] = {
    "theatres": ("opening_budget",),
    "tickets": ("price",),
    "sponsors": ("amount",),
    "bookings": ("travel_cost", "staging_cost", "daily_fee"),
}

TABLES = ("theatres", "shows", "productions", "bookings", "tickets", "sponsors", "ticket_sales")


def typed_schema(table: str) -> StructType:
    money = set(MONEY_COLUMNS[table])
    return StructType(
        [StructField(f.name, MONEY if f.name in money else f.dataType, True) for f in RAW_SCHEMAS[table].fields]
    )


LEDGER_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType(), True),
        StructField("day", DateType(), True),
        StructField("payer_id", LongType(), True),
        StructField("receiver_id", LongType(), True),
        StructField("balance", MONEY, True),
        StructField("amount", MONEY, True),
        StructField("label", StringType(), True),
    ]
)
