"""Typed schemas of the three sales tables and the column checks.

``conform`` casts a table to a schema *by column name*, so the column order
of a CSV export does not matter.  Prices stay text in the stored product
export; :func:`tillroll.functions.prices.parse_price` turns them into
decimals under the catalogue's price rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRANSACTIONS = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("product_name", StringType()),
        StructField("transaction_date", DateType()),
        StructField("received_at", TimestampType()),
    ]
)

CUSTOMERS = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("join_date", DateType()),
        StructField("location", StringType()),
    ]
)

PRODUCTS = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", StringType()),
    ]
)

# The typed catalogue: prices parsed to decimals.
CATALOG = StructType(
    [
        StructField("product_id", LongType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", DecimalType(18, 2)),
    ]
)

# Columns each purchase report needs, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "transactions": ("transaction_id", "customer_id", "product_name", "transaction_date"),
    "customers": ("customer_id", "customer_name", "location"),
    "products": ("product_name", "price"),
}


class MissingColumnsError(ValueError):
    """A table lacks columns that a report needs."""


def require_columns(df: DataFrame, names: Iterable[str], table: str = "table") -> DataFrame:
    """Return ``df`` unchanged if it has every column in ``names``.

    Names compare exactly (case-sensitive); extra columns and types are
    ignored.  Otherwise raise one :class:`MissingColumnsError` naming every
    missing column.
    """
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    return df


def column_presence(tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]] = REQUIRED_COLUMNS):
    """List ``(table_name, column_name, present)`` for every required column."""
    rows = []
    for table, names in required.items():
        cols = set(tables[table].columns)
        rows.extend((table, name, name in cols) for name in names)
    return rows


def _cast(column, target, strict: bool):
    if isinstance(target, StringType):
        return column.cast(target)
    return column.cast(target) if strict else column.try_cast(target)


def conform(df: DataFrame, schema: StructType, *, strict: bool = False) -> DataFrame:
    """Select the schema's columns by name and cast each to its type.

    Columns of ``df`` that are not in ``schema`` are dropped, and a schema
    column missing from ``df`` raises :class:`MissingColumnsError`.  With
    ``strict=False`` an unreadable value becomes null; with ``strict=True``
    it fails the query.  Columns that already have the target type pass
    through untouched.
    """
    require_columns(df, schema.fieldNames())
    types = dict(df.dtypes)
    out = []
    for field in schema.fields:
        column = F.col(field.name)
        if types[field.name] != field.dataType.simpleString():
            column = _cast(column, field.dataType, strict)
        out.append(column.alias(field.name))
    return df.select(*out)
