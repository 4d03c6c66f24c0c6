"""Loading the three sales tables together."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.prices import parse_price
from tillroll.sources.readers import read_table
from tillroll.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    REQUIRED_COLUMNS,
    TRANSACTIONS,
    MissingColumnsError,
    conform,
)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a stored table lives: ``<tables_dir>/<name>.<fmt>``."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt.lower()}"


class SalesTables(NamedTuple):
    transactions: DataFrame
    customers: DataFrame
    products: DataFrame


def read_stored_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> SalesTables:
    """Read the three tables stored under ``tables_dir`` as ``<name>.<fmt>``.

    Stored types are kept (prices stay text).  CSV exports are typed by
    column name on the way in; use :func:`load_sales_tables` for exports kept
    elsewhere.
    """
    fmt = fmt.lower()
    tables = SalesTables(
        *(read_table(spark, table_path(tables_dir, name, fmt), fmt) for name in SalesTables._fields)
    )
    if fmt == "csv":
        tables = type_tables(tables)
    return tables


def type_tables(tables: SalesTables, *, strict: bool = False) -> SalesTables:
    """Check required columns (one error lists every missing one), then cast each table by column name.

    Ids become BIGINT, dates DATE, ``received_at`` TIMESTAMP.  Product prices
    are parsed by the catalogue price rule into DECIMAL(18,2), with
    unreadable text giving null (or failing the query with ``strict=True``).
    Columns outside the typed schemas are dropped.
    """
    missing = []
    for name, df in tables._asdict().items():
        missing += [f"{name}.{c}" for c in REQUIRED_COLUMNS[name] if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    tx = conform(tables.transactions, _present(TRANSACTIONS, tables.transactions), strict=strict)
    customers = conform(tables.customers, _present(CUSTOMERS, tables.customers), strict=strict)
    products = conform(tables.products, _present(PRODUCTS, tables.products), strict=strict)
    products = products.withColumn("price", parse_price("price", strict=strict))
    return SalesTables(tx, customers, products)


def _present(schema: StructType, df: DataFrame) -> StructType:
    """The schema restricted to the columns the table actually has (optional ones may be absent)."""
    return StructType([f for f in schema.fields if f.name in df.columns])


def load_sales_tables(
    spark: SparkSession,
    paths: dict[str, str],
    fmt: str = "csv",
    *,
    strict: bool = False,
) -> SalesTables:
    """Load transactions, customers and products from ``paths`` into typed tables.

    ``paths`` maps each table name to its file or folder.  Required columns
    are checked first, raising one error per table that lists every missing
    column.  CSV columns bind by header name, whatever their order.
    """
    raw = SalesTables(*(read_table(spark, paths[name], fmt) for name in SalesTables._fields))
    return type_tables(raw, strict=strict)


def table_summary(sources: dict[str, DataFrame], typed: SalesTables) -> DataFrame:
    """One row per table: its name, row count and source column names in source order."""
    frames = []
    for name in SalesTables._fields:
        df = getattr(typed, name)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col("row_count"),
                F.lit(",".join(sources[name].columns)).alias("column_names"),
            )
        )
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out
