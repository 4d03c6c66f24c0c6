"""Jobs that write tables: exports, incremental loads, bucketed stores and writer round trips."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from tillroll.functions.calendar import utc_date
from tillroll.operators.dedupe import first_delivery
from tillroll.functions.partitions import from_folder_text, to_folder_text
from tillroll.plans.purchases import high_value_customers, high_value_sql
from tillroll.sinks.writers import write_table
from tillroll.sources.readers import read_csv_text, read_table
from tillroll.sources.sales import SalesTables
from tillroll.sources.schemas import CUSTOMERS, TRANSACTIONS

# --- high-value export -----------------------------------------------------

EXPORT_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("total_spent", DecimalType(28, 2)),
        StructField("location", StringType()),
    ]
)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder with declared types, partition columns included."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_by_location(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet with one sub-folder per location text, replacing the folder.

    A null location goes to the default null partition, and the empty text to
    one of its own.  Rows are rebalanced by location before writing, so a
    large location is spread over several files instead of one task.
    """
    named = rows.withColumn("location", to_folder_text("location"))
    write_table(named, path, format="parquet", mode="overwrite", partition_by=["location"], balance_by=["location"])


def read_by_location(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows that :func:`write_by_location` wrote, every location as it was."""
    return read_partitioned(spark, path, schema).withColumn("location", from_folder_text("location"))


def export_high_value(tables: SalesTables, path: str, threshold: float = 1000) -> DataFrame:
    """Write high-value customers with their location as Parquet partitioned by location; return the folder read back.

    Each run replaces the previous export.
    """
    rows = high_value_customers(*tables, threshold=threshold, with_location=True)
    write_by_location(rows, path)
    return read_by_location(tables.transactions.sparkSession, path, EXPORT_SCHEMA)


EXPORT_HIGH_VALUE_SQL = high_value_sql(1000, with_location=True)

# --- month-partitioned transaction store -----------------------------------

MONTHLY_SCHEMA = StructType(
    TRANSACTIONS.fields + [StructField("year", IntegerType()), StructField("month", IntegerType())]
)


def write_monthly(transactions: DataFrame, path: str, months: Sequence[tuple[int, int]] | None = None) -> None:
    """Write first deliveries partitioned by purchase year and month, replacing only the months written.

    ``months`` limits the write to those (year, month) pairs; other month
    folders are left as they are, and a listed month without purchases is
    left without rows.  A null purchase day goes to the null partitions of
    both columns.
    """
    rows = first_delivery(transactions).withColumns(
        {"year": F.year("transaction_date"), "month": F.month("transaction_date")}
    )
    if months is not None:
        wanted = F.lit(False)
        for y, m in months:
            wanted = wanted | ((F.col("year") == F.lit(y)) & (F.col("month") == F.lit(m)))
        rows = rows.where(wanted)
        filled = {tuple(row) for row in rows.select("year", "month").distinct().collect()}
        for year, month in set(months) - filled:
            # Replacing only written partitions would keep this month's old rows.
            empty = rows.drop("year", "month").limit(0)
            write_table(empty, f"{path.rstrip('/')}/year={year}/month={month}", format="parquet", mode="overwrite")
    write_table(
        rows,
        path,
        format="parquet",
        mode="overwrite",
        partition_by=["year", "month"],
        replace_written_partitions=True,
        balance_by=["year", "month"],
    )


def partitioned_transactions_export(transactions: DataFrame, path: str) -> DataFrame:
    """Write the month-partitioned store of first deliveries and return it read back."""
    write_monthly(transactions, path)
    return read_partitioned(transactions.sparkSession, path, MONTHLY_SCHEMA)


PARTITIONED_TRANSACTIONS_EXPORT_SQL = """
SELECT transaction_id, customer_id, product_name, transaction_date, received_at,
       CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
          ORDER BY received_at, customer_id NULLS FIRST, product_name NULLS FIRST, transaction_date NULLS FIRST) AS n
      FROM transactions)
WHERE n = 1
"""

# --- daily incremental loads -----------------------------------------------

ARRIVAL_SCHEMA = StructType(TRANSACTIONS.fields + [StructField("arrival_day", DateType())])
PROGRESS_SCHEMA = StructType([StructField("arrival_day", DateType()), StructField("landed", LongType())])


def with_arrival_day(transactions: DataFrame) -> DataFrame:
    """Transactions with ``arrival_day``, the UTC calendar day of ``received_at``."""
    return transactions.withColumn("arrival_day", utc_date("received_at"))


def _finished_days(spark: SparkSession, progress_path: str) -> DataFrame:
    """``arrival_day`` and ``loaded``, the most records that a finished day was loaded with."""
    try:
        progress = spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # nothing has been loaded yet
            raise
        progress = spark.createDataFrame([], PROGRESS_SCHEMA)
    return progress.groupBy("arrival_day").agg(F.max("landed").alias("loaded"))


def load_arrival_days(
    spark: SparkSession,
    landing_path: str,
    store_path: str,
    progress_path: str,
    *,
    max_days: int | None = None,
    days_per_batch: int = 1,
) -> int:
    """Add the landed arrival days not yet loaded to the transaction store; return how many days were loaded.

    ``landing_path`` holds arriving records partitioned by ``arrival_day``.
    The store is partitioned the same way, and ``progress_path`` records each
    finished day with the number of its landed records.  Pending days are
    loaded in day order (at most ``max_days`` per run), ``days_per_batch`` at a
    time; larger batches suit a first load of many small days.

    A day's load replaces its partition in the store and is recorded only
    after its rows are committed.  A restart therefore goes on with the first
    unfinished day and never loads a day twice or skips one.  A finished day
    for which more records have landed since is loaded again, whole.
    """
    landing = spark.read.schema(ARRIVAL_SCHEMA).parquet(landing_path)
    landed = landing.groupBy("arrival_day").agg(F.count(F.lit(1)).alias("landed"))
    pending = (
        landed.join(_finished_days(spark, progress_path), "arrival_day", "left")
        .where(F.col("landed") > F.coalesce("loaded", F.lit(0)))
        .select("arrival_day", "landed")
        .orderBy("arrival_day")
    )
    days = (pending if max_days is None else pending.limit(max_days)).collect()
    for at in range(0, len(days), days_per_batch):
        batch = days[at : at + days_per_batch]
        write_table(
            landing.where(F.col("arrival_day").isin([day.arrival_day for day in batch])),
            store_path,
            format="parquet",
            mode="overwrite",
            partition_by=["arrival_day"],
            replace_written_partitions=True,
            balance_by=["arrival_day"],
        )
        write_table(spark.createDataFrame(batch, PROGRESS_SCHEMA).coalesce(1), progress_path, format="parquet", mode="append")
    return len(days)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    """The transaction store read back, without its arrival-day partition column."""
    return read_partitioned(spark, store_path, ARRIVAL_SCHEMA).select(*TRANSACTIONS.fieldNames())


# --- bucketed stores -------------------------------------------------------


def store_bucketed(
    df: DataFrame,
    table: str,
    path: str,
    *,
    key: str = "customer_id",
    buckets: int = 64,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Store ``df`` as a Parquet catalogue table at ``path``, hash-bucketed by ``key``; return it read through the catalogue."""
    write_table(df, path, format="parquet", mode="overwrite", bucket_by=[key], num_buckets=buckets, table=table, partition_by=partition_by)
    return df.sparkSession.table(table)


def bucketed_customer_join(spark: SparkSession, transactions_table: str, customers_table: str) -> DataFrame:
    """``(customer_id, customer_name, location, n)``: purchases per customer row, joined without a shuffle.

    Both tables are bucketed by customer id into the same number of
    buckets, so the per-customer count and the sort-merge join run bucket by
    bucket where the files are.  The merge hint keeps Spark from copying a
    side to every executor.
    """
    tx = spark.table(transactions_table)
    customers = spark.table(customers_table)
    counts = tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.hint("merge")
        .join(customers.select("customer_id", "customer_name", "location"), "customer_id")
        .select("customer_id", "customer_name", "location", "n")
    )


BUCKETED_CUSTOMER_JOIN_SQL = """
SELECT c.customer_id, c.customer_name, c.location, t.n
FROM (SELECT customer_id, count(*) AS n FROM transactions WHERE customer_id IS NOT NULL GROUP BY 1) t
JOIN customers c ON c.customer_id = t.customer_id
"""

# --- writer round trips ----------------------------------------------------


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` with the default writer settings (CSV with header lines) and read the folder back as text."""
    write_table(df, path)
    return read_csv_text(df.sparkSession, path)


SINK_FILES_SQL = """
SELECT CAST(transaction_id AS VARCHAR) AS transaction_id, CAST(customer_id AS VARCHAR) AS customer_id, product_name,
       strftime(transaction_date, '%Y-%m-%d') AS transaction_date,
       strftime(timezone('UTC', received_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS received_at
FROM transactions
"""

SCAN_CSV_SQL = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, customer_name,
       strftime(join_date, '%Y-%m-%d') AS join_date, location
FROM customers
"""

MODES = ("overwrite", "append", "ignore", "error")


def save_modes(df: DataFrame, base_path: str, modes: Sequence[str] = MODES) -> DataFrame:
    """``(mode, rows_after, failed)``: what writing ``df`` again does to a folder already holding it, per save mode.

    Each mode starts from its own fresh folder under ``base_path``.
    """
    spark = df.sparkSession
    results = []
    for mode in modes:
        target = f"{base_path.rstrip('/')}/{mode}"
        write_table(df, target, format="parquet")
        failed = False
        try:
            write_table(df, target, format="parquet", mode=mode)
        except AnalysisException:
            failed = True
        results.append((mode, spark.read.parquet(target).count(), failed))
    return spark.createDataFrame(results, "mode string, rows_after bigint, failed boolean")


SINK_SAVE_MODES_SQL = """
SELECT 'overwrite' AS mode, count(*) AS rows_after, false AS failed FROM products
UNION ALL SELECT 'append', 2 * count(*), false FROM products
UNION ALL SELECT 'ignore', count(*), false FROM products
UNION ALL SELECT 'error', count(*), true FROM products
"""


def partition_round_trip(customers: DataFrame, path: str) -> DataFrame:
    """Write customers partitioned by location and return ``(location, n)`` from the folder read back."""
    write_by_location(customers, path)
    back = read_by_location(customers.sparkSession, path, CUSTOMERS)
    return back.groupBy("location").agg(F.count(F.lit(1)).alias("n"))


SINK_PARTITIONED_SQL = "SELECT location, count(*) AS n FROM customers GROUP BY location"


def any_format(spark: SparkSession, path: str, fmt: str = "PARQUET", *, small: bool = True) -> DataFrame:
    """Load a table by format name in any letter case, optionally marked small for joins."""
    return read_table(spark, path, fmt, small=small)


SCAN_ANY_FORMAT_SQL = "SELECT * FROM products"
SCAN_PARQUET_SQL = "SELECT * FROM transactions"
SINK_BUCKETED_SQL = "SELECT * FROM transactions"
