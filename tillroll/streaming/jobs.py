"""The streaming jobs.

Each job reads the feed, keeps its progress under ``checkpoint`` and writes
to a folder whose contents are exact across stops and restarts:

- file sinks (Parquet) commit each micro-batch once through their own log;
- ``foreachBatch`` writers replace the folder partition of the batch id
  they are given, so a batch that runs again after a restart replaces its
  own earlier attempt instead of adding to it;
- snapshot writers replace the whole snapshot with the state's full result;
- what a batch keeps of each customer for the next one goes to one of two
  folders in turn, so a batch that runs again starts from the same facts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from tillroll.functions.calendar import utc_date
from tillroll.operators.dedupe import first_delivery
from tillroll.operators.ranking import top_per_group
from tillroll.operators.sequences import with_next
from tillroll.plans.common import BUDS, PHONE, catalog_prices
from tillroll.sinks.writers import write_table
from tillroll.sources.schemas import TRANSACTIONS
from tillroll.streaming.feed import read_feed, run_query

# --- ingest --------------------------------------------------------------------


def ingest_feed(spark: SparkSession, feed: str, sink: str, checkpoint: str, *, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Copy every arriving record once into the Parquet folder ``sink``."""
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger)
    return run_query(stream.writeStream.format("parquet").outputMode("append"), checkpoint, available_now=available_now, path=sink)


def read_sink(spark: SparkSession, sink: str, schema: StructType = TRANSACTIONS) -> DataFrame:
    """A streaming file sink read back through its commit log (committed batches only)."""
    return spark.read.schema(schema).parquet(sink)


# --- dedupe --------------------------------------------------------------------


def dedupe_feed(
    spark: SparkSession,
    feed: str,
    sink: str,
    checkpoint: str,
    *,
    retention_days: int = 10,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Emit each transaction id once, with its first-arriving record.

    Records arrive in ``received_at`` order.  Within a micro-batch the
    earliest delivery per id is kept; it is then dropped if an earlier batch
    already emitted the id.  Re-deliveries come at most ``retention_days``
    after the first, so the lookup reads only the sink folders of the
    arrival months that window touches (a path glob, so neither listing nor
    reading grows with the stream's history).  The sink is partitioned by
    arrival month and batch id; a batch that runs again after a restart
    replaces exactly the folders it wrote before.
    """
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        first = first_delivery(batch)
        # Days and months are those of UTC, as in the sink's folders, whatever zone the driver or session is in.
        start = batch.agg(F.min(utc_date("received_at"))).first()[0]
        if start is None:
            return
        since = start - dt.timedelta(days=retention_days)
        months = sorted({(since + dt.timedelta(days=i)).replace(day=1).isoformat() for i in range(retention_days + 1)})
        try:
            earlier = (
                spark.read.schema(DEDUPED_SCHEMA)
                .option("basePath", sink)
                .parquet(f"{sink}/arrival_month={{{','.join(months)}}}")
                .where((F.col("batch_id") < F.lit(batch_id)) & (utc_date("received_at") >= F.lit(since)))
                .select("transaction_id")
            )
            first = first.join(earlier, "transaction_id", "left_anti")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":  # no month of the window is stored yet
                raise
        write_table(
            first.withColumns(
                {"arrival_month": F.trunc(utc_date("received_at"), "month"), "batch_id": F.lit(batch_id).cast("long")}
            ),
            sink,
            format="parquet",
            mode="overwrite",
            partition_by=["arrival_month", "batch_id"],
            replace_written_partitions=True,
        )

    return run_query(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now=available_now)


DEDUPED_SCHEMA = StructType(
    TRANSACTIONS.fields + [StructField("arrival_month", DateType()), StructField("batch_id", LongType())]
)


def read_deduped(spark: SparkSession, sink: str) -> DataFrame:
    """The deduplicated records written by :func:`dedupe_feed`."""
    return spark.read.schema(DEDUPED_SCHEMA).parquet(sink).select(*TRANSACTIONS.fieldNames())


# --- running aggregates --------------------------------------------------------


def _snapshot_writer(path: str):
    def write(result: DataFrame, batch_id: int) -> None:
        write_table(result, path, format="parquet", mode="overwrite")

    return write


def keep_spend_per_customer(
    spark: SparkSession,
    feed: str,
    products: DataFrame,
    snapshot: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep ``(customer_id, total, n_lines)`` of catalogue spend current in the snapshot folder.

    Arriving records join the fixed catalogue on exact product name; the
    running sums live in the streaming state store, and each micro-batch
    replaces the snapshot with the full current totals.
    """
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger)
    totals = (
        stream.select("customer_id", "product_name")
        .join(catalog_prices(products), "product_name")
        .groupBy("customer_id")
        .agg(F.sum("price").alias("total"), F.count(F.lit(1)).alias("n_lines"))
    )
    writer = totals.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(snapshot))
    return run_query(writer, checkpoint, available_now=available_now)


def keep_top_products_by_location(
    spark: SparkSession,
    feed: str,
    customers: DataFrame,
    snapshot: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep each location's best-selling products (ties kept) current in the snapshot folder.

    Counts per (location, product) live in the state store; each micro-batch
    ranks the current counts and replaces the snapshot with the leaders as
    ``(location, product_name, count)``.
    """
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger)
    counts = (
        stream.select("customer_id", "product_name")
        .join(customers.select("customer_id", "location"), "customer_id")
        .groupBy("location", "product_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def write(result: DataFrame, batch_id: int) -> None:
        leaders = top_per_group(result, "location", F.col("count").desc(), 1)
        write_table(leaders.select("location", "product_name", "count"), snapshot, format="parquet", mode="overwrite")

    return run_query(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now=available_now)


# --- watermarked daily counts --------------------------------------------------


def count_daily_sales(
    spark: SparkSession,
    feed: str,
    customers: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    lateness: str = "2 days",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append ``(purchase_day, location, purchases)`` for each purchase day once it closes.

    A day closes when the latest purchase day seen is more than ``lateness``
    past it; records for a closed day arriving later are dropped.  Records
    dated after their own arrival day cannot be real purchases (placeholder
    dates) and are ignored, as are records without a date.
    """
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger)
    dated = (
        stream.where(F.col("transaction_date").isNotNull() & (F.col("transaction_date") <= utc_date("received_at")))
        # Midnight UTC of the purchase day, as windows are laid in UTC whatever the session's zone.
        .withColumn("purchase_time", F.timestamp_seconds(F.unix_date("transaction_date").cast("long") * 86400))
        .withWatermark("purchase_time", lateness)
    )
    daily = (
        dated.join(customers.select("customer_id", "location"), "customer_id")
        .groupBy(F.window("purchase_time", "1 day").alias("day"), "location")
        .agg(F.count(F.lit(1)).alias("purchases"))
        .select(utc_date("day.start").alias("purchase_day"), "location", "purchases")
    )
    return run_query(daily.writeStream.format("parquet").outputMode("append"), checkpoint, available_now=available_now, path=sink)


DAILY_SALES_SCHEMA = "purchase_day date, location string, purchases long"

# --- what each customer did before ----------------------------------------------------------

ALERT_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("received_at", TimestampType()),
    ]
)


def _kept(spark: SparkSession, checkpoint: str, batch_id: int, schema: str) -> DataFrame:
    """What the batch before this one kept for each customer."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_kept_path(checkpoint, batch_id - 1))


def _kept_path(checkpoint: str, batch_id: int) -> str:
    """One of two folders in turn: a batch that runs again still finds what the one before it kept."""
    return f"{checkpoint}/kept/{batch_id % 2}"


def _write_found(found: DataFrame, sink: str, batch_id: int) -> None:
    """Write a batch's results, in place of those of an earlier attempt at the same batch."""
    write_table(
        found.withColumn("batch_id", F.lit(batch_id).cast("long")),
        sink,
        format="parquet",
        mode="overwrite",
        partition_by=["batch_id"],
        replace_written_partitions=True,
    )


def _arrival_hour() -> Column:
    return F.coalesce(F.floor(F.unix_micros("received_at") / 3_600_000_000), F.lit(0))


def _cents_per_name(products: DataFrame) -> DataFrame:
    """Catalogue value of one purchase per product name, in cents: all entries of the name summed, null prices as 0."""
    return (
        catalog_prices(products)
        .groupBy("product_name")
        .agg(F.coalesce(F.sum("price"), F.lit(Decimal("0"))).alias("_value"))
        .select("product_name", (F.col("_value") * 100).cast("long").alias("cents"))
    )


def first_over(purchases: DataFrame, spent: DataFrame, limit: int) -> DataFrame:
    """Each customer's purchase at which the total first exceeds ``limit`` cents, as ``ALERT_SCHEMA``.

    ``spent`` holds the cents of earlier purchases; customers already over the
    limit are left out.  Purchases count in ``received_at`` order, ties by
    transaction id.  Sums per hour find the hour that crosses the limit, so
    only that hour's purchases are put in order one by one.
    """
    in_time = Window.partitionBy("customer_id").orderBy("hour")
    timed = purchases.withColumn("hour", _arrival_hour())
    hours = timed.groupBy("customer_id", "hour").agg(F.sum("cents").alias("in_hour"))
    before = F.coalesce("spent", F.lit(0))
    crossing = (
        hours.join(spent.withColumnRenamed("cents", "spent"), "customer_id", "left")
        .where(before <= limit)
        .withColumn("total", before + F.sum("in_hour").over(in_time))
        .where(F.col("total") > limit)
        .groupBy("customer_id")
        .agg(F.min(F.struct("hour", (F.col("total") - F.col("in_hour")).alias("start"))).alias("first"))
        .select("customer_id", "first.*")
    )
    one_by_one = Window.partitionBy("customer_id").orderBy("received_at", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        timed.join(crossing, ["customer_id", "hour"])
        .withColumn("total", F.col("start") + F.sum("cents").over(one_by_one))
        .where(F.col("total") > limit)
        .groupBy("customer_id")
        .agg(F.min(F.struct("received_at", "transaction_id")).alias("hit"))
        .select("customer_id", "hit.transaction_id", "hit.received_at")
    )


def alert_high_spenders(
    spark: SparkSession,
    feed: str,
    products: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    threshold: float = 1000,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append one alert per customer at the record after which its running catalogue spend first exceeds ``threshold``.

    Every batch keeps the customers' totals for the next one beside the
    stream's progress, so a customer alerts at most once, also across
    restarts.  Read the alerts with :func:`read_alerts`.
    """
    limit = int(round(threshold * 100))
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger).where(F.col("customer_id").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        purchases = batch.join(_cents_per_name(products), "product_name", "left").select(
            "customer_id", "transaction_id", "received_at", F.coalesce("cents", F.lit(0)).alias("cents")
        )
        spent = _kept(spark, checkpoint, batch_id, "customer_id long, cents long")
        _write_found(first_over(purchases, spent, limit), sink, batch_id)
        totals = spent.union(purchases.select("customer_id", "cents")).groupBy("customer_id").agg(F.sum("cents").alias("cents"))
        write_table(totals, _kept_path(checkpoint, batch_id), format="parquet", mode="overwrite")

    return run_query(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now=available_now)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts written by :func:`alert_high_spenders`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(sink).select(*ALERT_SCHEMA.fieldNames())


FLAG_SCHEMA = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("transaction_id", LongType()),
        StructField("next_transaction_id", LongType()),
        StructField("next_received_at", TimestampType()),
    ]
)

_ARRIVAL_ORDER = ("is_new", "received_at", "transaction_id", "product_name")


def flag_bought_next(
    spark: SparkSession,
    feed: str,
    sink: str,
    checkpoint: str,
    *,
    first: str = PHONE,
    then: str = BUDS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Append a flag whenever a customer's arriving purchase of ``then`` directly follows one of ``first``.

    "Directly follows" is in arrival order (``received_at``, then transaction
    id).  Every batch keeps each customer's last purchase for the next one, so
    pairs spanning batches are found too.  A flag is ``(customer_id,
    transaction_id of the first purchase, next_transaction_id,
    next_received_at)``; read them with :func:`read_flags`.
    """
    stream = read_feed(spark, feed, max_files_per_trigger=max_files_per_trigger).where(F.col("customer_id").isNotNull())
    kept = "customer_id long, is_new int, received_at timestamp, transaction_id long, product_name string"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last = _kept(spark, checkpoint, batch_id, kept).withColumn("is_new", F.lit(0))
        purchases = last.unionByName(batch.select("customer_id", F.lit(1).alias("is_new"), *_ARRIVAL_ORDER[1:]))
        followed = with_next(
            purchases,
            "customer_id",
            _ARRIVAL_ORDER,
            ["transaction_id", "received_at", "product_name"],
            chunk=[F.col("is_new"), _arrival_hour()],
        )
        flags = followed.where((F.col("product_name") == first) & (F.col("next_product_name") == then))
        _write_found(flags.select(*FLAG_SCHEMA.fieldNames()), sink, batch_id)
        latest = purchases.groupBy("customer_id").agg(F.max(F.struct(*_ARRIVAL_ORDER)).alias("last"))
        write_table(latest.select("customer_id", "last.*"), _kept_path(checkpoint, batch_id), format="parquet", mode="overwrite")

    return run_query(stream.writeStream.foreachBatch(write_batch), checkpoint, available_now=available_now)


def read_flags(spark: SparkSession, sink: str) -> DataFrame:
    """The flags written by :func:`flag_bought_next`."""
    return spark.read.schema(FLAG_SCHEMA).parquet(sink).select(*FLAG_SCHEMA.fieldNames())
