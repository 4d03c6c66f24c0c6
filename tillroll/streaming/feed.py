"""Reading the arriving feed and running streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources.schemas import TRANSACTIONS


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType = TRANSACTIONS,
    *,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed folder as a stream of records with a declared schema (no inference).

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.format("parquet").schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    return reader.load(folder)


def run_query(writer: DataStreamWriter, checkpoint: str, *, available_now: bool = True, path: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint folder.

    With ``available_now`` the query processes everything that has arrived,
    in bounded micro-batches, and this call waits until it stops.
    Otherwise the started query is returned running.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query
