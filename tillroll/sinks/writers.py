"""Writing tables: any Spark format, save modes, partitions and buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# CSV as the readers expect it: a header line in every file, RFC 4180
# quoting, values written untrimmed, null as an empty field, timestamps as
# UTC instants to the microsecond.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def write_table(
    df: DataFrame,
    path: str,
    *,
    format: str = "csv",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
    bucket_by: Sequence[str] = (),
    num_buckets: int | None = None,
    table: str | None = None,
    replace_written_partitions: bool = False,
    balance_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write ``df`` to ``path``.

    - ``format`` is passed to Spark as given (CSV by default, written with a
      header line); any installed format works.
    - ``mode`` is a Spark save mode; overwrite by default.
    - ``partition_by`` writes one sub-folder per value (null goes to the
      default null partition).  With ``replace_written_partitions=True`` an
      overwrite replaces only the partitions present in ``df``.
    - ``bucket_by`` with ``num_buckets`` hash-buckets rows into a catalogue
      table named ``table`` stored at ``path``; giving only one of the two is
      an error.  Rows are first dealt out by bucket, one file per bucket and
      partition value; adaptive execution splits a bucket that is much
      larger than others, such as that of a customer with many purchases,
      over several tasks and files.
    - ``balance_by`` asks adaptive execution to even out output files by
      those columns (a rebalance), instead of one task per value.
    """
    fmt = format.lower()
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    bucket_by = list(bucket_by)
    if bool(bucket_by) != (num_buckets is not None):
        raise ValueError("a bucket spec needs both bucket columns and a bucket count")
    if num_buckets is not None and num_buckets < 1:
        raise ValueError("num_buckets must be positive")
    if bucket_by and not table:
        raise ValueError("a bucketed write needs a catalogue table name")
    if not path:
        raise ValueError("empty output path")

    if bucket_by:
        df = df.hint("rebalance", num_buckets, *bucket_by)
    elif balance_by:
        df = df.hint("rebalance", *balance_by)

    writer = df.write.format(fmt).mode(mode)
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    if replace_written_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer.bucketBy(num_buckets, *bucket_by).option("path", path).saveAsTable(table)
    else:
        writer.save(path)
