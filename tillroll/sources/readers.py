"""Table readers.

One entry point, :func:`read_table`, loads a table by format name (CSV,
Parquet or Delta, any letter case) and can mark it as small so that joins
copy it to every executor.  CSV is read with a header line and every value
as text; typing happens afterwards, by column name (see ``schemas.conform``),
because a CSV schema binds by position and would silently swap columns whose
order differs from the header.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.sizes import estimated_bytes

# Format names accepted by read_table, compared in lower case.
FORMATS = ("csv", "parquet", "delta")

# CSV dialect shared by the reader and the writer: a header line, RFC 4180
# quoting (a quote inside a value is doubled) and no trimming of values.  An
# unquoted empty field is null and a quoted empty field ("") is the empty
# string; the reader's null marker is set to a NUL character so that Spark
# does not also turn "" into null.
# Malformed lines fail the read instead of turning into nulls.
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


# Largest table, by Spark's estimate, that a mark copies to every executor.
SMALL_BYTES = 256 << 20


class FormatUnavailableError(RuntimeError):
    """The named table format has no connector in this Spark installation."""


def _format_name(fmt: str) -> str:
    name = (fmt or "").strip().lower()
    if name not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {', '.join(FORMATS)}")
    return name


def _condition(exc: AnalysisException) -> str:
    getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    return (getter() if getter else None) or ""


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str,
    *,
    schema: StructType | None = None,
    small: bool = False,
    **options: str,
) -> DataFrame:
    """Load the table at ``path`` stored in format ``fmt``.

    - ``fmt`` is one of csv, parquet or delta in any letter case; anything
      else raises ``ValueError`` naming it.
    - An empty path raises ``ValueError``; a path that does not exist raises
      ``FileNotFoundError``.
    - CSV comes back as text columns named from the header; pass ``schema``
      to cast them by name afterwards.  Parquet and Delta keep their stored
      types, and ``schema`` is then applied the same way.
      Large CSV files are read by many tasks; only files with line breaks
      inside of values are read whole.  Finding those takes a pass over the
      files, which the option ``multiLine`` ("true" or "false", for all files)
      saves.
    - ``small=True`` marks the table for broadcast joins, if Spark estimates
      it at ``SMALL_BYTES`` at most; otherwise joins are planned by size.
    """
    name = _format_name(fmt)
    if not path or not str(path).strip():
        raise ValueError("empty table path")
    reader = spark.read.format(name)
    if name == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    reader = reader.options(**options)
    try:
        df = _load_csv(reader, spark, path) if name == "csv" and "multiLine" not in options else reader.load(path)
    except AnalysisException as exc:
        condition = _condition(exc)
        if condition == "PATH_NOT_FOUND" or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"table path not found: {path}") from exc
        if condition == "DATA_SOURCE_NOT_FOUND" or "Failed to find the data source" in str(exc):
            raise FormatUnavailableError(
                f"table format {name!r} is not available: no {name} connector is installed in this Spark session"
            ) from exc
        raise
    except Exception as exc:  # the Delta reader may fail with a JVM class-not-found instead
        if name == "delta" and "delta" in str(exc).lower():
            raise FormatUnavailableError(
                "table format 'delta' is not available: no delta connector is installed in this Spark session"
            ) from exc
        raise
    if schema is not None:
        from tillroll.sources.schemas import conform

        df = conform(df, schema)
    return F.broadcast(df) if small and estimated_bytes(df) <= SMALL_BYTES else df


def _load_csv(reader: DataFrameReader, spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files in splits, except those with a line break inside of a value.

    The first line of such a value opens a quote without closing it, so it
    has an odd number of quotes.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    file = F.col("_metadata.file_path")
    broken = [row[0] for row in spark.read.text(path).where(quotes % 2 == 1).select(file).distinct().collect()]
    split = reader.option("multiLine", "false").load(path)
    if not broken:
        return split
    whole = reader.schema(split.schema).option("multiLine", "true").load(path)
    return split.where(~file.isin(broken)).union(whole.where(file.isin(broken)))


def read_csv_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read a folder of CSV files with header lines; every column is nullable text."""
    return read_table(spark, path, "csv", **options)
