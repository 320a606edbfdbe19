"""Writers for the fact table and reports, and readers that bring them back typed.

Every writer replaces what an earlier run left at the same place (Spark's
overwrite mode), so a stopped run restarted gives the same tables. Writes go
through Spark's file commit protocol: a table appears whole or not at all.

CSV output has a header row, quotes doubled inside quoted fields, an empty
field for null and timestamps as ``yyyy-MM-dd HH:mm:ss``. Text fields may hold
commas, quotes and line breaks, so reading CSV back uses multi-line parsing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Stands for a quoted empty field while reading CSV (a private-use character).
EMPTY_MARKER = "\ue000"
# Rows per output file at most, so no file grows without bound.
MAX_RECORDS_PER_FILE = 5_000_000
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
    # The writer would otherwise drop control characters and spaces at the ends of a text.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder at ``path``, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a known schema.

    Null is written as an empty field and the empty string as a quoted empty
    field (``""``). The reader maps the quoted form to a marker first, so it
    is not taken for null, and then back to the empty string.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", EMPTY_MARKER)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), gathered: bool = False) -> None:
    """Write ``df`` as Parquet at ``path``, replacing earlier output.

    With ``partition_by`` the rows are first rebalanced by the partition keys
    (Spark's ``rebalance`` hint): each folder's rows meet in few tasks, so a
    folder gets few files rather than one per input task, and adaptive
    execution splits a folder that is too large for one task (one month, or
    one hot customer's bucket, can hold a large share of all rows) and merges
    small ones. Rows that are ``gathered``, so that each task holds few of the
    folders, are written where they are. Files are capped at
    :data:`MAX_RECORDS_PER_FILE` rows.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", *partition_by)
    out = df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)


def append_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Add ``df``'s rows to the Parquet table at ``path``."""
    out = df.write.mode("append")
    if partition_by:
        out = out.partitionBy(*partition_by)
    out.parquet(path)
