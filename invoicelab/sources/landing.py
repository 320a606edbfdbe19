"""The feed as a stream of landing files.

Shops' feed files land as Parquet files in a landing folder. Spark's file
stream source lists the folder, orders new files by modification time and
hands them to the query up to a total size per micro-batch, so files are
processed in arrival order. Progress is kept in the query's checkpoint, so a restarted
query starts at the first file it had not finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoicelab.sources.feed import FIELDS

FEED_SCHEMA = (
    "source_file string, row_no bigint, "
    + ", ".join(f"{f} string" for f in FIELDS)
    + ", received_at timestamp_ntz"
)


# How much of the landed files one micro-batch takes, in bytes.
BATCH_BYTES = 1 << 30


def feed_landing_stream(spark: SparkSession, landing: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Raw feed rows from the Parquet files landing under ``landing`` (a folder or glob).

    Each micro-batch merges with the months it touches, which costs far more
    than reading one small file. So a batch takes all files that have landed,
    up to ``bytes_per_trigger``, and reads them in parallel.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .parquet(landing)
    )
