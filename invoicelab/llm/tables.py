"""Reading the corpus tables and walking sorted rows group by group."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from invoicelab.session import shared_dir, table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of DataFrames that are no longer referenced.

    Spark does so when the driver's JVM collects garbage, which can take half
    an hour; a job with several large steps would keep all their files.
    """
    gc.collect()
    spark._jvm.System.gc()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few texts are unpacked at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    pa.default_memory_pool().release_unused()  # Python workers live on and would keep it


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Cut batches sorted by ``key`` into tables that never split a key.

    Each table holds at least ``rows`` rows (but the last) and all rows of its
    keys, so memory is bounded by ``rows`` and the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in small_batches(batches, rows):
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        column = batch.column(key)
        last = column[batch.num_rows - 1]
        same = pc.index(pc.equal(column, last), True).as_py()
        if same == 0:
            continue
        yield pa.Table.from_batches([*held[:-1], batch.slice(0, same)])
        held, count = [batch.slice(same)], batch.num_rows - same
    if held:
        yield pa.Table.from_batches(held)
