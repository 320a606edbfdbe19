"""Shards that a reader can skip by any of several metadata columns.

Each column is cut into ranges of about equal row counts. The ranges of a row
are a cell of a grid, and a Hilbert curve numbers the cells so that near
numbers are near in every column. Rows are ordered along the curve and cut
into runs of equal length, so each shard covers a narrow range of each column.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from invoicelab.llm.tables import checkpointed, read_corpus_table


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below 2**bits (Skilling's transform)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(axes)):
            turned = (axes[i] & bit) > 0
            exchange = np.where(turned, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ exchange)
            if i:
                axes[i] = axes[i] ^ exchange
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flip = np.where((axes[-1] >> level) & 1, flip ^ ((1 << level) - 1), flip)
    index = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> level) & 1
    return index


def _number_edges(df: DataFrame, name: str, parts: int) -> list:
    """Values that cut a number column into ``parts`` ranges of about equal row counts."""
    shares = [k / parts for k in range(1, parts)]
    return df.agg(F.percentile_approx(F.col(f"`{name}`").cast("double"), shares, 10_000)).first()[0] or []


def _text_edges(df: DataFrame, name: str, parts: int) -> list:
    """The same for a text column, whose values are ordered by their whole text.

    Each distinct value is one row with its count. They are dealt out in
    ranges, so rows before a value are those of earlier ranges and of its own.
    """
    values = df.select(F.col(f"`{name}`").cast("string").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    ranged = checkpointed(values.repartitionByRange("value").select("*", F.spark_partition_id().alias("range")))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    reached = F.sum("n").over(Window.partitionBy("range").orderBy("value")) + F.col("start")
    placed = ranged.join(ranges, "range").select("value", (reached * parts / F.col("total")).alias("reached"))
    return list(placed.agg(*(F.min(F.when(F.col("reached") >= k, F.col("value"))).alias(str(k)) for k in range(1, parts))).first())


def along_curve(df: DataFrame, dimensions: list[str], tie: list[Column], shards: int = 8, bits: int = 4, spread: int = 256) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: equal runs of the rows' order along a Hilbert curve over ``dimensions``.

    Row counts of two shards differ by one at most. ``slot`` counts a shard's
    rows from 0. Nulls lie before all values. Rows of a cell are spread over
    ``spread`` groups by a hash of ``tie`` and ordered by ``tie`` in each, so
    a cell with most of the rows is not sorted in one task; rows equal in
    ``tie`` come in any order. Existing columns named ``shard`` or ``slot``
    are replaced.
    """
    def cell(name: str) -> Column:
        is_number = isinstance(df.schema[name].dataType, NumericType)
        edges = (_number_edges if is_number else _text_edges)(df, name, 2**bits)
        key = F.col(f"`{name}`").cast("double" if is_number else "string")
        above = [F.when(key > edge, 1).otherwise(0) for edge in sorted({e for e in edges if e is not None})]
        return sum(above, F.lit(0)).cast("int")

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        return pd.Series(hilbert_index(cells.to_numpy(), bits))

    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = df.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.struct(*tie).alias("tie"),
        curve(F.struct(*(cell(d).alias(f"c{i}") for i, d in enumerate(dimensions)))).alias("curve"),
        F.pmod(F.xxhash64(*tie), F.lit(spread)).alias("part"),
    )
    counts = rows.groupBy("curve", "part").agg(F.count("*").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cells = counts.groupBy("curve").agg(F.sum("n").alias("n"))
    cells = cells.select("curve", before(Window.orderBy("curve")).alias("cells_before"), F.sum("n").over(Window.partitionBy()).alias("total"))
    starts = (
        counts.withColumn("parts_before", before(Window.partitionBy("curve").orderBy("part")))
        .join(cells, "curve")
        .select("curve", "part", "total", (F.col("cells_before") + F.col("parts_before")).alias("start"))
    )
    place = F.row_number().over(Window.partitionBy("curve", "part").orderBy("tie")) - 1 + F.col("start")
    ranked = rows.join(starts, ["curve", "part"]).select("row", "total", place.alias("place"))
    shard = F.floor(F.col("place") * shards / F.col("total")).cast("int")
    first = F.ceil(F.col("shard") * F.col("total") / shards)
    return ranked.withColumn("shard", shard).select("row.*", "shard", (F.col("place") - first).cast("long").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows as one folder per shard, each in curve order, so file statistics stay narrow."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of equal row counts, near in language, source and length."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = along_curve(sized, ["lang", "source", "size"], [F.col("doc_id"), F.col("text_crc32")])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "lang", "source"
    )
