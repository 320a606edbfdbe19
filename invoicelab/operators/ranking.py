"""Scores by rank over any number of rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelab.session import shared_dir


def score_by_rank(df: DataFrame, value: Column, scores: int = 5) -> Column:
    """1 plus the whole part of ``scores`` times the share of rows with a smaller value.

    Equal values get equal scores and the smallest gets 1. Distinct values are
    dealt out in ranges; the rows before a value are those of earlier ranges
    and of its own. Only the ``scores - 1`` values at which the score rises
    reach the driver.
    """
    shared_dir(df.sparkSession)
    counts = df.select(value.alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    # Kept, so that a task that is run again finds the same ranges.
    ranged = counts.repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("range").agg(F.sum("n").alias("rows")).select(
        "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    own = F.coalesce(F.sum("n").over(Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ranged.withColumn("own", own).join(ranges, "range")
    smaller = F.col("start") + F.col("own")
    edges = placed.agg(*(F.min(F.when(smaller * scores >= F.col("total") * k, F.col("value"))).alias(str(k)) for k in range(1, scores))).first()
    return sum((F.when(value >= F.lit(edge), 1).otherwise(0) for edge in edges if edge is not None), F.lit(1)).cast("bigint")
