"""Streaming form of the feed job: keep the fact table, summaries and counts current.

Each micro-batch of raw feed rows goes through the same typing and row rules
as the batch job, with the date layout fixed up front. Exact results do not
fit Spark's built-in streaming aggregations: lines must be deduplicated
against everything seen before, a late line must update its own month with
no watermark to drop it, and distinct customer counts must stay exact. So the
query merges each micro-batch with ``foreachBatch`` into a pipeline's tables as
one version (see :mod:`invoicelab.jobs.incremental`): the fact table, the
summaries of the months it touches, and ``batch_counts``, the batch's raw rows,
rows lost to each row rule and rows that passed.

A batch counts once its version is committed. Spark repeats a batch that was
stopped before the query's checkpoint recorded it; a repeat of a committed one
is skipped, so nothing is lost or counted twice. Each batch writes only the
lines it adds, and compares them with those of their buckets.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoicelab.jobs.incremental import (
    commits,
    fact_table,
    is_committed,
    merge_arrivals,
    read_state,
    settings,
    store_arrivals,
    summary_table,
)
from invoicelab.operators import cleaning
from invoicelab.operators.enrichment import DEFAULT_MARGIN
from invoicelab.plans import feed as plan
from invoicelab.sinks.files import write_parquet

ROW_RULES: tuple[str, ...] = cleaning.REASONS[:-1]


def batch_counts(arrivals: DataFrame) -> DataFrame:
    """One row: raw rows, rows lost to each row rule, rows that passed every rule."""
    reason = F.col("reason")
    return arrivals.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        *[F.count_if(reason == name).cast("bigint").alias(name) for name in ROW_RULES],
        F.count_if(reason.isNull()).cast("bigint").alias("passed"),
    )


def process_batch(
    batch: DataFrame, batch_id: int, state_dir: str, choice: plan.DateChoice, margin: float = DEFAULT_MARGIN
) -> None:
    """Fold one micro-batch of raw feed rows into the pipeline's tables, unless that is done."""
    spark, source = batch.sparkSession, f"batch-{batch_id}"
    if is_committed(spark, state_dir, source):
        return
    choice, buckets = settings(spark, state_dir, choice=choice)
    version = uuid.uuid4().hex
    arrivals = store_arrivals(plan.typed_lines(plan.spread(batch), choice), state_dir, version, buckets, margin)
    write_parquet(batch_counts(arrivals), f"{state_dir}/batch_counts/version={version}")
    merge_arrivals(arrivals, state_dir, version, source)


def start(
    stream: DataFrame,
    state_dir: str,
    choice: plan.DateChoice,
    margin: float = DEFAULT_MARGIN,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start the streaming job over a stream of raw feed rows.

    With ``available_now`` the query takes every file present and stops;
    otherwise it runs every ``interval``. The checkpoint lives in the
    pipeline's folder, so restarting with the same folder resumes.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, state_dir, choice, margin)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{state_dir}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def cleaning_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Running cleaning counts: the batch counts added up, duplicates and clean rows.

    A line that passed every rule but is not a new distinct line counts as a
    duplicate, whichever batch its first copy came in.
    """
    measures = ("raw_rows", *ROW_RULES, "passed")
    finished = commits(spark, state_dir).select("version").distinct()
    schema = "version string, " + ", ".join(f"{c} bigint" for c in measures)
    batches = read_state(spark, f"{state_dir}/batch_counts", schema).join(finished, "version", "left_semi")
    counts = batches.select(
        *measures, F.lit(0).cast("bigint").alias("clean_rows")
    )
    lines = fact_table(spark, state_dir).select(
        *[F.lit(0).cast("bigint").alias(c) for c in measures], F.lit(1).cast("bigint").alias("clean_rows")
    )
    sums = counts.unionByName(lines).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in (*measures, "clean_rows")]
    )
    return sums.select(
        "raw_rows",
        *ROW_RULES,
        (F.col("passed") - F.col("clean_rows")).alias("duplicate"),
        "clean_rows",
    )


def monthly_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current monthly totals, in time order."""
    return summary_table(spark, state_dir, "summary_monthly_totals").orderBy(
        F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )


def region_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current country summary."""
    return summary_table(spark, state_dir, "summary_by_region")
