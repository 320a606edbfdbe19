"""Landing files that are sent again with corrections.

A pipeline of this kind remembers which file each cleaned line came from. When
a file arrives again, its new lines take the place of the old ones: a line that
only the old version had goes, and one that another file holds too stays.

Each run adds to the state folder, under a version of its own:

* ``processed_files``: the files it took, with a fingerprint of their content;
* ``file_lines``: their cleaned lines, in folders by month;
* ``cleaned_data`` and the three summaries: every month that the new or the
  replaced lines fall in, worked out anew from the current lines of all files.
  Lines are kept with their own measures; readers add the customers' means.

As in :mod:`invoicelab.jobs.incremental`, one small file in ``commits`` makes
the run count as a whole at its end, nothing is overwritten, and one run at a
time may write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from invoicelab.jobs.incremental import MONTH, commit, commits, newest_versions, read_state, settings
from invoicelab.operators import cleaning
from invoicelab.operators import reports
from invoicelab.operators.calendar import date_bounds, date_dimension, date_spine
from invoicelab.operators.enrichment import (
    DEFAULT_MARGIN,
    DERIVED_COLUMNS,
    with_line_measures,
    with_revenue_per_customer,
    year_month,
)
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.sinks.files import write_parquet
from invoicelab.sources.feed import CLEAN_COLUMNS, FIELDS
from invoicelab.sources.landing import FEED_SCHEMA

# In how many parts the lines of one month are compared and written.
SHARES = 16

FILES_SCHEMA = "version string, source_file string, records bigint, content decimal(38,0)"


def fingerprints(raw: DataFrame) -> DataFrame:
    """Per landing file its number of records and a sum of their hashes, whatever their order and arrival."""
    record = F.xxhash64("row_no", *FIELDS).cast("decimal(38,0)")
    sums = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"), F.sum(record).alias("content"))
    return sums.withColumn("content", F.col("content").cast("decimal(38,0)"))


def current_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each file with the finished run that took it last, and its fingerprint then."""
    runs = commits(spark, state_dir).filter(F.col("year").isNull()).select("version", "seq")
    taken = read_state(spark, f"{state_dir}/processed_files", FILES_SCHEMA).join(runs, "version")
    newest = F.max_by(F.struct("version", "records", "content"), "seq").alias("newest")
    return taken.groupBy("source_file").agg(newest).select("source_file", "newest.*")


def _lines_of_files(raw: DataFrame, choice: plan.DateChoice) -> DataFrame:
    """Valid cleaned lines with their file, repeats kept."""
    typed = plan.typed_lines(raw, choice, keep=("source_file",))
    return cleaning.keep_valid(typed, FEED_ROLES).withColumns(year_month(FEED_ROLES))


def _empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_SCHEMA)


def _file_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    schema: StructType = _lines_of_files(_empty_feed(spark), plan.DateChoice(False, None)).schema
    return read_state(spark, f"{state_dir}/file_lines", schema.add("version", "string"))


def _fact_months(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = plan.measured_sales(_empty_feed(spark), choice=plan.DateChoice(False, None)).schema
    return read_state(spark, f"{state_dir}/cleaned_data", schema.add("version", "string"))


def fact_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current fact table: each month as the last run that touched it wrote it."""
    newest = newest_versions(spark, state_dir, MONTH)
    lines = _fact_months(spark, state_dir).join(newest, ["version", *MONTH], "left_semi")
    return with_revenue_per_customer(lines, FEED_ROLES).select(*CLEAN_COLUMNS, *DERIVED_COLUMNS)


def calendar_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The calendar over the current fact table's dates; it shrinks if corrections remove the outermost ones."""
    dates = F.max_by(F.struct("min_date", "max_date"), "seq").alias("dates")
    months = commits(spark, state_dir).filter(F.col("year").isNotNull()).groupBy(*MONTH).agg(dates)
    bounds = months.agg(F.min("dates.min_date").alias("min_date"), F.max("dates.max_date").alias("max_date"))
    return date_dimension(date_spine(bounds))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    """One of each set of equal lines, each month's together in up to :data:`SHARES` tasks.

    Equal lines share a month and an invoice number, so one shuffle serves
    both the comparison and the month folders written after it.
    """
    share = F.pmod(F.xxhash64(FEED_ROLES.invoice), F.lit(SHARES)).alias("share")
    return lines.select(*CLEAN_COLUMNS, *MONTH, share).repartition(*MONTH, "share").distinct().select(*CLEAN_COLUMNS)


def take_delivery(
    raw: DataFrame, state_dir: str, margin: float = DEFAULT_MARGIN, choice: plan.DateChoice | None = None
) -> int:
    """Take in every file of ``raw`` that is new or differs from its last version; returns how many.

    Each file must be in ``raw`` as a whole. ``choice`` fixes the date layout
    of a new pipeline; without it the first delivery votes. The summaries can
    be read with :func:`invoicelab.jobs.incremental.summary_table`.
    """
    spark = raw.sparkSession
    version = uuid.uuid4().hex
    known = current_files(spark, state_dir)
    listed = f"{state_dir}/processed_files/version={version}"
    write_parquet(fingerprints(raw).join(known, ["source_file", "records", "content"], "left_anti"), listed)
    files = read_state(spark, f"{state_dir}/processed_files", FILES_SCHEMA).filter(F.col("version") == version)
    taken = files.count()
    if not taken:
        return 0
    changed = raw.join(files, "source_file", "left_semi")
    choice, _ = settings(spark, state_dir, changed, choice)
    # Files land day by day, so each task has lines of few months already.
    write_parquet(_lines_of_files(changed, choice), f"{state_dir}/file_lines/version={version}", MONTH, True)

    lines = _file_lines(spark, state_dir)
    replaced = known.join(files, "source_file", "left_semi").select("version", "source_file")
    arrived = files.select("version", "source_file")
    months = lines.join(replaced.unionByName(arrived), ["version", "source_file"], "left_semi").select(*MONTH)
    write_parquet(months.distinct(), f"{state_dir}/touched/version={version}")
    # The condition holds for every row; it lets this small table prune the months to be read.
    touched = spark.read.schema("year bigint, month bigint").parquet(f"{state_dir}/touched/version={version}")
    touched = touched.filter(F.col("month") > 0)

    current = known.join(files, "source_file", "left_anti").select("version", "source_file").unionByName(arrived)
    kept = lines.join(touched, list(MONTH), "left_semi").join(current, ["version", "source_file"], "left_semi")
    measured = with_line_measures(_distinct_lines(kept), FEED_ROLES, margin)
    write_parquet(measured, f"{state_dir}/cleaned_data/version={version}", MONTH, True)

    written = _fact_months(spark, state_dir).filter(F.col("version") == version)
    for name in reports.REPORT_NAMES:
        write_parquet(getattr(reports, name)(written, FEED_ROLES), f"{state_dir}/{name}/version={version}")
    # A month that lost all its lines is committed too, without dates, so its old lines are no longer read.
    parts = touched.join(date_bounds(written, FEED_ROLES.date, MONTH), list(MONTH), "left")
    commit(parts.select(*MONTH, F.lit(0).alias("bucket"), "min_date", "max_date"), state_dir, version, "delivery")
    return taken
