"""Daily incremental run over the landed feed: take new files, add their lines, renew the figures they touch.

State lives in one folder per pipeline and is only ever added to. Each run
writes its tables under a version of its own:

* ``cleaned_data``: the cleaned lines that the run added, with their own
  measures, in folders by version, year, month and bucket. A line's bucket is a
  hash of its invoice number: equal lines share a bucket, while the lines of a
  hot customer, and those of all anonymous sales, spread over every bucket of
  the month;
* ``customer_totals``: sums per customer, country and category of each bucket,
  in folders by version, year and month. They are a small fraction of the
  lines, and means and distinct customers are worked out from them. The sums
  are exact, so figures do not depend on how lines were dealt to runs;
* ``summary_by_region``, ``summary_by_category``, ``summary_monthly_totals``:
  the summaries of each month the run changed;
* ``processed_files``: the landing files the run found, and which of them were
  due and taken. The next run looks only at lines that arrived since.

The last step of a run appends one small file to ``commits``. It names the
run's version, the buckets it added lines to and the dates of these lines.
Readers take the lines of all commits, and each bucket's totals and each month's
summaries from the newest commit that names it, so a run counts as a whole or
not at all. One stopped at any point leaves only files that nobody reads, and
the next run takes its files again; :func:`unread_versions` lists such files.
Nothing is overwritten, so readers are never disturbed.

One run at a time may write to a pipeline.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from invoicelab.functions.dates import time_literal
from invoicelab.jobs.feed import read_feed
from invoicelab.jobs.runs import MOST_SENT_HASHES
from invoicelab.operators import cleaning
from invoicelab.operators.calendar import date_dimension, date_spine
from invoicelab.operators.enrichment import DEFAULT_MARGIN, DERIVED_COLUMNS, with_line_measures
from invoicelab.operators.exact_sums import PARTS_TYPE, merged_parts, merged_sum, partial_sum
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.session import output_dir
from invoicelab.sinks.files import append_parquet, write_parquet
from invoicelab.sources.feed import CLEAN_COLUMNS
from invoicelab.sources.landing import FEED_SCHEMA

MONTH = ("year", "month")
PARTS = ("year", "month", "bucket")
# Buckets per month: a late line is compared with one bucket of its month. More buckets
# make that unit smaller but give each month more folders. A new pipeline takes
# the number from the session setting below (else the default) and keeps it.
BUCKETS = 4
BUCKETS_SETTING = "spark.invoicelab.buckets"

# How long after its arrival time a landing file may take to become readable.
ARRIVAL_DELAY = timedelta(days=1)

FILES_SCHEMA = "version string, source_file string, first timestamp_ntz, last timestamp_ntz, due boolean"
COMMITS_SCHEMA = (
    "seq bigint, version string, source string, year bigint, month bigint, bucket int, "
    "min_date timestamp_ntz, max_date timestamp_ntz"
)
SETTINGS_SCHEMA = "dayfirst boolean, layout string, buckets int"
TOTALS_SCHEMA = (
    "version string, year bigint, month bigint, bucket int, country string, category string, customerid bigint, "
    f"revenue {PARTS_TYPE}, price_sum {PARTS_TYPE}, margin_sum {PARTS_TYPE}, margin_n bigint, items {PARTS_TYPE}, "
    "lines bigint"
)
SUMMARY_SCHEMAS: dict[str, str] = {
    "summary_by_region": "country string, year bigint, month bigint, total_revenue double, avg_unit_price double, "
    "items_sold double, unique_customers bigint",
    "summary_by_category": "category string, year bigint, month bigint, total_revenue double, avg_margin double, "
    "items_sold double",
    "summary_monthly_totals": "year bigint, month bigint, total_revenue double, avg_order_value double, "
    "items_sold double, unique_customers bigint",
}


def read_state(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A table of the pipeline's state; empty while nothing has been written to it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if found else spark.createDataFrame([], schema)


def _versioned(schema: str) -> str:
    return f"version string, {schema}"


# -- what is current ---------------------------------------------------------------


def commits(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every finished run: one row for itself, and one per bucket it added lines to.

    The condition on ``seq`` holds for every row. It tells the optimizer that
    this small table selects, so joins with it prune the folders to be read.
    """
    return read_state(spark, f"{state_dir}/commits", COMMITS_SCHEMA).filter(F.col("seq") > 0)


def newest_versions(spark: SparkSession, state_dir: str, keys: tuple[str, ...]) -> DataFrame:
    """The version in which each bucket (or month) was last written."""
    parts = commits(spark, state_dir).filter(F.col("year").isNotNull())
    return parts.groupBy(*keys).agg(F.max_by("version", "seq").alias("version"))


def is_committed(spark: SparkSession, state_dir: str, source: str) -> bool:
    """Whether a run over ``source`` has finished."""
    return not commits(spark, state_dir).filter(F.col("source") == source).isEmpty()


def _lines_schema(spark: SparkSession) -> StructType:
    empty = plan.measured_sales(spark.createDataFrame([], FEED_SCHEMA), DEFAULT_MARGIN, plan.DateChoice(False, None))
    return empty.schema.add("line_hash", "long").add("version", "string").add("bucket", "integer")


def _committed_parts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The buckets that each finished run added lines to."""
    return commits(spark, state_dir).filter(F.col("year").isNotNull()).select("version", *PARTS)


def _current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    lines = read_state(spark, f"{state_dir}/cleaned_data", _lines_schema(spark))
    return lines.join(_committed_parts(spark, state_dir), ["version", *PARTS], "left_semi")


def _current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    totals = read_state(spark, f"{state_dir}/customer_totals", TOTALS_SCHEMA)
    return totals.join(newest_versions(spark, state_dir, PARTS), ["version", *PARTS], "left_semi")


def totals_beside(spark: SparkSession, state_dir: str, touched: DataFrame) -> DataFrame:
    """Current totals of the other buckets in the months of ``touched``; folders of other months are not read."""
    months = touched.select(*MONTH).distinct()
    totals = _current_totals(spark, state_dir).join(months, list(MONTH), "left_semi")
    return totals.join(touched, list(PARTS), "left_anti")


def fact_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The pipeline's current fact table, in fact-table column order and types."""
    keys = [FEED_ROLES.customer, *MONTH]
    means = _current_totals(spark, state_dir).groupBy(*keys).agg(
        F.try_divide(merged_sum("revenue"), F.sum("lines")).alias("revenue_per_customer")
    )
    lines = _current_lines(spark, state_dir)
    same = [lines[k].eqNullSafe(means[k]) for k in keys]
    joined = lines.join(means, same, "left").select(lines["*"], means["revenue_per_customer"])
    return joined.select(*CLEAN_COLUMNS, *DERIVED_COLUMNS)


def summary_table(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """One of the pipeline's summaries, each month as last written."""
    rows = read_state(spark, f"{state_dir}/{name}", _versioned(SUMMARY_SCHEMAS[name]))
    return rows.join(newest_versions(spark, state_dir, MONTH), ["version", *MONTH], "left_semi").select(
        *[c for c in rows.columns if c != "version"]
    )


def calendar_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The calendar over the fact table's whole date range.

    Lines are only ever added, so the range is that of all commits.
    """
    bounds = commits(spark, state_dir).agg(F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))
    return date_dimension(date_spine(bounds))


def unread_versions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Folders of the fact table (version, year, month, bucket) that stopped runs left and nobody reads."""
    lines = read_state(spark, f"{state_dir}/cleaned_data", _lines_schema(spark))
    written = lines.select("version", *PARTS).distinct()
    return written.join(_committed_parts(spark, state_dir), ["version", *PARTS], "left_anti")


# -- writing -----------------------------------------------------------------------


def settings(
    spark: SparkSession, state_dir: str, raw: DataFrame | None = None, choice: plan.DateChoice | None = None
) -> tuple[plan.DateChoice, int]:
    """The pipeline's date layout and bucket count: fixed by its first run, then read back.

    The first run takes ``choice``, or votes over the dates of ``raw``.
    """
    path = f"{state_dir}/settings"
    row = read_state(spark, path, SETTINGS_SCHEMA).first()
    if row is None:
        choice = choice or plan.choose_date_layout(raw)
        row = (choice.dayfirst, choice.layout, int(spark.conf.get(BUCKETS_SETTING, str(BUCKETS))))
        write_parquet(spark.createDataFrame([row], SETTINGS_SCHEMA).coalesce(1), path)
    return plan.DateChoice(row[0], row[1]), row[2]


def _totals_of(lines: DataFrame) -> DataFrame:
    r = FEED_ROLES
    return lines.groupBy(*PARTS, r.country, "category", r.customer).agg(
        partial_sum("total_price").alias("revenue"),
        partial_sum(r.price).alias("price_sum"),
        partial_sum("profit_margin").alias("margin_sum"),
        F.count("profit_margin").alias("margin_n"),
        partial_sum(r.quantity).alias("items"),
        F.count(F.lit(1)).alias("lines"),
    )


def _added_up(totals: DataFrame) -> DataFrame:
    """One row per bucket, customer, country and category from several totals of them."""
    counts = ("margin_n", "lines")
    sums = [c for c in totals.columns if c in ("revenue", "price_sum", "margin_sum", "items")]
    keys = [c for c in totals.columns if c not in (*counts, *sums)]
    return totals.groupBy(*keys).agg(
        *[merged_parts(c).alias(c) for c in sums], *[F.sum(c).alias(c) for c in counts]
    )


def _summaries_of(totals: DataFrame) -> dict[str, DataFrame]:
    """The three summaries, with the columns of :data:`SUMMARY_SCHEMAS`, from customer totals."""
    revenue = merged_sum("revenue").alias("total_revenue")
    items = merged_sum("items").alias("items_sold")
    customers = F.count_distinct(FEED_ROLES.customer).alias("unique_customers")

    def mean(total: str, count: str, name: str):
        return F.try_divide(merged_sum(total), F.sum(count)).alias(name)

    return {
        "summary_by_region": totals.groupBy("country", *MONTH).agg(
            revenue, mean("price_sum", "lines", "avg_unit_price"), items, customers
        ),
        "summary_by_category": totals.groupBy("category", *MONTH).agg(
            revenue, mean("margin_sum", "margin_n", "avg_margin"), items
        ),
        "summary_monthly_totals": totals.groupBy(*MONTH).agg(
            revenue, mean("revenue", "lines", "avg_order_value"), items, customers
        ),
    }


def store_arrivals(typed: DataFrame, state_dir: str, version: str, buckets: int, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write a run's typed lines with their own measures and ``reason``, the row rule they fail; the written table.

    Lines are typed and judged once, here; the run's counts and the merge read the result.
    """
    path = f"{state_dir}/arrivals/version={version}"
    bucket = F.pmod(F.xxhash64(FEED_ROLES.invoice), F.lit(buckets)).cast("int")
    judged = typed.withColumn("reason", cleaning.rejection_reason(FEED_ROLES))
    arrivals = with_line_measures(judged, FEED_ROLES, margin).withColumns(
        {"line_hash": F.xxhash64(*CLEAN_COLUMNS), "bucket": bucket}
    )
    write_parquet(arrivals, path)
    return typed.sparkSession.read.schema(arrivals.schema).parquet(path)


@contextmanager
def lines_to_add(fresh: DataFrame, current: DataFrame) -> Iterator[DataFrame]:
    """Those of ``fresh`` that are not in ``current``, one of each set of equal ones.

    Most lines occur once. Their hash shows it, so only lines that share a hash
    with another one are compared by their text.
    """
    hashes = fresh.select("line_hash").unionByName(current.select("line_hash"))
    shared = hashes.groupBy("line_hash").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("line_hash").persist()
    try:
        sent = F.broadcast(shared) if shared.count() <= MOST_SENT_HASHES else shared
        # Only these two depend on the margin of the run that brought the line; the
        # others follow from its cleaned columns and can be keys beside them.
        of_run = ("profit", "profit_margin")
        keys = [c for c in fresh.columns if c not in of_run]
        distinct = fresh.join(sent, "line_hash", "left_semi").groupBy(*keys).agg(*[F.first(c).alias(c) for c in of_run])
        columns = ["line_hash", *CLEAN_COLUMNS]
        known = current.join(sent, "line_hash", "left_semi").select(*columns)
        same = [distinct[c].eqNullSafe(known[c]) for c in columns]
        yield fresh.join(sent, "line_hash", "left_anti").unionByName(distinct.join(known, same, "left_anti"))
    finally:
        shared.unpersist()


def merge_arrivals(arrivals: DataFrame, state_dir: str, version: str, source: str) -> None:
    """Merge the valid lines of :func:`store_arrivals` into the pipeline and commit them as one version.

    Lines that the pipeline does not have yet are added to their buckets. The
    customer totals of these buckets are written anew, then the summaries of
    the months concerned.
    """
    spark = arrivals.sparkSession
    fresh = arrivals.filter(F.col("reason").isNull()).drop("reason")

    # The list of buckets is written first: it is then a small table whose join
    # prunes the folders of current lines.
    write_parquet(fresh.select(*PARTS).distinct(), f"{state_dir}/touched/version={version}")
    touched = spark.read.schema("year bigint, month bigint, bucket int").parquet(
        f"{state_dir}/touched/version={version}"
    ).filter(F.col("bucket") >= 0)

    with lines_to_add(fresh, _current_lines(spark, state_dir).join(touched, list(PARTS), "left_semi")) as added:
        write_parquet(added, f"{state_dir}/cleaned_data/version={version}", PARTS)
    added = read_state(spark, f"{state_dir}/cleaned_data", _lines_schema(spark)).filter(F.col("version") == version)
    before = _current_totals(spark, state_dir).join(touched, list(PARTS), "left_semi").drop("version")
    write_parquet(_added_up(before.unionByName(_totals_of(added))), f"{state_dir}/customer_totals/version={version}", MONTH)
    new_totals = read_state(spark, f"{state_dir}/customer_totals", TOTALS_SCHEMA).filter(F.col("version") == version)

    months = totals_beside(spark, state_dir, touched).unionByName(new_totals)
    for name, summary in _summaries_of(months).items():
        write_parquet(summary, f"{state_dir}/{name}/version={version}")

    date = F.col(FEED_ROLES.date)
    parts = added.groupBy(*PARTS).agg(F.min(date).alias("min_date"), F.max(date).alias("max_date"))
    commit(parts, state_dir, version, source)


def commit(parts: DataFrame, state_dir: str, version: str, source: str) -> None:
    """Make a version current, with all its buckets at once: one new file in ``commits``."""
    spark = parts.sparkSession
    seq = (commits(spark, state_dir).agg(F.max("seq")).first()[0] or 0) + 1
    run = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in parts.schema])
    rows = run.unionByName(parts).select(
        F.lit(seq).cast("bigint").alias("seq"), F.lit(version).alias("version"), F.lit(source).alias("source"), "*"
    )
    # At most one row per month and bucket; a single file appears whole or not at all.
    append_parquet(rows.repartition(1), f"{state_dir}/commits")


def found_files(spark: SparkSession, state_dir: str) -> DataFrame:
    """The landing files that each run found, stopped runs included; the due ones were to be taken."""
    return read_state(spark, f"{state_dir}/processed_files", FILES_SCHEMA)


def arrived_from(spark: SparkSession, state_dir: str) -> datetime | None:
    """The earliest arrival time that a file not yet taken can have; None before the first run.

    The last run took every file that had landed by then, except those it left
    for later, so only its own list is read.
    """
    runs = commits(spark, state_dir).filter((F.col("source") == "files") & F.col("year").isNull())
    version = runs.agg(F.max_by("version", "seq")).first()[0]
    if version is None:
        return None
    taken, left = F.max(F.when(F.col("due"), F.col("last"))), F.min(F.when(~F.col("due"), F.col("first")))
    return found_files(spark, state_dir).filter(F.col("version") == version).agg(F.least(taken, left)).first()[0] - ARRIVAL_DELAY


def new_files(raw: DataFrame, state_dir: str, since: datetime | None = None) -> DataFrame:
    """Files not taken by any finished run, with their first and last arrival time.

    ``since`` leaves out lines, and finished files, that arrived earlier; the
    condition reaches the scan of both tables.
    """
    spark = raw.sparkSession
    taken = found_files(spark, state_dir).filter("due")
    if since is not None:
        raw = raw.filter(F.col("received_at") >= time_literal(since))
        taken = taken.filter(F.col("last") >= time_literal(since))
    landed = raw.groupBy("source_file").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    taken = taken.join(commits(spark, state_dir).select("version").distinct(), "version", "left_semi")
    return landed.join(taken, "source_file", "left_anti")


def run_once(
    raw: DataFrame,
    state_dir: str,
    landed_until: datetime | None = None,
    margin: float = DEFAULT_MARGIN,
    choice: plan.DateChoice | None = None,
    all_arrivals: bool = False,
) -> int:
    """One incremental run over the feed ``raw``; returns how many files it took.

    ``landed_until`` limits the run to files received at or before that time
    (None: everything landed so far). ``choice`` fixes the date layout of a new
    pipeline; without it the first run's files vote.

    A run looks only at lines that arrived since the last one, less
    :data:`ARRIVAL_DELAY`. A file that became readable later than that is found
    with ``all_arrivals``, which looks at the whole feed.
    """
    spark = raw.sparkSession
    version = uuid.uuid4().hex
    since = None if all_arrivals else arrived_from(spark, state_dir)
    # The list is written, not collected: it can be long, and the commit must
    # stand for exactly the files this run took.
    files_path = f"{state_dir}/processed_files/version={version}"
    due = F.lit(True) if landed_until is None else F.col("last") <= time_literal(landed_until)
    write_parquet(new_files(raw, state_dir, since).withColumn("due", due), files_path)
    files = spark.read.parquet(files_path).filter("due")
    span = files.agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last")).first()
    if not span["n"]:
        return 0
    # The range of arrival times reaches the scan; the join then picks the exact files.
    arrived = raw.filter(F.col("received_at").between(time_literal(span["first"]), time_literal(span["last"])))
    new_raw = arrived.join(files.select("source_file"), "source_file", "left_semi")
    choice, buckets = settings(spark, state_dir, new_raw, choice)
    arrivals = store_arrivals(plan.typed_lines(plan.spread(new_raw), choice), state_dir, version, buckets, margin)
    merge_arrivals(arrivals, state_dir, version, "files")
    return span["n"]


def landing_cutoffs(raw: DataFrame, runs: int) -> list:
    """``runs - 1`` evenly spaced arrival times between the first and last landing, then None.

    One small aggregate; the cut-offs split the feed into daily-style runs.
    """
    row = raw.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return [None]
    lo, hi = row["lo"], row["hi"]
    return [lo + (hi - lo) * k / runs for k in range(1, runs)] + [None]


def incremental_etl_run(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Feed the landed files to a new pipeline in ``runs`` arrival-ordered runs; its fact table.

    Each call starts a new pipeline folder, so the result is the state after
    the whole table has landed, whatever the split.
    """
    state = f"{output_dir(spark, 'incremental_etl_run', tables_dir)}/{uuid.uuid4().hex}"
    raw = read_feed(spark, tables_dir)
    choice = plan.choose_date_layout(raw)
    for cutoff in landing_cutoffs(raw, runs):
        run_once(raw, state, cutoff, choice=choice)
    return fact_table(spark, state)
