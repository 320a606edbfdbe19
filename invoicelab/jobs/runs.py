"""Whole runs of the feed job that write their outputs, and checks over them.

A run cleans and enriches the feed, writes the fact table, then computes the
reports from the *written* fact table. Reading the written table back cuts
the lineage: the reports do not recompute the cleaning, and a lost executor
costs a re-read of Parquet, not a re-run of the whole job.

Outputs live in the cluster's shared folder (see
:func:`invoicelab.session.output_dir`) unless a folder is given. Every write
replaces what the same run left before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from invoicelab.jobs.feed import read_feed
from invoicelab.jobs.ledger import ledger_measured
from invoicelab.operators import cleaning
from invoicelab.operators.calendar import calendar
from invoicelab.operators.enrichment import DEFAULT_MARGIN, enrich
from invoicelab.operators.reports import (
    sort_nulls_last,
    summary_by_category,
    summary_by_region,
    summary_monthly_totals,
)
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES, Roles
from invoicelab.session import output_dir
from invoicelab.sinks.files import read_csv, write_csv, write_parquet
from invoicelab.sources.feed import CLEAN_COLUMNS

FACT = "cleaned_data"
AUDIT = "cleaning_audit"
QUARANTINE = "rejected_lines"
TYPED = "typed_lines"
REPEATED = "repeated_lines"
# Up to so many hashes of repeated lines are sent to every task (8 bytes each),
# which spares the lines beside them a shuffle with all their text.
MOST_SENT_HASHES = 4_000_000
REPORT_KEYS: dict[str, list[str]] = {
    "summary_by_region": ["country", "year", "month"],
    "summary_by_category": ["category", "year", "month"],
    "summary_monthly_totals": ["year", "month"],
    "date_dimension": ["date"],
}
# Relative tolerance when comparing revenue sums added up in different orders.
REVENUE_TOLERANCE = 1e-9


def reports_of(fact: DataFrame, roles: Roles = FEED_ROLES, exact: bool = False) -> dict[str, DataFrame | None]:
    """Every report over a fact table, in written order; None where it does not apply."""
    region = summary_by_region(fact, roles, exact=exact)
    out: dict[str, DataFrame | None] = {
        "summary_by_region": region,
        "summary_by_category": summary_by_category(fact, roles, exact=exact),
        "summary_monthly_totals": summary_monthly_totals(fact, roles, exact=exact),
        "date_dimension": calendar(fact, roles.date) if roles.date else None,
    }
    return {
        name: (sort_nulls_last(df, REPORT_KEYS[name]) if df is not None else None)
        for name, df in out.items()
    }


def _typed_once(raw: DataFrame, out_dir: str) -> DataFrame:
    """The feed's typed lines beside their raw text, written and read back."""
    write_parquet(plan.lines_beside_raw(raw), f"{out_dir}/{TYPED}")
    return raw.sparkSession.read.parquet(f"{out_dir}/{TYPED}")


def _fact_of(lines: DataFrame, margin: float, exact: bool = False) -> DataFrame:
    return enrich(cleaning.clean(lines, FEED_ROLES, list(CLEAN_COLUMNS)), FEED_ROLES, margin, exact=exact)


def _write_rejected(lines: DataFrame, out_dir: str) -> None:
    """Write the quarantine of typed lines, after the list of those that occur more than once."""
    write_parquet(cleaning.repeated_lines(lines, FEED_ROLES, list(CLEAN_COLUMNS)), f"{out_dir}/{REPEATED}")
    repeated = lines.sparkSession.read.parquet(f"{out_dir}/{REPEATED}")
    if repeated.count() <= MOST_SENT_HASHES:
        repeated = F.broadcast(repeated)
    write_parquet(plan.rejected_of(lines, repeated), f"{out_dir}/{QUARANTINE}")


def run_feed(
    raw: DataFrame, out_dir: str, margin: float = DEFAULT_MARGIN, fmt: str = "parquet", exact: bool = False
) -> dict[str, tuple[str, StructType]]:
    """Clean, enrich and report one feed into ``out_dir``; return what was written.

    The feed is read twice: for the date vote and to type its lines, which are
    kept in the table ``typed_lines``. All else comes from there: the tables of
    :func:`write_run`, the cleaning counts and the rejected lines, each
    replacing earlier output. With ``exact``, sums and means equal those of an
    incremental or streaming run over the same lines to the last digit.
    """
    lines = _typed_once(raw, out_dir)
    written = write_run(_fact_of(lines, margin, exact), FEED_ROLES, out_dir, fmt, exact)
    path, schema = written[FACT]
    fact = read_output(raw.sparkSession, path, fmt, schema)
    write_parquet(cleaning.audit_beside(lines, fact, FEED_ROLES), f"{out_dir}/{AUDIT}")
    _write_rejected(lines, out_dir)
    return written


def write_run(
    enriched: DataFrame, roles: Roles, out_dir: str, fmt: str = "parquet", exact: bool = False
) -> dict[str, tuple[str, StructType]]:
    """Write a fact table and its reports; return each written table's folder and schema.

    The reports are the three summaries (by country only with a country role)
    and, when any line has a date, the calendar. The table ``reports`` lists
    every report and whether it was written. ``fmt`` is ``parquet`` or ``csv``.
    """
    spark = enriched.sparkSession
    written: dict[str, tuple[str, StructType]] = {}
    write = write_csv if fmt == "csv" else write_parquet

    fact_path = f"{out_dir}/{FACT}"
    write(enriched, fact_path)
    written[FACT] = (fact_path, enriched.schema)
    fact = read_output(spark, fact_path, fmt, enriched.schema)

    any_rows = not fact.isEmpty()
    for name, report in reports_of(fact, roles, exact).items():
        if report is None:
            continue
        path = f"{out_dir}/{name}"
        write(report, path)
        if name == "date_dimension" and not any_rows:
            continue  # an empty calendar only replaces that of an earlier run
        written[name] = (path, report.schema)
    listed = [(name, name in written) for name in (FACT, *REPORT_KEYS)]
    write_parquet(spark.createDataFrame(listed, "report string, written boolean"), f"{out_dir}/reports")
    return written


def read_output(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Read back a table written by :func:`run_feed`."""
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.parquet(path)


def read_written(spark: SparkSession, written: dict[str, tuple[str, StructType]], fmt: str) -> dict[str, DataFrame]:
    """Every table :func:`run_feed` wrote, read back, by report name."""
    return {name: read_output(spark, path, fmt, schema) for name, (path, schema) in written.items()}


# -- registered runs -------------------------------------------------------------


def sales_etl_run(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """The full run over the raw feed; returns the written fact table read back."""
    out = output_dir(spark, "sales_etl_run", tables_dir)
    written = run_feed(read_feed(spark, tables_dir), out, margin)
    return spark.read.parquet(written[FACT][0])


def rejected_lines(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table and, beside it, every raw row that cleaning removes; return those rows."""
    out = output_dir(spark, "rejected_lines", tables_dir)
    lines = _typed_once(read_feed(spark, tables_dir), out)
    write_parquet(_fact_of(lines, margin), f"{out}/{FACT}")
    _write_rejected(lines, out)
    return spark.read.parquet(f"{out}/{QUARANTINE}")


def write_cleaned(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table as CSV (replacing earlier output) and read it back typed."""
    out = output_dir(spark, "write_cleaned", tables_dir)
    path = f"{out}/{FACT}"
    fact = plan.enrich_sales(read_feed(spark, tables_dir), margin)
    write_csv(fact, path)
    return read_csv(spark, path, fact.schema)


def write_parquet_fact(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table as Parquet in year/month folders and read it back.

    Year and month come back from the folder names; they are cast to the fact
    table's types and the columns put back in fact-table order.
    """
    out = output_dir(spark, "write_parquet", tables_dir)
    path = f"{out}/{FACT}"
    fact = plan.enrich_sales(read_feed(spark, tables_dir), margin)
    write_parquet(fact, path, partition_by=("year", "month"))
    back = spark.read.parquet(path)
    types = {f.name: f.dataType for f in fact.schema.fields}
    return back.select(*[F.col(c).cast(types[c]).alias(c) for c in fact.columns])


def write_reports(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table and every report that applies as CSV; one row per table written."""
    out = output_dir(spark, "write_reports", tables_dir)
    written = run_feed(read_feed(spark, tables_dir), out, margin, fmt="csv")
    counts = [(name, df.count()) for name, df in read_written(spark, written, "csv").items()]
    return spark.createDataFrame(counts, "report string, rows bigint")


def _agrees(a: Column, b: Column) -> Column:
    """Equal within :data:`REVENUE_TOLERANCE` relative to the larger magnitude."""
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.coalesce((a == b) | (F.abs(a - b) <= F.lit(REVENUE_TOLERANCE) * scale), F.lit(False))


def reconcile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact month: revenue in the fact table and in each summary, calendar days, agreement."""
    fact = tables[FACT].groupBy("year", "month").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("fact_revenue")
    )

    def summed(name: str, alias: str) -> DataFrame:
        df = tables.get(name)
        if df is None:
            return fact.select("year", "month", F.lit(None).cast("double").alias(alias)).limit(0)
        return df.groupBy("year", "month").agg(F.sum("total_revenue").alias(alias))

    days = tables.get("date_dimension")
    cal = (
        days.groupBy(F.col("year").cast("bigint").alias("year"), F.col("month").cast("bigint").alias("month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("calendar_days"))
        if days is not None
        else fact.select("year", "month", F.lit(0).cast("bigint").alias("calendar_days")).limit(0)
    )
    keys = ["year", "month"]
    joined = (
        fact.join(summed("summary_by_region", "region_revenue"), keys, "left")
        .join(summed("summary_by_category", "category_revenue"), keys, "left")
        .join(summed("summary_monthly_totals", "monthly_revenue"), keys, "left")
        .join(cal, keys, "left")
    )
    fr = F.col("fact_revenue")
    return joined.select(
        "year",
        "month",
        "fact_revenue",
        "region_revenue",
        "category_revenue",
        "monthly_revenue",
        F.coalesce("calendar_days", F.lit(0)).cast("bigint").alias("calendar_days"),
        (
            _agrees(F.col("region_revenue"), fr)
            & _agrees(F.col("category_revenue"), fr)
            & _agrees(F.col("monthly_revenue"), fr)
        ).alias("matches"),
    )


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full job, then check its written outputs agree on revenue per month."""
    out = output_dir(spark, "revenue_reconciliation", tables_dir)
    written = run_feed(read_feed(spark, tables_dir), out)
    return reconcile(read_written(spark, written, "parquet"))


# -- both feeds ------------------------------------------------------------------


def combined_monthly_totals(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Monthly totals per source (feed, ledger) and over both together (source ``all``).

    The two fact tables are stacked without deduplication between them (only
    their per-line columns are needed, so the per-customer means are not
    computed). One
    grouping-sets aggregation computes the per-source and the combined rows in
    a single pass; exact distinct customers are planned by Spark as a second,
    map-side combined aggregation level.
    """
    feed = plan.measured_sales(read_feed(spark, tables_dir), margin).select(
        F.lit("feed").alias("source"), "year", "month", "total_price", "quantity",
        F.col("customerid").alias("customer"),
    )
    ledger = ledger_measured(spark, tables_dir, margin).select(
        F.lit("ledger").alias("source"), "year", "month", "total_price", "quantity",
        F.col("customer_id").alias("customer"),
    )
    both = feed.unionByName(ledger)
    grouped = both.groupingSets([["year", "month", "source"], ["year", "month"]], "year", "month", "source").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_revenue"),
        F.sum("quantity").alias("items_sold"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("customer").cast("bigint").alias("unique_customers"),
        F.grouping("source").alias("_all"),
    )
    return grouped.select(
        "year",
        "month",
        F.when(F.col("_all") == 1, F.lit("all")).otherwise(F.col("source")).alias("source"),
        "total_revenue",
        "items_sold",
        "lines",
        "unique_customers",
    )
