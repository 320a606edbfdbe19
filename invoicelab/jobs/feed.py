"""Jobs over the landed invoice-line feed (table ``invoice_lines``).

Each function takes a Spark session and the folder that holds the tables and
returns a lazy DataFrame. The feed's date layout is decided once per call by
the date vote (a small top-k job); everything else is planned as one query so
Catalyst can prune columns and merge projections down to the Parquet scan.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelab.operators import cleaning
from invoicelab.operators.calendar import calendar, date_bounds, date_spine, join_calendar
from invoicelab.operators.enrichment import (
    DEFAULT_MARGIN,
    profit,
    profit_margin,
    total_price,
    year_month,
)
from invoicelab.operators.enrichment import with_revenue_per_customer as add_customer_mean
from invoicelab.operators.reports import (
    customer_month_revenue,
    sort_nulls_last,
    summary_by_category,
    summary_by_region,
    summary_monthly_totals,
)
from invoicelab.functions.category import stock_category
from invoicelab.functions.numbers import to_customer_id, to_number
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.session import read_table
from invoicelab.sources.feed import CLEAN_COLUMNS, FIELDS, LINEAGE, repair_text, with_null_tokens

FEED_TABLE = "invoice_lines"


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed table."""
    return read_table(spark, tables_dir, FEED_TABLE)


# -- text repair and typing ---------------------------------------------------


def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value tokens in the eight text fields become null."""
    raw = read_feed(spark, tables_dir)
    return with_null_tokens(raw).select(*LINEAGE, *FIELDS)


def trim_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null tokens, then Unicode white space trimmed from both ends of each field."""
    raw = read_feed(spark, tables_dir)
    return repair_text(raw).select(*LINEAGE, *FIELDS)


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and unit price as finite doubles; non-numbers are null."""
    fixed = repair_text(read_feed(spark, tables_dir))
    return fixed.select(
        *LINEAGE,
        to_number(F.col("Quantity")).alias("quantity"),
        to_number(F.col("UnitPrice")).alias("unitprice"),
    )


def coerce_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer id as a 64-bit integer when the text is an integral number."""
    fixed = repair_text(read_feed(spark, tables_dir))
    return fixed.select(*LINEAGE, to_customer_id(F.col("CustomerID")).alias("customerid"))


def date_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 non-null trimmed date strings in file order."""
    return plan.feed_date_sample(read_feed(spark, tables_dir))


def infer_dayfirst(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: how many sample dates each order reads, and whether day-first won."""
    return plan.feed_vote(read_feed(spark, tables_dir)).select("mdy_ok", "dmy_ok", "dayfirst")


def dayfirst_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same vote over different values from the whole feed, for feeds without a reliable file order."""
    return plan.feed_vote(read_feed(spark, tables_dir), by_value=True).select("mdy_ok", "dmy_ok", "dayfirst")


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row's trimmed date text and its timestamp in the voted layout."""
    return plan.parsed_dates(read_feed(spark, tables_dir))


# -- row rules ---------------------------------------------------------------


def _raw_filter(spark: SparkSession, tables_dir: str, rule, dated: bool = False) -> DataFrame:
    """Raw rows that pass one rule; only a rule on dates needs the date vote."""
    choice = None if dated else plan.DateChoice(False, None)
    return plan.raw_rows_where(read_feed(spark, tables_dir), rule, choice)


def drop_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose date parses in the voted layout."""
    return _raw_filter(spark, tables_dir, lambda r: ~cleaning.invalid_date(r), dated=True)


def drop_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose trimmed invoice number does not start with C or c."""
    return _raw_filter(spark, tables_dir, lambda r: ~cleaning.is_cancellation(r))


def keep_numeric_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose trimmed invoice number is all Unicode decimal digits."""
    return _raw_filter(spark, tables_dir, lambda r: ~cleaning.non_numeric_invoice(r))


def positive_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose quantity is a number above zero."""
    return _raw_filter(spark, tables_dir, lambda r: ~cleaning.non_positive(r.quantity))


def positive_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose unit price is a number above zero."""
    return _raw_filter(spark, tables_dir, lambda r: ~cleaning.non_positive(r.price))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed lines, before any row rule."""
    typed = plan.typed_lines(read_feed(spark, tables_dir))
    return cleaning.deduplicate(typed, list(CLEAN_COLUMNS))


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lines: typed, filtered, one row per distinct line."""
    return plan.clean_sales(read_feed(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts per cleaning rule; they add up to the raw row count."""
    return plan.cleaning_audit(read_feed(spark, tables_dir))


# -- derived columns ---------------------------------------------------------


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales(spark, tables_dir)


def with_total_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with quantity times unit price."""
    return _cleaned(spark, tables_dir).withColumn("total_price", total_price(FEED_ROLES))


def with_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with the calendar year and month of the invoice time."""
    return _cleaned(spark, tables_dir).withColumns(year_month(FEED_ROLES))


def with_stock_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with the category derived from the stock code."""
    return _cleaned(spark, tables_dir).withColumn("category", stock_category(F.col("stockcode")))


def with_profit(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Cleaned lines with revenue and profit at a flat margin."""
    df = with_total_price(spark, tables_dir)
    return df.withColumn("profit", profit(F.col("total_price"), margin))


def with_profit_margin(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Cleaned lines with revenue, profit and profit over revenue."""
    df = with_profit(spark, tables_dir, margin)
    return df.withColumn("profit_margin", profit_margin(F.col("profit"), F.col("total_price")))


def with_revenue_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with the customer's mean line value in the month."""
    df = with_year_month(spark, tables_dir)
    df = df.select(*CLEAN_COLUMNS, total_price(FEED_ROLES).alias("total_price"), "year", "month")
    return add_customer_mean(df, FEED_ROLES)


def with_revenue_per_customer_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with the customer's mean line value over all time."""
    df = with_total_price(spark, tables_dir)
    return add_customer_mean(df, replace(FEED_ROLES, date=None))


def enrich_sales(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """The fact table: cleaned lines and all seven derived columns."""
    return plan.enrich_sales(read_feed(spark, tables_dir), margin)


# -- reports -------------------------------------------------------------------


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with per-line measures: all the summaries need."""
    return plan.measured_sales(read_feed(spark, tables_dir))


def region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, mean price, units and distinct customers per country."""
    return summary_by_region(_measured(spark, tables_dir), FEED_ROLES)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, mean margin and units per stock category."""
    return summary_by_category(_measured(spark, tables_dir), FEED_ROLES)


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, mean line value, units and distinct customers, in time order."""
    totals = summary_monthly_totals(_measured(spark, tables_dir), FEED_ROLES)
    return sort_nulls_last(totals, ["year", "month"])


def customer_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and month: lines, revenue and mean line value."""
    return customer_month_revenue(_measured(spark, tables_dir), FEED_ROLES)


def sorted_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three summaries stacked in written order, numbered per report.

    One grouping-sets aggregation computes the revenue of all three summaries
    in a single pass over the fact table (one scan, one shuffle) instead of
    three. The summaries have one row per group and month, so they are small
    next to the fact table; the numbering window is partitioned by report over
    them.
    """
    fact = _measured(spark, tables_dir)
    sets = [["country", "year", "month"], ["category", "year", "month"], ["year", "month"]]
    grouped = fact.groupingSets(sets, "country", "category", "year", "month").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_revenue"),
        F.grouping("country").alias("_no_country"),
        F.grouping("category").alias("_no_category"),
    )
    report = (
        F.when(F.col("_no_country") == 0, F.lit("summary_by_region"))
        .when(F.col("_no_category") == 0, F.lit("summary_by_category"))
        .otherwise(F.lit("summary_monthly_totals"))
    )
    group_value = (
        F.when(F.col("_no_country") == 0, F.col("country"))
        .when(F.col("_no_category") == 0, F.col("category"))
        .otherwise(F.lit(None).cast("string"))
    )
    stacked = grouped.select(
        report.alias("report"), group_value.alias("group_value"), "year", "month", "total_revenue"
    )
    order = Window.partitionBy("report").orderBy(
        F.asc_nulls_last("group_value"), F.asc_nulls_last("year"), F.asc_nulls_last("month")
    )
    return stacked.select(
        "report", F.row_number().over(order).cast("bigint").alias("seq"),
        "group_value", "year", "month", "total_revenue",
    )


# -- calendar ------------------------------------------------------------------


def _valid(spark: SparkSession, tables_dir: str, choice: plan.DateChoice | None = None) -> DataFrame:
    """Typed lines that pass every row rule, repeats kept.

    Deduplication cannot move the earliest or latest invoice time, so the
    calendar's bounds are taken here and skip the deduplicating shuffle.
    """
    raw = read_feed(spark, tables_dir)
    return cleaning.keep_valid(plan.typed_lines(raw, choice), FEED_ROLES)


def cleaned_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest invoice time of the cleaned lines."""
    return date_bounds(_valid(spark, tables_dir), "invoicedate")


def cleaned_date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last cleaned invoice date."""
    return date_spine(cleaned_date_bounds(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar table over the cleaned date range."""
    return calendar(_valid(spark, tables_dir), "invoicedate")


def calendar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines with the calendar attributes of their invoice day (one date vote for both sides)."""
    raw = read_feed(spark, tables_dir)
    choice = plan.choose_date_layout(raw)
    fact = plan.enrich_sales(raw, DEFAULT_MARGIN, choice)
    return join_calendar(fact, calendar(_valid(spark, tables_dir, choice), "invoicedate"), "invoicedate")
