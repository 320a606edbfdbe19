"""Questions a sales dashboard asks beyond the monthly summaries.

All jobs read the landed feed once and reduce it with map-side combined
aggregates. Windows run only over what is left then: a customer's months, or
one row per calendar month, so no task ever holds the lines of a hot customer.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelab.functions.category import stock_category
from invoicelab.jobs.feed import read_feed
from invoicelab.operators import cleaning
from invoicelab.operators.enrichment import DEFAULT_MARGIN, total_price, year_month
from invoicelab.operators.ranking import score_by_rank
from invoicelab.operators.reports import summary_monthly_totals
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.session import output_dir, shared_dir
from invoicelab.sinks.files import write_parquet
from invoicelab.sources.feed import CLEAN_COLUMNS


def _month_start(when: Column) -> Column:
    return F.trunc(when.cast("date"), "month")


def _month_number(day: Column) -> Column:
    return F.year(day).cast("bigint") * 12 + F.month(day)


def retention(lines: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: customers who bought, their share and revenue.

    ``lines`` are cleaned lines; those without a customer do not count.
    """
    known = lines.filter(F.col("customerid").isNotNull())
    months = known.groupBy("customerid", _month_start(F.col("invoicedate")).alias("bought")).agg(
        F.sum(total_price(FEED_ROLES)).alias("revenue")
    )
    cohort = F.min("bought").over(Window.partitionBy("customerid")).alias("cohort_month")
    since = (_month_number(F.col("bought")) - _month_number(F.col("cohort_month"))).alias("months_since")
    counts = (
        months.select("*", cohort)
        .groupBy("cohort_month", since)
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
        "revenue",
    )


def trend(totals: DataFrame) -> DataFrame:
    """Monthly totals compared with the month before and a year earlier, and the year to date.

    Months without sales between the first and the last are filled in with
    revenue 0, so a fixed number of rows back is a fixed number of months
    back. ``totals`` has one row per month with sales, which the range of
    valid dates bounds at about 7,000, so one ordered window may hold it.
    """
    in_time = Window.orderBy("first_day")
    sold = totals.select(F.make_date("year", "month", F.lit(1)).alias("first_day"), "total_revenue")
    until = F.coalesce(F.add_months(F.lead("first_day").over(in_time), -1), F.col("first_day"))
    days = F.sequence("first_day", "until", F.expr("interval 1 month"))
    filled = (
        sold.withColumn("until", until)
        .select(F.col("first_day").alias("sold_on"), "total_revenue", F.explode(days).alias("first_day"))
        .select(
            "first_day",
            F.when(F.col("first_day") == F.col("sold_on"), F.col("total_revenue")).otherwise(0.0).alias("total_revenue"),
            F.year("first_day").cast("bigint").alias("year"),
            F.month("first_day").cast("bigint").alias("month"),
        )
    )
    revenue = F.col("total_revenue")
    compared = filled.select(
        "year",
        "month",
        "total_revenue",
        F.lag("total_revenue", 1).over(in_time).alias("previous_revenue"),
        F.lag("total_revenue", 12).over(in_time).alias("year_ago_revenue"),
        F.sum("total_revenue").over(Window.partitionBy("year").orderBy("month")).alias("year_to_date"),
    )
    return compared.select(
        "year",
        "month",
        "total_revenue",
        "previous_revenue",
        F.try_divide(revenue, F.col("previous_revenue")).alias("month_ratio"),
        "year_ago_revenue",
        F.try_divide(revenue, F.col("year_ago_revenue")).alias("year_ratio"),
        "year_to_date",
    )


def is_taken_back() -> Column:
    """Whether a typed line is a cancellation that takes goods back at a price."""
    r = FEED_ROLES
    return F.col(r.date).isNotNull() & cleaning.is_cancellation(r) & (F.col(r.quantity) < 0) & (F.col(r.price) > 0)


def net_sales(typed: DataFrame) -> DataFrame:
    """Per month: revenue of sales, of cancellations (in the month they were made) and the difference.

    ``typed`` are typed feed lines before any row rule. Equal lines count once.
    """
    r = FEED_ROLES
    lines = typed.filter(cleaning.passes_rules(r) | is_taken_back()).select(*CLEAN_COLUMNS).distinct()
    is_cancelled = F.col(r.quantity) < 0
    value = total_price(r)
    sums = lines.withColumns(year_month(r)).groupBy("year", "month").agg(
        F.coalesce(F.sum(F.when(~is_cancelled, value)), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(is_cancelled, -value)), F.lit(0.0)).alias("cancelled_revenue"),
        F.count_if(is_cancelled).alias("cancelled_lines"),
    )
    return sums.select(
        "year",
        "month",
        "gross_revenue",
        "cancelled_revenue",
        (F.col("gross_revenue") - F.col("cancelled_revenue")).alias("net_revenue"),
        "cancelled_lines",
    )


def revisions(typed: DataFrame) -> DataFrame:
    """Per invoice month and month of arrival: what arrived, and how complete the month then was.

    ``typed`` are typed feed lines with their ``received_at``. A line arrives
    when its first copy does.
    """
    first_copies = (
        cleaning.keep_valid(typed, FEED_ROLES).groupBy(*CLEAN_COLUMNS).agg(F.min("received_at").alias("arrived"))
    )
    arrivals = (
        first_copies.withColumn("total_price", total_price(FEED_ROLES))
        .withColumns(year_month(FEED_ROLES))
        .groupBy("year", "month", _month_start(F.col("arrived")).alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue"))
    )
    month = Window.partitionBy("year", "month")
    so_far = F.sum("revenue").over(month.orderBy("arrival_month"))
    # Every line's revenue is positive, so the largest running sum is the whole.
    whole = F.max("revenue_so_far").over(month)
    return arrivals.withColumn("revenue_so_far", so_far).withColumn(
        "share_complete", F.try_divide(F.col("revenue_so_far"), whole)
    )


def product_code() -> Column:
    """The stock code by which products are told apart."""
    return F.translate("stockcode", string.ascii_lowercase, string.ascii_uppercase)


def invoices(lines: DataFrame) -> DataFrame:
    """One row per invoice: when, by whom, how much.

    The customer and country are those of most of its lines, the smallest on a
    tie; nulls and empty texts do not count.
    """
    return lines.groupBy("invoiceno").agg(
        F.min("invoicedate").alias("invoicedate"),
        F.mode("customerid", True).alias("customerid"),
        F.mode(F.nullif("country", F.lit("")), True).alias("country"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.nullif(product_code(), F.lit(""))).alias("products"),
        F.sum("quantity").alias("items_sold"),
        F.sum(total_price(FEED_ROLES)).alias("invoice_total"),
    )


def segments(lines: DataFrame) -> DataFrame:
    """Every known customer with scores from 1 to 5 for how recently, how often and for how much they bought."""
    customers = lines.filter(F.col("customerid").isNotNull()).groupBy("customerid").agg(
        F.max("invoicedate").cast("date").alias("last_purchase"),
        F.count_distinct("invoiceno").alias("invoices"),
        F.sum(total_price(FEED_ROLES)).alias("revenue"),
    )
    shared_dir(lines.sparkSession)
    customers = customers.checkpoint()
    latest = customers.agg(F.max("last_purchase")).first()[0]
    days_since = F.datediff(F.lit(latest).cast("date"), "last_purchase").cast("bigint")
    return customers.select(
        "customerid",
        "last_purchase",
        days_since.alias("days_since"),
        "invoices",
        "revenue",
        score_by_rank(customers, F.col("last_purchase")).alias("recency_score"),
        score_by_rank(customers, F.col("invoices")).alias("frequency_score"),
        score_by_rank(customers, F.round("revenue", 4)).alias("revenue_score"),
    )


def products(lines: DataFrame) -> DataFrame:
    """One row per stock code: its most used description, category, sale dates and totals.

    Codes that differ only in the case of a to z are one product.
    """
    code = product_code()
    per_name = (
        lines.filter(F.col("stockcode") != "")
        .groupBy(code.alias("stockcode"), "description")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("items"),
            F.sum(total_price(FEED_ROLES)).alias("revenue"),
            F.min("invoicedate").alias("first"),
            F.max("invoicedate").alias("last"),
        )
    )
    ranked = F.when(F.col("description") != "", F.struct((-F.col("lines")).alias("rank"), "description"))
    merged = per_name.groupBy("stockcode").agg(
        F.min(ranked)["description"].alias("product_name"),
        F.min("first").cast("date").alias("first_sold"),
        F.max("last").cast("date").alias("last_sold"),
        F.sum("lines").alias("lines"),
        F.sum("items").alias("items_sold"),
        F.sum("revenue").alias("total_revenue"),
    )
    return merged.select(
        "stockcode",
        "product_name",
        stock_category(F.col("stockcode")).alias("category"),
        "first_sold",
        "last_sold",
        "lines",
        "items_sold",
        "total_revenue",
    )


# -- over the landed feed ----------------------------------------------------------


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new customers buy again in later months, and for how much."""
    return retention(plan.clean_sales(read_feed(spark, tables_dir)))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue against the month before and a year earlier, with the year to date."""
    return trend(summary_monthly_totals(plan.measured_sales(read_feed(spark, tables_dir)), FEED_ROLES))


def net_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue before and after cancellations."""
    return net_sales(plan.typed_lines(read_feed(spark, tables_dir)))


def revenue_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's revenue grew as late files arrived."""
    return revisions(plan.typed_lines(read_feed(spark, tables_dir), keep=("received_at",)))


def _beside_fact(spark: SparkSession, tables_dir: str, name: str, table_of, margin: float) -> DataFrame:
    """Write the fact table and, from it, one more table beside it; return that table."""
    out = output_dir(spark, name, tables_dir)
    write_parquet(plan.enrich_sales(read_feed(spark, tables_dir), margin), f"{out}/cleaned_data")
    write_parquet(table_of(spark.read.parquet(f"{out}/cleaned_data")), f"{out}/{name}")
    return spark.read.parquet(f"{out}/{name}")


def product_dimension(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table and the product table beside it; return the products."""
    return _beside_fact(spark, tables_dir, "product_dimension", products, margin)


def invoice_totals(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table and the invoice table beside it; return the invoices, for true order values."""
    return _beside_fact(spark, tables_dir, "invoice_totals", invoices, margin)


def customer_segments(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write the fact table and the customer table beside it; return the customers with their scores."""
    return _beside_fact(spark, tables_dir, "customer_segments", segments, margin)
