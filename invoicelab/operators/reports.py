"""Monthly summaries of the fact table and their written order.

Each summary is one grouped aggregate. Sums and means combine map-side; the
exact distinct customer count is planned by Spark as a second aggregation
level keyed by (group, customer), which also combines map-side, so a hot
customer or the anonymous group never gathers its lines in one task.
Distinct counts do not add up across groups, so the monthly totals are always
computed from the fact rows, never rolled up from the country summary.

Measures that need an absent role are left out, as the schema allows. With
``exact`` sums and means are the same in any order of addition
(:mod:`invoicelab.operators.exact_sums`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelab.operators.exact_sums import exact_mean, exact_sum
from invoicelab.plans.roles import Roles

REPORT_NAMES: tuple[str, ...] = (
    "summary_by_region",
    "summary_by_category",
    "summary_monthly_totals",
)


def _sum(name: str, exact: bool) -> Column:
    return exact_sum(name) if exact else F.sum(name)


def _mean(name: str, exact: bool) -> Column:
    return exact_mean(name) if exact else F.avg(name)


def revenue_sum(exact: bool = False) -> Column:
    """Sum of line revenue; 0 rather than null when every line lacks it."""
    return F.coalesce(_sum("total_price", exact), F.lit(0.0)).alias("total_revenue")


def unique_customers(customer: str) -> Column:
    """Exact count of distinct non-null customers (0 if none)."""
    return F.count_distinct(F.col(customer)).cast("bigint").alias("unique_customers")


def _grouped(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(*aggs)


def summary_by_region(
    df: DataFrame, roles: Roles, group_cols: tuple[str, ...] = (), country_name: str = "country", exact: bool = False
) -> DataFrame | None:
    """Per country, year and month: revenue, mean unit price, units, distinct customers.

    None when there is no country role. The null country is its own group and
    so is ''. Country text is compared exactly.
    """
    if not roles.country:
        return None
    aggs = [revenue_sum(exact)]
    if roles.price:
        aggs.append(_mean(roles.price, exact).alias("avg_unit_price"))
    if roles.quantity:
        aggs.append(_sum(roles.quantity, exact).alias("items_sold"))
    if roles.customer:
        aggs.append(unique_customers(roles.customer))
    keyed = df.withColumnRenamed(roles.country, country_name) if roles.country != country_name else df
    return _grouped(keyed, [*group_cols, country_name, "year", "month"], aggs)


def summary_by_category(
    df: DataFrame, roles: Roles, group_cols: tuple[str, ...] = (), exact: bool = False
) -> DataFrame:
    """Per category, year and month: revenue, mean profit margin, units."""
    aggs = [revenue_sum(exact), _mean("profit_margin", exact).alias("avg_margin")]
    if roles.quantity:
        aggs.append(_sum(roles.quantity, exact).alias("items_sold"))
    return _grouped(df, [*group_cols, "category", "year", "month"], aggs)


def summary_monthly_totals(
    df: DataFrame, roles: Roles, group_cols: tuple[str, ...] = (), exact: bool = False
) -> DataFrame:
    """Per year and month: revenue, mean **line** value, units, distinct customers."""
    aggs = [revenue_sum(exact), _mean("total_price", exact).alias("avg_order_value")]
    if roles.quantity:
        aggs.append(_sum(roles.quantity, exact).alias("items_sold"))
    if roles.customer:
        aggs.append(unique_customers(roles.customer))
    return _grouped(df, [*group_cols, "year", "month"], aggs)


def sort_nulls_last(df: DataFrame, keys: list[str]) -> DataFrame:
    """Order by ``keys`` ascending with nulls last, the written order of every summary."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def customer_month_revenue(df: DataFrame, roles: Roles) -> DataFrame:
    """Per customer, year and month: lines, revenue and mean line value."""
    keys = [roles.customer or F.lit(None).cast("bigint").alias("customerid"), "year", "month"]
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue"),
        F.avg("total_price").alias("mean_line_value"),
    )
