"""Derived revenue columns of cleaned invoice lines.

``total_price`` is quantity times unit price; ``year`` and ``month`` come from
the invoice time; ``category`` from the stock code; ``profit`` is revenue times
one flat margin; ``profit_margin`` is profit over revenue where revenue is
positive; ``revenue_per_customer`` is the customer's **mean line value** in the
month (or over all time when there is no date), all anonymous lines of a month
forming one group.

The per-customer mean is an aggregate joined back, not a window. A window
over (customer, month) sends every line of a customer-month to one task, and
the anonymous group and the wholesale customer are very large. The aggregate
combines map-side, so each task ships one partial sum per customer-month, and
the join back is either broadcast (adaptive execution measures the aggregate
at run time) or a shuffle join whose hot keys adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelab.functions.category import stock_category
from invoicelab.operators.exact_sums import exact_mean
from invoicelab.plans.roles import Roles

DEFAULT_MARGIN = 0.30

DERIVED_COLUMNS: tuple[str, ...] = (
    "total_price",
    "year",
    "month",
    "category",
    "profit",
    "profit_margin",
    "revenue_per_customer",
)


def _col(name: str | None) -> Column | None:
    return F.col(name) if name else None


def total_price(roles: Roles) -> Column:
    """Quantity times unit price as a double; null when either role is absent."""
    if not (roles.quantity and roles.price):
        return F.lit(None).cast("double")
    return F.col(roles.quantity).cast("double") * F.col(roles.price).cast("double")


def year_month(roles: Roles) -> dict[str, Column]:
    """Calendar year and month of the invoice time (no zone shift); null without a date."""
    if not roles.date:
        return {"year": F.lit(None).cast("bigint"), "month": F.lit(None).cast("bigint")}
    ts = F.col(roles.date)
    return {"year": F.year(ts).cast("bigint"), "month": F.month(ts).cast("bigint")}


def profit(total: Column, margin: float) -> Column:
    """Revenue times one flat margin rate (no range check)."""
    return total * F.lit(float(margin))


def profit_margin(profit_col: Column, total: Column) -> Column:
    """Profit over revenue where revenue is positive, else null (never NaN)."""
    return F.when(total > 0, F.try_divide(profit_col, total))


def with_line_measures(df: DataFrame, roles: Roles, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Add total_price, year, month, category, profit and profit_margin.

    Input columns with a derived name are replaced in place.
    """
    df = df.withColumn("total_price", total_price(roles))
    df = df.withColumns(year_month(roles))
    df = df.withColumn("category", stock_category(_col(roles.stock)))
    df = df.withColumn("profit", profit(F.col("total_price"), margin))
    return df.withColumn("profit_margin", profit_margin(F.col("profit"), F.col("total_price")))


def customer_period_keys(roles: Roles, group_cols: tuple[str, ...] = ()) -> list[str]:
    """Grouping keys of the per-customer mean: customer, then year and month when dated."""
    keys = list(group_cols)
    if roles.customer:
        keys.append(roles.customer)
    if roles.date:
        keys += ["year", "month"]
    return keys


def customer_means(df: DataFrame, keys: list[str], exact: bool = False) -> DataFrame:
    """Mean line value per key combination (nulls form one group)."""
    mean = exact_mean if exact else F.avg
    return df.groupBy(*keys).agg(mean("total_price").alias("revenue_per_customer"))


def with_revenue_per_customer(
    df: DataFrame, roles: Roles, group_cols: tuple[str, ...] = (), exact: bool = False
) -> DataFrame:
    """Add ``revenue_per_customer``: the customer's mean line value per month.

    Without a date role the mean is over all the customer's lines; without a
    customer role the column is null. ``group_cols`` keeps groups (such as
    files) apart; ``exact`` makes the means the same in any order of addition.
    """
    df = df.drop("revenue_per_customer")
    if not roles.customer:
        return df.withColumn("revenue_per_customer", F.lit(None).cast("double"))
    keys = customer_period_keys(roles, group_cols)
    means = customer_means(df, keys, exact)
    cond = [df[k].eqNullSafe(means[k]) for k in keys]
    return df.join(means, cond, "left").select(df["*"], means["revenue_per_customer"])


def enrich(
    df: DataFrame,
    roles: Roles,
    margin: float = DEFAULT_MARGIN,
    group_cols: tuple[str, ...] = (),
    exact: bool = False,
) -> DataFrame:
    """All seven derived columns on cleaned lines, in fact-table order."""
    base = [c for c in df.columns if c not in DERIVED_COLUMNS]
    measured = with_line_measures(df, roles, margin)
    out = with_revenue_per_customer(measured, roles, group_cols, exact)
    return out.select(*base, *DERIVED_COLUMNS)
