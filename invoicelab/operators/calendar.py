"""Date bounds, the day spine and the calendar dimension.

The calendar covers every day from the earliest to the latest cleaned invoice
date, with or without sales. The bounds are one global aggregate; the spine is
generated from that single row with ``sequence`` and ``explode``, so its size
is the number of days in range, not the number of lines. Dates outside the
nanosecond-representable range were nulled at parse time, which bounds the
spine at about 213,000 days even for a placeholder year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelab.functions.dates import calendar_columns

CALENDAR_COLUMNS: tuple[str, ...] = (
    "date",
    "year",
    "quarter",
    "month",
    "month_name",
    "year_month",
    "day",
    "day_of_week",
    "week",
)


def date_bounds(df: DataFrame, date_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Earliest and latest timestamp per group (one all-null row without groups if empty)."""
    aggs = [F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date")]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def date_spine(bounds: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per day between the date parts of the bounds, both included."""
    days = F.sequence(F.to_date("min_date"), F.to_date("max_date"))
    return bounds.filter(F.col("min_date").isNotNull()).select(
        *group_cols, F.explode(days).alias("date")
    )


def date_dimension(spine: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Calendar attributes of each spine day (Monday is day 1, ISO week numbers)."""
    attrs = calendar_columns(F.col("date"))
    return spine.select(*group_cols, "date", *[expr.alias(name) for name, expr in attrs.items()])


def calendar(df: DataFrame, date_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """The calendar table over the range of ``date_col``."""
    return date_dimension(date_spine(date_bounds(df, date_col, group_cols), group_cols), group_cols)


def join_calendar(
    fact: DataFrame,
    cal: DataFrame,
    date_col: str,
    group_cols: tuple[str, ...] = (),
    attrs: tuple[str, ...] = ("date", "quarter", "month_name", "year_month", "day", "day_of_week", "week"),
) -> DataFrame:
    """Attach calendar attributes to each fact line by its invoice day (row count kept).

    The calendar holds one row per day of the data's range, so it is small and
    bounded by the date range; the join is left outer and many-to-one.
    Adaptive execution broadcasts it after measuring it.
    """
    day = F.to_date(F.col(date_col))
    right = cal.select(*[F.col(g).alias(f"_cal_{g}") for g in group_cols], *attrs)
    cond = [right["date"] == day] + [fact[g] == right[f"_cal_{g}"] for g in group_cols]
    return fact.join(right, cond, "left").select(fact["*"], *[right[a] for a in attrs])
