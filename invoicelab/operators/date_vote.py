"""Choosing the date layout of a feed or a file by a vote over a sample.

Dates arrive as text in one layout per source, and the layout is not declared.
The first ``size`` non-null date values in record order form the sample. The
first sample value fixes one candidate layout for each date order (month-first
and day-first); each layout then counts how many sample values it reads, and
the order with more successes wins. On a tie, day-first wins when any value
starts with a one- or two-digit number above 12 followed by ``-`` or ``/``.

Both steps are Spark jobs over bounded data. The sample is a top-k per group:
for one feed it is planned as ``TakeOrderedAndProject`` and for many files as
a row-number filter, which Spark turns into a per-partition group limit before
the shuffle, so a very large file still sends at most ``size`` rows per task.
That limit sorts all rows of a task. Where the order is known in short
stretches, :func:`first_stretches` first leaves only those that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoicelab.functions.dates import (
    first_fitting_layout,
    parse_with_layout_column,
    starts_with_day_token,
)

SAMPLE_SIZE = 1000


def first_stretches(rows: DataFrame, group_cols: tuple[str, ...], stretch: list[Column], size: int) -> DataFrame:
    """The rows of each group's first stretches that hold ``size`` rows together, or all its rows.

    ``stretch`` are expressions that never fall in the order of a group's rows
    and are equal for few of them. Only the stretches are sorted, not the
    rows. ``group_cols`` and ``stretch`` are never null.
    """
    names = [f"_stretch_{i}" for i in range(len(stretch))]
    marked = rows.withColumns(dict(zip(names, stretch, strict=True)))
    counts = marked.groupBy(*group_cols, *names).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group_cols).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    first = counts.withColumn("_before", before).filter(F.col("_before") < size).select(*group_cols, *names)
    return marked.join(F.broadcast(first), [*group_cols, *names], "left_semi").drop(*names)


def date_sample(
    df: DataFrame,
    date_col: str,
    order_cols: list[str],
    group_cols: tuple[str, ...] = (),
    size: int = SAMPLE_SIZE,
    stretch: list[Column] | None = None,
) -> DataFrame:
    """The first ``size`` non-null date values per group in ``order_cols`` order.

    Returns ``group_cols``, ``sample_pos`` (from 1), ``order_cols`` and
    ``raw_date``. Repeated rows count each time. With ``stretch`` (see
    :func:`first_stretches`) large groups are not sorted as a whole.
    """
    present = df.filter(F.col(date_col).isNotNull())
    order = [F.col(c).asc() for c in order_cols]
    if not group_cols:
        top = present.select(*order_cols, F.col(date_col).alias("raw_date")).orderBy(*order).limit(size)
        pos = F.row_number().over(Window.orderBy(*order))
        return top.select(pos.cast("bigint").alias("sample_pos"), *order_cols, "raw_date")
    if stretch:
        present = first_stretches(present, group_cols, stretch, size)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        present.select(
            *group_cols,
            F.row_number().over(window).cast("bigint").alias("sample_pos"),
            *order_cols,
            F.col(date_col).alias("raw_date"),
        )
        .filter(F.col("sample_pos") <= size)
    )


def value_sample(
    df: DataFrame, date_col: str, group_cols: tuple[str, ...] = (), size: int = SAMPLE_SIZE
) -> DataFrame:
    """``size`` different non-null date values per group, the same ones whatever the order of the rows.

    For tables that keep no record order. Values are taken in the order of
    their hashes, so they come from the whole table and not from its first
    days, and repeated ones count once. Returns ``group_cols``,
    ``sample_pos`` (from 1) and ``raw_date``.
    """
    value = F.col(date_col)
    values = df.select(*group_cols, F.xxhash64(value).alias("value_hash"), value.alias("value")).distinct()
    return date_sample(values, "value", ["value_hash", "value"], group_cols, size).drop("value_hash", "value")


def vote(sample: DataFrame, group_cols: tuple[str, ...] = (), wide: bool = False) -> DataFrame:
    """Date order vote over a sample from :func:`date_sample` or :func:`value_sample`.

    One row per group with ``mdy_ok``, ``dmy_ok``, ``dayfirst``,
    ``mdy_layout``, ``dmy_layout`` and ``layout`` (the winning order's layout,
    null when the first value fits no candidate). Every group of the sample
    gets a row; an empty sample without groups gives ``0, 0, false``. ``wide``
    also tries the layouts of other systems.
    """
    whole = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    ordered = whole.orderBy("sample_pos").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    raw = F.col("raw_date")

    def layout_of_first(dayfirst: bool):
        found = F.when(F.col("sample_pos") == 1, first_fitting_layout(raw, dayfirst, wide))
        return F.first(found).over(ordered)

    with_layouts = sample.select(
        *group_cols, "raw_date", layout_of_first(False).alias("mdy_layout"), layout_of_first(True).alias("dmy_layout")
    )
    mdy = parse_with_layout_column(raw, F.col("mdy_layout"), F.lit(False), wide)
    dmy = parse_with_layout_column(raw, F.col("dmy_layout"), F.lit(True), wide)
    aggs = [
        F.count(mdy).cast("bigint").alias("mdy_ok"),
        F.count(dmy).cast("bigint").alias("dmy_ok"),
        F.coalesce(F.bool_or(starts_with_day_token(raw)), F.lit(False)).alias("_day_token"),
        F.first("mdy_layout").alias("mdy_layout"),
        F.first("dmy_layout").alias("dmy_layout"),
    ]
    counted = with_layouts.groupBy(*group_cols).agg(*aggs) if group_cols else with_layouts.agg(*aggs)
    dayfirst = (
        F.when(F.col("dmy_ok") > F.col("mdy_ok"), True)
        .when(F.col("dmy_ok") < F.col("mdy_ok"), False)
        .otherwise(F.col("_day_token"))
    )
    return counted.select(
        *group_cols,
        "mdy_ok",
        "dmy_ok",
        dayfirst.alias("dayfirst"),
        "mdy_layout",
        "dmy_layout",
        F.when(dayfirst, F.col("dmy_layout")).otherwise(F.col("mdy_layout")).alias("layout"),
    )
