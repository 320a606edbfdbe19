"""Invoice date layouts: candidates, parsing and calendar attributes.

Invoice feeds write dates as text in one layout per file, but the layout is
not declared. The layout is chosen from a finite list of candidates (see
``candidate_layouts``) by looking at the first date value, then every value is
parsed with that one layout. CSV exports of other systems have a longer list
(``wide``): month names, AM/PM, two-digit years, and ISO times with an offset,
which are converted to UTC. Values in other layouts, impossible dates such as
30 February, and years outside the range a nanosecond timestamp can hold give
null, so a placeholder like year 9999 cannot blow up a calendar.

All parsing is done by Spark's own datetime parser. It reads a time in the
session's zone unless the text names one, and would shift a time that falls in
a daylight-saving gap. So each text is read as UTC and then counted in seconds,
which gives the same ``timestamp_ntz`` whatever the session's zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FIRST = "M/d/yyyy H:mm"
DAY_FIRST = "d/M/yyyy H:mm"
ISO = "yyyy-MM-dd HH:mm:ss"

# Timestamps outside these bounds cannot be held at nanosecond precision and
# are treated as unparseable (inclusive day bounds).
MIN_TIMESTAMP = "1677-09-22 00:00:00"
END_TIMESTAMP = "2262-04-12 00:00:00"

_SEPARATORS = ("/", "-", ".")
_TIMES = ("", " H:mm", " H:mm:ss")

# Display names of the layouts a dropped file can carry. A day-first layout
# with dots is written zero-padded by the shops that use it.
LAYOUT_NAMES = {
    MONTH_FIRST: "M/d/yyyy H:mm",
    DAY_FIRST: "d/M/yyyy H:mm",
    ISO: "yyyy-MM-dd HH:mm:ss",
    "d.M.yyyy H:mm": "dd.MM.yyyy HH:mm",
}


def _order_layouts(first: str, second: str) -> list[str]:
    return [
        f"{first[0]}{sep}{first[1]}{sep}yyyy{time}"
        for sep in _SEPARATORS
        for time in _TIMES
    ] + [
        f"{second[0]}{sep}{second[1]}{sep}yyyy{time}"
        for sep in _SEPARATORS
        for time in _TIMES
    ]


_WIDE_TIMES = (*_TIMES, " h:mm a", " h:mm:ss a")


def _other_layouts(first: str, second: str) -> list[str]:
    """Layouts of other systems, after which no plain one is left to try."""
    named = [f"{day}{time}" for day in ("d MMM yyyy", "d-MMM-yyyy", "MMM d, yyyy") for time in _WIDE_TIMES]
    short = [f"{a}{sep}{b}{sep}yy{time}" for a, b in (first, second) for sep in _SEPARATORS for time in _WIDE_TIMES]
    half_days = [f"{a}{sep}{b}{sep}yyyy{time}" for a, b in (first, second) for sep in _SEPARATORS for time in _WIDE_TIMES[3:]]
    iso = [f"yyyy-MM-dd{time}" for time in ("", " HH:mm", "'T'HH:mm", "'T'HH:mm:ss", "'T'HH:mm:ssXXX", "'T'HH:mm:ss.SSS", "'T'HH:mm:ss.SSSXXX")]
    return [*iso, *named, *half_days, *short]


def candidate_layouts(dayfirst: bool, wide: bool = False) -> list[str]:
    """Candidate layouts in preference order for one date order.

    Month-first puts every ``M/d/yyyy`` form (separator ``/``, ``-`` or ``.``,
    no time, ``H:mm`` or ``H:mm:ss``) before the ``d/M/yyyy`` forms, day-first
    the other way round; ISO comes last for both. A value valid in one order
    only is therefore given that order's layout under either preference.
    """
    pair = ("dM", "Md") if dayfirst else ("Md", "dM")
    first, second = pair
    return _order_layouts(first, second) + [ISO] + (_other_layouts(first, second) if wide else [])


def layout_name(layout: Column) -> Column:
    """Display name of a layout column (unknown layouts keep their pattern)."""
    expr = None
    for fmt, name in LAYOUT_NAMES.items():
        expr = (expr if expr is not None else F).when(layout == fmt, F.lit(name))
    return expr.otherwise(layout)


def in_timestamp_range(ts: Column) -> Column:
    """True when a timestamp lies in the nanosecond-representable range."""
    return (ts >= F.lit(MIN_TIMESTAMP).cast("timestamp_ntz")) & (
        ts < F.lit(END_TIMESTAMP).cast("timestamp_ntz")
    )


def bounded(ts: Column) -> Column:
    """Null out timestamps outside the representable range."""
    return F.when(in_timestamp_range(ts), ts)


def time_literal(when: datetime) -> Column:
    """A time without a zone as a literal; ``lit`` alone would move it into the session's zone."""
    return F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")


def _wall_clock(text: Column, layout: Column) -> Column:
    """The time as written, in no zone; null where the text does not fit the layout."""
    return _in_no_zone(F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.concat(layout, F.lit(" X"))))


def _in_no_zone(as_utc: Column) -> Column:
    return F.timestamp_add("SECOND", F.unix_seconds(as_utc), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def _wide_wall_clock(text: Column, layout: Column) -> Column:
    """The same for the layouts of other systems.

    A time with an offset is the same moment in UTC. Two-digit years are those
    from 1969 to 2068.
    """
    zoned = _in_no_zone(F.try_to_timestamp(text, layout))
    short = _wall_clock(text, layout)
    past = F.timestamp_add("YEAR", F.lit(-100), short)
    return (
        F.when(layout.endswith("XXX"), zoned)
        .when(layout.contains("yyyy"), _wall_clock(text, layout))
        .otherwise(F.when(F.year(short) >= 2069, past).otherwise(short))
    )


def parse_layout(text: Column, layout: str) -> Column:
    """Parse text with one fixed layout; failures and out-of-range years are null."""
    return bounded(_wall_clock(text, F.lit(layout)))


def parse_any(text: Column, dayfirst: bool) -> Column:
    """Parse each value with the first candidate layout that reads it."""
    return F.coalesce(*[parse_layout(text, fmt) for fmt in candidate_layouts(dayfirst)])


def candidate_array(dayfirst: Column | bool, wide: bool = False) -> Column:
    """The candidate layouts as an array column, in the order ``dayfirst`` prefers."""
    mdy = F.array(*[F.lit(f) for f in candidate_layouts(False, wide)])
    dmy = F.array(*[F.lit(f) for f in candidate_layouts(True, wide)])
    if isinstance(dayfirst, bool):
        return dmy if dayfirst else mdy
    return F.when(dayfirst, dmy).otherwise(mdy)


def parse_pattern_column(text: Column, layout: Column, wide: bool = False) -> Column:
    """Parse text with a layout held in a column (formatters are cached by pattern)."""
    return bounded((_wide_wall_clock if wide else _wall_clock)(text, layout))


def first_fitting_layout(text: Column, dayfirst: bool, wide: bool = False) -> Column:
    """The first candidate layout (in preference order) that parses ``text``, else null."""
    fits = F.filter(candidate_array(dayfirst, wide), lambda fmt: parse_pattern_column(text, fmt, wide).isNotNull())
    return F.try_element_at(fits, F.lit(1))


def parse_with_layout_column(text: Column, layout: Column, dayfirst: Column, wide: bool = False) -> Column:
    """Parse with a per-row layout chosen from the candidate list.

    ``layout`` names one candidate (or is null, in which case each value takes
    the first candidate that fits it, in the order ``dayfirst`` prefers). The
    pattern is data, not a literal, so the expression stays small however many
    sources with different layouts share one table; Spark caches one formatter
    per pattern.
    """
    parses = F.transform(candidate_array(dayfirst, wide), lambda fmt: parse_pattern_column(text, fmt, wide))
    fallback = F.try_element_at(F.filter(parses, lambda ts: ts.isNotNull()), F.lit(1))
    return F.when(layout.isNull(), fallback).otherwise(parse_pattern_column(text, layout, wide))


def starts_with_day_token(text: Column) -> Column:
    """True when the value starts with a one- or two-digit number above 12 and ``-`` or ``/``."""
    lead = F.regexp_extract(text, r"^([0-9]{1,2})[-/]", 1)
    return F.coalesce(F.nullif(lead, F.lit("")).try_cast("int") > 12, F.lit(False))


def calendar_columns(day: Column) -> dict[str, Column]:
    """Calendar attributes of a date column, in calendar-table order.

    ``day_of_week`` runs from Monday 1 to Sunday 7 and ``week`` is the ISO week,
    while ``year`` stays the calendar year (1 January 2011 is year 2011, week 52).
    """
    return {
        "year": F.year(day).cast("bigint"),
        "quarter": F.quarter(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
        "month_name": F.date_format(day, "MMMM"),
        "year_month": F.date_format(day, "yyyy-MM"),
        "day": F.dayofmonth(day).cast("bigint"),
        "day_of_week": (F.weekday(day) + 1).cast("bigint"),
        "week": F.weekofyear(day).cast("bigint"),
    }
