"""The cleaning and enrichment job over the landed invoice-line feed.

Stages, each a DataFrame function that composes with the next:

1. repair the text (missing-value tokens, Unicode trim), see
   :func:`invoicelab.sources.feed.repair_text`;
2. vote on the date layout over the first 1000 dates in file order
   (a small top-k job whose one-row answer becomes a literal of the plan);
3. type the fields with that layout;
4. drop lines failing the row rules, keep one of each set of equal lines;
5. add the derived revenue columns.

Only the layout decision leaves the cluster; everything else stays lazy, so
callers can add filters, joins or writes and Spark plans them together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelab.operators import cleaning
from invoicelab.operators.date_vote import date_sample, value_sample, vote
from invoicelab.operators.enrichment import DEFAULT_MARGIN, enrich, with_line_measures
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.sources.feed import (
    CLEAN_COLUMNS,
    FIELDS,
    LINEAGE,
    RAW_COLUMNS,
    repair_text,
    parse_invoice_date,
    typed_feed,
)


@dataclass(frozen=True)
class DateChoice:
    """The date order and layout chosen for a feed (layout None: value by value)."""

    dayfirst: bool
    layout: str | None


def feed_date_sample(raw: DataFrame) -> DataFrame:
    """First 1000 non-null trimmed date strings in (source_file, row_no) order."""
    return date_sample(repair_text(raw), "InvoiceDate", list(LINEAGE))


def feed_vote(raw: DataFrame, by_value: bool = False) -> DataFrame:
    """One row: mdy_ok, dmy_ok, dayfirst and the chosen layout.

    With ``by_value`` different values from the whole feed vote instead of its
    first dates, so the order of files and rows does not matter.
    """
    return vote(value_sample(repair_text(raw), "InvoiceDate") if by_value else feed_date_sample(raw))


def choose_date_layout(raw: DataFrame, by_value: bool = False) -> DateChoice:
    """Run the date vote (see :func:`feed_vote`) and return its decision (a one-row job)."""
    row = feed_vote(raw, by_value).select("dayfirst", "layout").first()
    if row is None:
        return DateChoice(False, None)
    return DateChoice(bool(row["dayfirst"]), row["layout"])


def _choice(raw: DataFrame, choice: DateChoice | None) -> DateChoice:
    return choice if choice is not None else choose_date_layout(raw)


def typed_lines(raw: DataFrame, choice: DateChoice | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Repaired and typed feed lines: ``keep`` columns then the eight cleaned columns."""
    choice = _choice(raw, choice)
    return typed_feed(repair_text(raw), choice.layout, choice.dayfirst, keep=keep)


def spread(arrived: DataFrame) -> DataFrame:
    """The same raw lines dealt out evenly.

    Lines that arrived together lie close together, in few splits of the feed;
    typing them there would keep only a few tasks busy.
    """
    return arrived.repartition(*LINEAGE)


def parsed_dates(raw: DataFrame, choice: DateChoice | None = None) -> DataFrame:
    """source_file, row_no, trimmed date text and the parsed invoice time."""
    choice = _choice(raw, choice)
    repaired = repair_text(raw)
    return repaired.select(
        *LINEAGE,
        F.col("InvoiceDate").alias("raw_date"),
        parse_invoice_date("InvoiceDate", choice.layout, choice.dayfirst).alias("invoicedate"),
    )


def _raw_aside(raw: DataFrame) -> DataFrame:
    """The raw columns with the eight fields also copied aside under ``_raw_`` names."""
    return raw.select(*RAW_COLUMNS, *[F.col(f).alias(f"_raw_{f}") for f in FIELDS])


def _raw_back() -> list:
    """Projection from a frame made by :func:`_raw_aside` back to the raw columns."""
    return [F.col(f"_raw_{c}").alias(c) if c in FIELDS else F.col(c) for c in RAW_COLUMNS]


def raw_rows_where(raw: DataFrame, condition, choice: DateChoice | None = None) -> DataFrame:
    """The untouched input rows for which ``condition`` over the typed columns holds.

    ``condition`` maps the feed roles to a Column over the typed names. Typing
    happens in a projection beside a copy of the raw text, so the rows come
    back exactly as they were read, repeats included.
    """
    return lines_beside_raw(raw, choice).filter(condition(FEED_ROLES)).select(*_raw_back())


def clean_sales(raw: DataFrame, choice: DateChoice | None = None) -> DataFrame:
    """Typed, filtered and deduplicated lines: one row per distinct cleaned line."""
    typed = typed_lines(raw, choice)
    return cleaning.clean(typed, FEED_ROLES, list(CLEAN_COLUMNS))


def enrich_sales(
    raw: DataFrame, margin: float = DEFAULT_MARGIN, choice: DateChoice | None = None
) -> DataFrame:
    """The fact table: cleaned lines plus the seven derived columns."""
    return enrich(clean_sales(raw, choice), FEED_ROLES, margin)


def measured_sales(
    raw: DataFrame, margin: float = DEFAULT_MARGIN, choice: DateChoice | None = None
) -> DataFrame:
    """Cleaned lines with the per-line derived columns, without the per-customer mean.

    The summaries read only per-line measures; leaving out the mean saves its
    aggregation and join.
    """
    return with_line_measures(clean_sales(raw, choice), FEED_ROLES, margin)


def cleaning_audit(raw: DataFrame, choice: DateChoice | None = None) -> DataFrame:
    """One row of cleaning counts; they add up to raw_rows."""
    typed = typed_lines(raw, choice)
    return cleaning.audit(typed, FEED_ROLES, list(CLEAN_COLUMNS))


def lines_beside_raw(raw: DataFrame, choice: DateChoice | None = None) -> DataFrame:
    """Typed feed lines with the raw text and lineage they came from.

    Written as a table, it serves the fact table, the counts and the
    quarantine without reading and typing the feed again; each of them reads
    only the columns it needs.
    """
    choice = _choice(raw, choice)
    aside = repair_text(_raw_aside(raw))
    keep = tuple(c for c in aside.columns if c not in FIELDS)
    return typed_feed(aside, choice.layout, choice.dayfirst, keep=keep)


def rejected_of(lines: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """The quarantine of lines from :func:`lines_beside_raw`; ``repeated`` is as in :func:`cleaning.rejected`."""
    keep = [c for c in lines.columns if c not in CLEAN_COLUMNS]
    columns, key = list(CLEAN_COLUMNS), list(LINEAGE)
    out = cleaning.rejected(lines, FEED_ROLES, columns, record_key=key, output=keep, repeated=repeated)
    return out.select(*_raw_back(), "reason")


def rejected_lines(raw: DataFrame, choice: DateChoice | None = None) -> DataFrame:
    """Every raw row cleaning removes, with its raw text and the first rule it fails."""
    return rejected_of(lines_beside_raw(raw, choice))
