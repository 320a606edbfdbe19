"""The feed job over the small and the odd tables: counts, brute-force checks, reference SQL."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from invoicelab.jobs import feed, ledger, runs
from row_compare import assert_rows_close
from invoicelab.functions.text import NULL_TOKENS
from invoicelab.operators.cleaning import AUDIT_COLUMNS, REASONS
from invoicelab.sources.feed import CLEAN_COLUMNS, FIELDS


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_audit_counts_add_up(spark, tables):
    audit = feed.cleaning_audit(spark, tables).collect()[0].asDict()
    raw = spark.read.parquet(f"{tables}/invoice_lines.parquet").count()
    assert list(audit) == list(AUDIT_COLUMNS)
    assert audit["raw_rows"] == raw
    assert sum(audit[r] for r in REASONS) + audit["clean_rows"] == raw
    assert audit["clean_rows"] == feed.clean_sales(spark, tables).count()


def test_quarantine_matches_audit(spark, tables):
    audit = feed.cleaning_audit(spark, tables).collect()[0].asDict()
    by_reason = dict(runs.rejected_lines(spark, tables).groupBy("reason").count().collect())
    for reason in REASONS:
        assert by_reason.get(reason, 0) == audit[reason]


def test_clean_lines_are_distinct_and_pass_rules(spark, tables):
    clean = feed.clean_sales(spark, tables)
    assert clean.count() == clean.distinct().count()
    assert clean.filter(F.col("invoicedate").isNull()).count() == 0
    assert clean.filter(~(F.col("quantity") > 0) | ~(F.col("unitprice") > 0)).count() == 0
    assert clean.filter(F.upper("invoiceno").startswith("C")).count() == 0


def _number(text: str | None) -> Decimal | None:
    """The value of a plain decimal number that a double can hold."""
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return Decimal(text) if math.isfinite(float(text)) else None


def _date(text: str | None) -> datetime | None:
    try:
        return datetime.strptime(text or "", "%m/%d/%Y %H:%M")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def sold(spark, tables) -> set[tuple]:
    """Distinct valid lines of the raw table, cleaned row by row in plain Python."""
    lines = set()
    for row in spark.read.parquet(f"{tables}/invoice_lines.parquet").select(*FIELDS).collect():
        cells = [None if c in (None, *NULL_TOKENS) else c.strip() for c in row]
        invoice, stock, description, quantity, date, price, customer, country = cells
        quantity, date, price, customer = _number(quantity), _date(date), _number(price), _number(customer)
        if date and date.year < 2263 and invoice and invoice.isdecimal() and (quantity or 0) > 0 and (price or 0) > 0:
            customer = int(customer) if customer is not None and customer == int(customer) and abs(customer) < 2**63 else None
            lines.add((invoice, stock, description, float(quantity), date, float(price), customer, country))
    return lines


def _groups(lines, key) -> dict[tuple, list[tuple]]:
    found = defaultdict(list)
    for line in lines:
        found[key(line)].append(line)
    return found


def _value(line: tuple) -> float:
    return line[3] * line[5]


def test_fact_table_from_the_raw_rows(spark, tables, sold):
    spent = _groups(sold, lambda x: (x[6], x[4].year, x[4].month))
    mean = {key: sum(map(_value, lines)) / len(lines) for key, lines in spent.items()}
    want = []
    for line in sold:
        value, month = _value(line), (line[4].year, line[4].month)
        category = re.match("[A-Za-z]*", line[1] or "")[0] or "MISC"
        want.append((*line, value, *month, category, 0.3 * value, 0.3, mean[line[6], *month]))
    columns = [*CLEAN_COLUMNS, "total_price", "year", "month", "category", "profit", "profit_margin", "revenue_per_customer"]
    assert_rows_close(feed.enrich_sales(spark, tables).select(*columns).collect(), want)


def test_monthly_totals_from_the_raw_rows(spark, tables, sold):
    want = []
    for month, lines in _groups(sold, lambda x: (x[4].year, x[4].month)).items():
        revenue, customers = sum(map(_value, lines)), {x[6] for x in lines} - {None}
        want.append((*month, revenue, revenue / len(lines), sum(x[3] for x in lines), len(customers)))
    assert_rows_close(feed.monthly_totals(spark, tables).collect(), want)


def test_calendar_covers_every_day(spark, tables):
    bounds = feed.cleaned_date_bounds(spark, tables).collect()[0]
    days = feed.date_dimension(spark, tables)
    span = (bounds["max_date"].date() - bounds["min_date"].date()).days + 1
    assert days.count() == span == days.select("date").distinct().count()


def test_calendar_join_keeps_every_fact_line(spark, tables):
    joined = feed.calendar_join(spark, tables)
    assert joined.count() == feed.enrich_sales(spark, tables).count()
    assert joined.filter(F.col("date").isNull()).count() == 0


@pytest.mark.parametrize(
    "query, sql",
    [
        (ledger.ledger_monthly_totals, ledger.LEDGER_MONTHLY_TOTALS_SQL),
        (ledger.ledger_summary_by_region, ledger.LEDGER_SUMMARY_BY_REGION_SQL),
        (ledger.ledger_summary_by_category, ledger.LEDGER_SUMMARY_BY_CATEGORY_SQL),
        (ledger.ledger_cleaning_audit, ledger.LEDGER_CLEANING_AUDIT_SQL),
    ],
)
def test_ledger_queries_match_reference_sql(spark, tables, query, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_lines AS SELECT * FROM read_parquet('{tables}/ledger_lines.parquet')")
    want = con.execute(sql).fetchall()
    ours = query(spark, tables)
    assert len(ours.columns) == len(con.execute(sql).description)
    assert_rows_close(ours.collect(), want)


def test_sorted_summaries_stack_the_three_reports(spark, small):
    stacked = feed.sorted_summaries(spark, small)
    parts = {
        "summary_by_region": feed.region_summary(spark, small).select(
            F.col("country").alias("group_value"), "year", "month", "total_revenue"
        ),
        "summary_by_category": feed.category_summary(spark, small).select(
            F.col("category").alias("group_value"), "year", "month", "total_revenue"
        ),
        "summary_monthly_totals": feed.monthly_totals(spark, small).select(
            F.lit(None).cast("string").alias("group_value"), "year", "month", "total_revenue"
        ),
    }
    for report, want in parts.items():
        rows = stacked.filter(F.col("report") == report).orderBy("seq").collect()
        assert [r["seq"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["group_value"] is None, r["group_value"] or "", r["year"], r["month"]) for r in rows]
        assert keys == sorted(keys)
        got = sorted((r["group_value"] or "", r["year"], r["month"], round(r["total_revenue"], 6)) for r in rows)
        exp = sorted((r[0] or "", r[1], r[2], round(r[3], 6)) for r in want.collect())
        assert got == exp


def test_ledger_quarantine_matches_ledger_audit(spark, tables):
    audit = ledger.ledger_cleaning_audit(spark, tables).collect()[0].asDict()
    by_reason = dict(ledger.ledger_rejected_lines(spark, tables).groupBy("reason").count().collect())
    for reason in REASONS:
        assert by_reason.get(reason, 0) == audit[reason]
    raw = spark.read.parquet(f"{tables}/ledger_lines.parquet").count()
    assert sum(by_reason.values()) == raw - audit["clean_rows"]


def test_ledger_customer_months_match_fact(spark, tables):
    fact = ledger.ledger_etl(spark, tables).toPandas()
    months = ledger.ledger_customer_month_revenue(spark, tables).toPandas()
    assert months["lines"].sum() == len(fact)
    known = months.dropna(subset=["customer_id"]).set_index(["customer_id", "year", "month"])
    per_line = fact.dropna(subset=["customer_id"]).groupby(["customer_id", "year", "month"])["revenue_per_customer"].first()
    joined = known.join(per_line)
    assert ((joined["mean_line_value"] - joined["revenue_per_customer"]).abs() <= 1e-9 * joined["mean_line_value"].abs()).all()
