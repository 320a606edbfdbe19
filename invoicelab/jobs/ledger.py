"""Jobs over the typed till ledger (table ``ledger_lines``).

The ledger goes through the same rules, deduplication, derived columns and
summaries as the text feed, bound to its snake_case column names. Its sales
channel is an extra column: it takes part in deduplication and is carried
into the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.functions.dates import END_TIMESTAMP, MIN_TIMESTAMP
from invoicelab.functions.text import WHITESPACE
from invoicelab.operators import cleaning
from invoicelab.operators.enrichment import DEFAULT_MARGIN, enrich, with_line_measures
from invoicelab.operators.reports import (
    customer_month_revenue,
    sort_nulls_last,
    summary_by_category,
    summary_by_region,
    summary_monthly_totals,
)
from invoicelab.plans.roles import LEDGER_ROLES
from invoicelab.session import read_table
from invoicelab.sources.ledger import COLUMNS, repair_ledger

LEDGER_TABLE = "ledger_lines"


def repaired_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with trimmed text, finite numbers and bounded times."""
    return repair_ledger(read_table(spark, tables_dir, LEDGER_TABLE))


def clean_ledger(df: DataFrame) -> DataFrame:
    """Row rules, then one row per distinct line over all nine columns."""
    return cleaning.clean(df, LEDGER_ROLES, list(COLUMNS))


def ledger_fact(df: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Cleaned and enriched ledger rows from repaired ledger rows."""
    return enrich(clean_ledger(df), LEDGER_ROLES, margin)


def ledger_etl(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """The ledger's fact table: distinct surviving lines with the derived columns."""
    return ledger_fact(repaired_ledger(spark, tables_dir), margin)


def ledger_measured(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Cleaned ledger lines with per-line measures only: what the summaries read."""
    return with_line_measures(clean_ledger(repaired_ledger(spark, tables_dir)), LEDGER_ROLES, margin)


def ledger_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of cleaning counts for the ledger."""
    return cleaning.audit(repaired_ledger(spark, tables_dir), LEDGER_ROLES, list(COLUMNS))


def ledger_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine for the ledger: every row cleaning removes, as read, with its first failing rule.

    The ledger has no record key, so a record is identified by its raw values:
    rows equal in every raw column are copies of one record. Duplicates are
    found with aggregates and one join, as for the feed, so a very common
    line never gathers in one task.
    """
    raw = read_table(spark, tables_dir, LEDGER_TABLE)
    aside = [F.col(c).alias(f"_raw_{c}") for c in COLUMNS]
    repaired = repair_ledger(raw.select(*COLUMNS, *aside), keep=tuple(f"_raw_{c}" for c in COLUMNS))
    raw_cols = [f"_raw_{c}" for c in COLUMNS]
    out = cleaning.rejected(repaired, LEDGER_ROLES, list(COLUMNS), record_key=raw_cols, output=raw_cols)
    return out.select(*[F.col(f"_raw_{c}").alias(c) for c in COLUMNS], "reason")


def ledger_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals over the ledger's fact table, in time order."""
    totals = summary_monthly_totals(ledger_measured(spark, tables_dir), LEDGER_ROLES)
    return sort_nulls_last(totals, ["year", "month"])


def ledger_customer_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger customer and month: lines, revenue and mean line value."""
    return customer_month_revenue(ledger_measured(spark, tables_dir), LEDGER_ROLES)


def ledger_summary_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly country summary over the ledger's fact table."""
    return summary_by_region(ledger_measured(spark, tables_dir), LEDGER_ROLES)


def ledger_summary_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly category summary over the ledger's fact table."""
    return summary_by_category(ledger_measured(spark, tables_dir), LEDGER_ROLES)


# Reference SQL (DuckDB dialect, the raw table registered as ``ledger_lines``)
# for the ledger queries: the same repair, rules, deduplication and
# aggregates written out in plain SQL, used to test the Spark jobs.
_WS = " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
_LEDGER_REPAIRED_SQL = f"""
repaired AS (
    SELECT
        trim(invoice_no, {_WS}) AS invoice_no,
        trim(stock_code, {_WS}) AS stock_code,
        trim(description, {_WS}) AS description,
        CASE WHEN isnan(quantity) OR isinf(quantity) THEN NULL ELSE quantity END AS quantity,
        CASE WHEN invoice_date >= TIMESTAMP '{MIN_TIMESTAMP}' AND invoice_date < TIMESTAMP '{END_TIMESTAMP}'
             THEN invoice_date END AS invoice_date,
        CASE WHEN isnan(unit_price) OR isinf(unit_price) THEN NULL ELSE unit_price END AS unit_price,
        customer_id,
        trim(country, {_WS}) AS country,
        trim(channel, {_WS}) AS channel
    FROM ledger_lines
),
reasoned AS (
    SELECT *,
        CASE
            WHEN invoice_date IS NULL THEN 'invalid_date'
            WHEN coalesce(upper(invoice_no) LIKE 'C%', false) THEN 'cancellation'
            WHEN NOT coalesce(regexp_full_match(invoice_no, '\\p{{Nd}}+'), false) THEN 'non_numeric_invoice'
            WHEN NOT coalesce(quantity > 0, false) THEN 'non_positive_quantity'
            WHEN NOT coalesce(unit_price > 0, false) THEN 'non_positive_price'
        END AS reason
    FROM repaired
),
kept AS (
    SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
        customer_id, country, channel
    FROM reasoned WHERE reason IS NULL
),
fact AS (
    SELECT *,
        quantity * unit_price AS total_price,
        CAST(year(invoice_date) AS BIGINT) AS year,
        CAST(month(invoice_date) AS BIGINT) AS month,
        coalesce(nullif(regexp_extract(stock_code, '^([A-Za-z]+)', 1), ''), 'MISC') AS category,
        CASE WHEN quantity * unit_price > 0 THEN (quantity * unit_price * 0.3) / (quantity * unit_price) END
            AS profit_margin
    FROM kept
)"""

LEDGER_MONTHLY_TOTALS_SQL = f"""
WITH {_LEDGER_REPAIRED_SQL}
SELECT year, month,
    coalesce(sum(total_price), 0.0) AS total_revenue,
    avg(total_price) AS avg_order_value,
    sum(quantity) AS items_sold,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fact GROUP BY year, month ORDER BY year, month
"""

LEDGER_SUMMARY_BY_REGION_SQL = f"""
WITH {_LEDGER_REPAIRED_SQL}
SELECT country, year, month,
    coalesce(sum(total_price), 0.0) AS total_revenue,
    avg(unit_price) AS avg_unit_price,
    sum(quantity) AS items_sold,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM fact GROUP BY country, year, month
"""

LEDGER_SUMMARY_BY_CATEGORY_SQL = f"""
WITH {_LEDGER_REPAIRED_SQL}
SELECT category, year, month,
    coalesce(sum(total_price), 0.0) AS total_revenue,
    avg(profit_margin) AS avg_margin,
    sum(quantity) AS items_sold
FROM fact GROUP BY category, year, month
"""

LEDGER_CLEANING_AUDIT_SQL = f"""
WITH {_LEDGER_REPAIRED_SQL}
SELECT
    CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(*) FILTER (WHERE reason = 'invalid_date') AS BIGINT) AS invalid_date,
    CAST(count(*) FILTER (WHERE reason = 'cancellation') AS BIGINT) AS cancellation,
    CAST(count(*) FILTER (WHERE reason = 'non_numeric_invoice') AS BIGINT) AS non_numeric_invoice,
    CAST(count(*) FILTER (WHERE reason = 'non_positive_quantity') AS BIGINT) AS non_positive_quantity,
    CAST(count(*) FILTER (WHERE reason = 'non_positive_price') AS BIGINT) AS non_positive_price,
    CAST(count(*) FILTER (WHERE reason IS NULL) - (SELECT count(*) FROM kept) AS BIGINT) AS duplicate,
    CAST((SELECT count(*) FROM kept) AS BIGINT) AS clean_rows
FROM reasoned
"""
