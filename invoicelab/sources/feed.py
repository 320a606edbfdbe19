"""The raw invoice-line feed: every business field still text.

The feed lands as a table with lineage columns (``source_file``, ``row_no``,
``received_at``) and eight text fields under their CSV header names. This
module repairs the text (missing-value tokens, Unicode white space) and types
the fields. Typing is lazy column expressions; the only decision made outside
them is the date layout, chosen by :mod:`invoicelab.operators.date_vote`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.functions.dates import parse_any, parse_layout
from invoicelab.functions.numbers import to_customer_id, to_number
from invoicelab.functions.text import clean_text, null_tokens

LINEAGE: tuple[str, ...] = ("source_file", "row_no")
FIELDS: tuple[str, ...] = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)
RAW_COLUMNS: tuple[str, ...] = (*LINEAGE, *FIELDS, "received_at")
# Cleaned column names: the raw headers lower-cased.
CLEAN_COLUMNS: tuple[str, ...] = tuple(f.lower() for f in FIELDS)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan the landed feed table (Parquet)."""
    return spark.read.parquet(path)


def with_null_tokens(df: DataFrame) -> DataFrame:
    """Missing-value tokens in the eight fields become null; lineage unchanged."""
    return df.withColumns({f: null_tokens(F.col(f)) for f in FIELDS})


def repair_text(df: DataFrame) -> DataFrame:
    """Null tokens, then Unicode trim, on the eight fields; other columns unchanged."""
    return df.withColumns({f: clean_text(F.col(f)) for f in FIELDS})


def parse_invoice_date(text_col: str, layout: str | None, dayfirst: bool = False):
    """Parse date text with the chosen layout, or value by value when there is none."""
    if layout is None:
        return parse_any(F.col(text_col), dayfirst)
    return parse_layout(F.col(text_col), layout)


def typed_columns(layout: str | None, dayfirst: bool = False) -> dict:
    """Expressions of the eight cleaned columns over repaired text fields."""
    return {
        "invoiceno": F.col("InvoiceNo"),
        "stockcode": F.col("StockCode"),
        "description": F.col("Description"),
        "quantity": to_number(F.col("Quantity")),
        "invoicedate": parse_invoice_date("InvoiceDate", layout, dayfirst),
        "unitprice": to_number(F.col("UnitPrice")),
        "customerid": to_customer_id(F.col("CustomerID")),
        "country": F.col("Country"),
    }


def typed_feed(repaired: DataFrame, layout: str | None, dayfirst: bool = False, keep=()) -> DataFrame:
    """Repaired feed to typed cleaned columns, keeping the named extra columns first."""
    cols = typed_columns(layout, dayfirst)
    return repaired.select(*keep, *[expr.alias(name) for name, expr in cols.items()])
