"""Small invoice feeds made up for tests."""

from __future__ import annotations

from datetime import datetime

from invoicelab.sources.landing import FEED_SCHEMA

LINE = {
    "InvoiceNo": "1001",
    "StockCode": "22423",
    "Description": "TEA SET",
    "Quantity": "1",
    "InvoiceDate": "1/15/2024 10:00",
    "UnitPrice": "2.0",
    "CustomerID": "1",
    "Country": "France",
}


def feed_of(spark, lines: list[dict]):
    """Feed rows from changes to one ordinary line; ``file`` and ``received`` set the lineage."""
    rows = []
    for i, changes in enumerate(lines, 1):
        fields = {**LINE, **{k: v for k, v in changes.items() if k in LINE}}
        rows.append(
            (changes.get("file", "a.csv"), i, *fields.values(), changes.get("received", datetime(2024, 2, 1)))
        )
    return spark.createDataFrame(rows, FEED_SCHEMA)


def table_of(spark, lines: list[dict], folder) -> str:
    """The same rows written as the feed table of a new folder of tables."""
    feed_of(spark, lines).write.parquet(f"{folder}/invoice_lines.parquet")
    return str(folder)
