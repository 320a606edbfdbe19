"""Dashboard questions over small feeds made up for the tests, with results worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from invoicelab.jobs import feed, insights
from invoicelab.operators.ranking import score_by_rank
from made_up_feed import table_of


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_retention_counts_each_customer_once_a_month(spark, tmp_path):
    folder = table_of(
        spark,
        [
            {"CustomerID": "1"},
            {"CustomerID": "1", "InvoiceNo": "1002"},
            {"CustomerID": "2"},
            {"CustomerID": "2", "InvoiceDate": "3/2/2024 9:00", "Quantity": "5"},
            {"CustomerID": "3", "InvoiceDate": "3/2/2024 9:00"},
            {"CustomerID": None},
        ],
        tmp_path,
    )
    assert rows(insights.customer_retention(spark, folder), "cohort_month", "months_since") == [
        (date(2024, 1, 1), 0, 2, 2, 1.0, 6.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5, 10.0),
        (date(2024, 3, 1), 0, 1, 1, 1.0, 2.0),
    ]


def test_trend_fills_months_without_sales(spark, tmp_path):
    folder = table_of(
        spark,
        [{"InvoiceDate": "11/5/2023 9:00"}, {"InvoiceDate": "1/5/2024 9:00"}, {"InvoiceDate": "11/5/2024 9:00", "Quantity": "3"}],
        tmp_path,
    )
    got = rows(insights.monthly_trend(spark, folder), "year", "month")
    assert len(got) == 13
    assert got[0] == (2023, 11, 2.0, None, None, None, None, 2.0)
    assert got[1] == (2023, 12, 0.0, 2.0, 0.0, None, None, 2.0)
    assert got[2] == (2024, 1, 2.0, 0.0, None, None, None, 2.0)
    assert got[12] == (2024, 11, 6.0, 0.0, None, 2.0, 3.0, 8.0)


def test_cancellations_lower_the_month_they_are_made_in(spark, tmp_path):
    cancelled = {"InvoiceNo": "c1001", "Quantity": "-1", "InvoiceDate": "2/1/2024 8:00"}
    folder = table_of(
        spark, [{}, {"Quantity": "4"}, cancelled, {**cancelled, "Quantity": " -1.0 "}, {**cancelled, "UnitPrice": "0"}], tmp_path
    )
    assert rows(insights.net_sales_by_month(spark, folder), "year", "month") == [
        (2024, 1, 10.0, 0.0, 10.0, 0),
        (2024, 2, 0.0, 2.0, -2.0, 1),
    ]


def test_a_line_arrives_with_its_first_copy(spark, tmp_path):
    late = datetime(2024, 3, 9)
    folder = table_of(spark, [{}, {"received": late}, {"received": late, "Quantity": "3"}], tmp_path)
    assert rows(insights.revenue_revisions(spark, folder), "arrival_month") == [
        (2024, 1, date(2024, 2, 1), 1, 2.0, 2.0, 0.25),
        (2024, 1, date(2024, 3, 1), 1, 6.0, 8.0, 1.0),
    ]


def test_products_take_their_most_used_name(spark, tmp_path):
    folder = table_of(
        spark,
        [
            {"StockCode": "post", "Description": "B"},
            {"StockCode": "POST", "Description": "A", "InvoiceDate": "1/20/2024 10:00"},
            {"StockCode": "POST", "Description": None, "Quantity": "2"},
            {"StockCode": "POST", "Description": None, "Quantity": "3"},
            {"StockCode": "7", "Description": None},
            {"StockCode": None},
        ],
        tmp_path,
    )
    assert rows(insights.product_dimension(spark, folder), "stockcode") == [
        ("7", None, "MISC", date(2024, 1, 15), date(2024, 1, 15), 1, 1.0, 2.0),
        ("POST", "A", "POST", date(2024, 1, 15), date(2024, 1, 20), 4, 7.0, 14.0),
    ]


def test_an_empty_feed_gives_empty_answers(spark, tmp_path):
    folder = table_of(spark, [{"InvoiceDate": None}], tmp_path)
    for job in (
        insights.customer_retention,
        insights.monthly_trend,
        insights.net_sales_by_month,
        insights.revenue_revisions,
        insights.product_dimension,
    ):
        assert job(spark, folder).count() == 0


def test_revenue_agrees_with_the_monthly_totals(spark, small):
    totals = {(r["year"], r["month"]): r["total_revenue"] for r in feed.monthly_totals(spark, small).collect()}
    for job, column in ((insights.net_sales_by_month, "gross_revenue"), (insights.revenue_revisions, "revenue")):
        sums: dict = {}
        for r in job(spark, small).collect():
            sums[r["year"], r["month"]] = sums.get((r["year"], r["month"]), 0.0) + r[column]
        assert all(abs(sums[k] - v) < 1e-6 * max(v, 1) for k, v in totals.items())


def test_invoices_take_the_customer_and_country_of_most_lines(spark, tmp_path):
    lines = [
        {"StockCode": "a1", "CustomerID": "7", "Country": "Spain"},
        {"StockCode": "A1", "CustomerID": "7", "Country": "", "Quantity": "3"},
        {"StockCode": "", "CustomerID": "5", "Country": "France", "InvoiceDate": "1/4/2024 9:00"},
        {"StockCode": "b", "CustomerID": None, "Country": None},
        {"InvoiceNo": "1002", "CustomerID": None, "Country": None},
    ]
    got = rows(insights.invoice_totals(spark, table_of(spark, lines, tmp_path)), "invoiceno")
    assert [r[0] for r in got] == ["1001", "1002"] and got[0][1] == datetime(2024, 1, 4, 9)
    assert got[0][2:] == (7, "France", 4, 2, 6.0, 12.0) and got[1][2:4] == (None, None)


def test_scores_follow_their_definition(spark):
    draw = random.Random(6)
    for values in ([draw.randint(0, 30) for _ in range(200)], [1.5], [2, 2, 2], list(range(5))):
        table = spark.createDataFrame([(float(v),) for v in values], "v double")
        got = sorted(tuple(r) for r in table.select("v", score_by_rank(table, F.col("v"))).collect())
        assert got == sorted((v, 1 + 5 * sum(w < v for w in values) // len(values)) for v in values)


def test_customers_are_scored_against_each_other(spark, tmp_path):
    lines = [{"CustomerID": str(n), "InvoiceNo": str(1000 + i), "InvoiceDate": f"1/{n}/2024 9:00"} for n in range(1, 6) for i in range(n)]
    got = rows(insights.customer_segments(spark, table_of(spark, [*lines, {"CustomerID": None}], tmp_path)), "customerid")
    assert got == [(n, date(2024, 1, n), 5 - n, n, 2.0 * n, n, n, n) for n in range(1, 6)]
