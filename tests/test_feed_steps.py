"""Each step of the feed job on made-up lines whose results are worked out by hand."""

from __future__ import annotations

import pytest

from invoicelab.jobs import feed
from made_up_feed import table_of

# Made-up invoice lines; row numbers count from 1.
LINES = [
    {},
    {"UnitPrice": " 2.00 "},  # equal to the first once typed
    {"InvoiceNo": " c1002 ", "Quantity": "-1"},
    {"InvoiceNo": "A1003"},
    {"InvoiceNo": "١٢٣", "CustomerID": "2", "Quantity": "3"},
    {"InvoiceNo": "12.0"},
    {"InvoiceNo": "NA"},
    {"Quantity": "0"},
    {"Quantity": "many"},
    {"UnitPrice": "-2"},
    {"UnitPrice": "1,000"},
    {"InvoiceDate": "2/30/2024 8:00"},
    {"InvoiceDate": "N/A"},  # no date either, so equal to the one before
    {"InvoiceDate": "2/1/2024 9:00", "Quantity": "4"},
    {"CustomerID": "", "Quantity": "5"},
    {"CustomerID": "NA", "Quantity": "7"},
    {"CustomerID": "guest", "InvoiceDate": "2/2/2024 9:00", "UnitPrice": "4"},
]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    return table_of(spark, LINES, tmp_path_factory.mktemp("feed"))


@pytest.mark.parametrize(
    "step, removed",
    [
        (feed.drop_invalid_dates, {12, 13}),
        (feed.drop_cancellations, {3}),
        (feed.keep_numeric_invoices, {3, 4, 6, 7}),
        (feed.positive_quantity, {3, 8, 9}),
        (feed.positive_price, {10, 11}),
    ],
)
def test_each_filter_removes_its_lines_and_leaves_the_rest_as_read(spark, made_up, step, removed):
    raw = spark.read.parquet(f"{made_up}/invoice_lines.parquet")
    want = sorted(tuple(r) for r in raw.collect() if r["row_no"] not in removed)
    kept = step(spark, made_up)
    assert kept.columns == raw.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == sorted(want, key=lambda r: r[1])


def test_lines_equal_once_typed_are_one(spark, made_up):
    rows = feed.drop_duplicates(spark, made_up).collect()
    assert len(rows) == len(set(rows)) == len(LINES) - 2
    assert sum(r["invoicedate"] is None for r in rows) == 1


def test_customer_means_by_month_and_over_all_time(spark, made_up):
    # By line value: customer 1 bought for 2 and 8, customer 2 for 6, and
    # anonymous customers for 10 and 14 in January and for 4 in February.
    monthly = {r["total_price"]: r["revenue_per_customer"] for r in feed.with_revenue_per_customer(spark, made_up).collect()}
    assert monthly == {2: 2, 8: 8, 6: 6, 10: 12, 14: 12, 4: 4}
    overall = {r["total_price"]: r["revenue_per_customer"] for r in feed.with_revenue_per_customer_overall(spark, made_up).collect()}
    assert overall == pytest.approx({2: 5, 8: 5, 6: 6, 10: 28 / 3, 14: 28 / 3, 4: 28 / 3})


def test_one_row_per_customer_and_month(spark, made_up):
    assert {tuple(r) for r in feed.customer_months(spark, made_up).collect()} == {
        (1, 2024, 1, 1, 2.0, 2.0),
        (1, 2024, 2, 1, 8.0, 8.0),
        (2, 2024, 1, 1, 6.0, 6.0),
        (None, 2024, 1, 2, 24.0, 12.0),
        (None, 2024, 2, 1, 4.0, 4.0),
    }


def test_date_sample_is_the_first_thousand_in_file_order(spark, tmp_path):
    lines = [{"file": "b.csv"}] * 1002 + [{"file": "a.csv"}, {"file": "a.csv", "InvoiceDate": "NA"}, {"file": "a.csv", "InvoiceDate": "  "}]
    sample = feed.date_sample(spark, table_of(spark, lines, tmp_path)).orderBy("sample_pos").collect()
    date = "1/15/2024 10:00"
    want = [("a.csv", 1003, date), ("a.csv", 1005, ""), *(("b.csv", n, date) for n in range(1, 999))]
    assert [tuple(r) for r in sample] == [(i, *row) for i, row in enumerate(want, 1)]
