"""Cell-level functions on small rows built here, including odd values."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import functions as F

from invoicelab.functions.category import stock_category
from invoicelab.functions.dates import MONTH_FIRST, calendar_columns, parse_layout
from invoicelab.functions.numbers import to_customer_id, to_number
from invoicelab.functions.text import clean_text
from invoicelab.plans import feed as plan
from invoicelab.sinks.files import read_csv, write_csv


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def _apply(spark, values, fn):
    df = _one_column(spark, values)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_null_tokens_then_unicode_trim(spark):
    values = ["NA", " NA ", "　x ", None, "", "nan", "N/A", "None", "#N/A", "NULL", " a b "]
    assert _apply(spark, values, clean_text) == [None, "NA", "x", None, None, None, None, None, None, None, "a b"]


def test_numbers_only_from_plain_decimals(spark):
    values = ["1", "2.50", "1,000", "£5", "NaN", "inf", "1e999", "1d", "-2", ".5", "1e3", "many", None]
    assert _apply(spark, values, to_number) == [1.0, 2.5, None, None, None, None, None, None, -2.0, 0.5, 1000.0, None, None]


def test_customer_ids_must_be_integral(spark):
    values = ["17850.0", "17850", "17850.5", "abc", "1e3", None, "-3", "99999999999999999999"]
    assert _apply(spark, values, to_customer_id) == [17850, 17850, None, None, 1000, None, -3, None]


def test_stock_category_is_leading_ascii_letters(spark):
    values = ["85123A", "POST", "gift_0001_10", "BANK CHARGES", "m", None, "DOT", "ab12cd"]
    assert _apply(spark, values, stock_category) == ["MISC", "POST", "gift", "BANK", "m", "MISC", "DOT", "ab"]


FEED_SCHEMA = (
    "source_file string, row_no bigint, InvoiceNo string, StockCode string, Description string, "
    "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string, "
    "received_at timestamp_ntz"
)


def _feed(spark, dates):
    # Made-up feed rows that differ only in their date text.
    rows = [
        ("f1", i + 1, "1001", "A1", "thing", "1", d, "1.0", "1", "X", None) for i, d in enumerate(dates)
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_date_vote_picks_day_first_when_more_dates_read_that_way(spark):
    raw = _feed(spark, ["13/01/2024 10:00", "25/02/2024 09:30", "01/02/2024 08:00", None, "junk"])
    choice = plan.choose_date_layout(raw)
    assert choice.dayfirst is True


def test_date_vote_keeps_month_first_on_a_tie(spark):
    raw = _feed(spark, ["1/2/2024 10:00", "3/4/2024 09:30"])
    choice = plan.choose_date_layout(raw)
    assert choice.dayfirst is False
    parsed = plan.parsed_dates(raw, choice).orderBy("row_no").collect()
    assert str(parsed[0]["invoicedate"]) == "2024-01-02 10:00:00"


def test_dates_that_vote_by_value_decide_alike_in_any_order(spark):
    # The first thousand dates fit both orders; one day in the last rows tells.
    dates = ["01/02/2024 8:00"] * 1000 + [None, *(f"{d:02}/03/2024 9:00" for d in range(1, 29))]
    votes = {tuple(plan.feed_vote(_feed(spark, order), by_value=True).first()) for order in (dates, dates[::-1])}
    assert len(votes) == 1 and votes.pop()[1:3] == (29, True)
    assert plan.choose_date_layout(_feed(spark, dates)).dayfirst is False
    assert plan.choose_date_layout(_feed(spark, []), by_value=True) == plan.DateChoice(False, None)


def test_times_in_a_daylight_saving_gap_stay_as_written(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    hours = _apply(spark, ["3/10/2024 2:30", "11/3/2024 1:30", "2/30/2024 1:00", "1/1/9999 1:00"],
                   lambda v: parse_layout(v, MONTH_FIRST).cast("string"))
    assert hours == ["2024-03-10 02:30:00", "2024-11-03 01:30:00", None, None]


def test_calendar_attributes_equal_those_of_python(spark):
    first = date(2019, 12, 20)
    days = spark.createDataFrame([(first + timedelta(n),) for n in range(0, 1500, 3)], "day date")
    for row in days.select("day", *(c.alias(name) for name, c in calendar_columns(F.col("day")).items())).collect():
        day = row["day"]
        assert tuple(row)[1:] == (
            day.year, (day.month + 2) // 3, day.month, day.strftime("%B"), day.strftime("%Y-%m"), day.day, day.isoweekday(), day.isocalendar().week,
        )


def test_csv_output_keeps_every_character(spark, tmp_path):
    texts = ["\x01MUG\x00", " a ", "\t", "", None, 'x"y,\r\nz', "\u00a0", "\\"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    write_csv(table, f"{tmp_path}/out")
    assert [r["text"] for r in read_csv(spark, f"{tmp_path}/out", table.schema).orderBy("n").collect()] == texts
