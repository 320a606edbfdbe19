"""Files sent again replace what their earlier version brought in."""

from __future__ import annotations

import pytest

from invoicelab.jobs import corrections, incremental
from invoicelab.operators import reports
from invoicelab.operators.calendar import calendar
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from made_up_feed import feed_of
from row_compare import assert_same_rows

CHOICE = plan.DateChoice(False, "M/d/yyyy H:mm")
SHARED = {"InvoiceNo": "1", "Quantity": "4"}
GOOD = [SHARED, {"InvoiceNo": "2", "CustomerID": None}]
FAULTY = [
    {**SHARED, "file": "b.csv"},
    {"file": "b.csv", "InvoiceNo": "3", "Quantity": "200"},
    {"file": "b.csv", "InvoiceNo": "4", "InvoiceDate": "5/9/2024 8:00"},
]
CORRECTED = [
    {"file": "b.csv", "InvoiceNo": "3", "Quantity": "2"},
    {"file": "b.csv", "InvoiceNo": "5", "InvoiceDate": "2/9/2024 8:00"},
]


def check_state(spark, state, raw):
    """Fact table, summaries and calendar are those of one run over ``raw``."""
    fact = plan.enrich_sales(raw, choice=CHOICE)
    assert_same_rows(corrections.fact_table(spark, state), fact)
    for name in reports.REPORT_NAMES:
        assert_same_rows(incremental.summary_table(spark, state, name), getattr(reports, name)(fact, FEED_ROLES))
    assert_same_rows(corrections.calendar_table(spark, state), calendar(fact, FEED_ROLES.date))


def test_a_corrected_file_replaces_its_first_version(spark, tmp_path):
    state = str(tmp_path / "pipeline")
    assert corrections.fact_table(spark, state).count() == corrections.calendar_table(spark, state).count() == 0
    assert corrections.take_delivery(feed_of(spark, GOOD + FAULTY), state, choice=CHOICE) == 2
    check_state(spark, state, feed_of(spark, GOOD + FAULTY))
    assert corrections.take_delivery(feed_of(spark, CORRECTED), state) == 1
    # May had lines of the first version only, and so is gone from every table.
    check_state(spark, state, feed_of(spark, GOOD + CORRECTED))
    assert corrections.take_delivery(feed_of(spark, CORRECTED), state) == 0


def test_a_file_corrected_to_nothing_takes_its_lines_along(spark, tmp_path):
    state = str(tmp_path / "pipeline")
    corrections.take_delivery(feed_of(spark, FAULTY), state, choice=CHOICE)
    corrections.take_delivery(feed_of(spark, [{"file": "b.csv", "Quantity": "0"}]), state)
    assert corrections.fact_table(spark, state).count() == corrections.calendar_table(spark, state).count() == 0


def test_a_delivery_stopped_at_any_write_is_taken_again(spark, tmp_path, monkeypatch):
    state = str(tmp_path / "pipeline")
    corrections.take_delivery(feed_of(spark, GOOD + FAULTY), state, choice=CHOICE)
    write = corrections.write_parquet

    class Stopped(Exception):
        pass

    for last in (1, 3, 4, 6):
        done = []

        def stopping(*args):
            if len(done) == last:
                raise Stopped
            done.append(write(*args))

        monkeypatch.setattr(corrections, "write_parquet", stopping)
        with pytest.raises(Stopped):
            corrections.take_delivery(feed_of(spark, CORRECTED), state)
        assert_same_rows(corrections.fact_table(spark, state), plan.enrich_sales(feed_of(spark, GOOD + FAULTY), choice=CHOICE))
    monkeypatch.setattr(corrections, "write_parquet", write)
    assert corrections.take_delivery(feed_of(spark, CORRECTED), state) == 1
    check_state(spark, state, feed_of(spark, GOOD + CORRECTED))


def test_lines_are_compared_and_put_in_months_with_one_shuffle(spark, capsys):
    lines = corrections._lines_of_files(feed_of(spark, GOOD + GOOD), CHOICE)
    distinct = corrections._distinct_lines(lines)
    assert distinct.count() == len(GOOD)
    capsys.readouterr()
    distinct.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
