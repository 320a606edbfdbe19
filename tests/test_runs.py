"""Runs that write their outputs: they must give back what the batch job computes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from row_compare import assert_same_rows
from invoicelab.jobs import feed, incremental, runs
from invoicelab.jobs.feed import read_feed
from invoicelab.operators import cleaning
from invoicelab.operators.exact_sums import exact_mean, exact_sum
from invoicelab.operators.reports import summary_by_region
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.sources.feed import CLEAN_COLUMNS
from made_up_feed import feed_of


def test_full_run_writes_fact_and_reports(spark, small):
    fact = runs.sales_etl_run(spark, small)
    assert_same_rows(fact, feed.enrich_sales(spark, small))
    first = fact.count()
    # A rerun replaces the outputs (the first result's files are gone).
    again = runs.sales_etl_run(spark, small)
    assert again.count() == first


def test_csv_round_trip(spark, odd):
    assert_same_rows(runs.write_cleaned(spark, odd), feed.enrich_sales(spark, odd))


def test_partitioned_parquet_round_trip(spark, small):
    assert_same_rows(runs.write_parquet_fact(spark, small), feed.enrich_sales(spark, small))


def test_written_reports_have_the_query_row_counts(spark, small):
    counts = dict(runs.write_reports(spark, small).collect())
    assert counts["cleaned_data"] == feed.enrich_sales(spark, small).count()
    assert counts["summary_by_region"] == feed.region_summary(spark, small).count()
    assert counts["summary_monthly_totals"] == feed.monthly_totals(spark, small).count()
    assert counts["date_dimension"] == feed.date_dimension(spark, small).count()


def test_reconciliation_agrees_every_month(spark, small):
    rec = runs.revenue_reconciliation(spark, small)
    assert rec.count() == feed.monthly_totals(spark, small).count()
    assert rec.filter(~F.col("matches")).count() == 0


def test_incremental_runs_equal_one_full_run(spark, odd, tmp_path):
    raw = read_feed(spark, odd)
    state = str(tmp_path / "pipeline")
    taken = [incremental.run_once(raw, state, cut) for cut in incremental.landing_cutoffs(raw, 4)]
    assert sum(taken) == raw.select("source_file").distinct().count()
    # A run after everything landed takes nothing and changes nothing.
    assert incremental.run_once(raw, state) == 0
    assert_same_rows(incremental.fact_table(spark, state), feed.enrich_sales(spark, odd))
    assert_same_rows(incremental.summary_table(spark, state, "summary_by_region"), feed.region_summary(spark, odd))
    assert_same_rows(incremental.summary_table(spark, state, "summary_by_category"), feed.category_summary(spark, odd))
    assert_same_rows(
        incremental.summary_table(spark, state, "summary_monthly_totals"), feed.monthly_totals(spark, odd)
    )
    assert_same_rows(incremental.calendar_table(spark, state), feed.date_dimension(spark, odd))


def test_a_run_stopped_at_any_write_loses_and_doubles_nothing(spark, tmp_path, monkeypatch):
    early, late = datetime(2024, 2, 1), datetime(2024, 3, 1)
    raw = feed_of(
        spark,
        [
            {"received": early},
            {"received": early, "CustomerID": None},
            {"received": late, "file": "b.csv", "Quantity": "7"},
            {"received": late, "file": "b.csv"},
            {"received": late, "file": "b.csv", "InvoiceDate": "2/3/2024 8:00", "CustomerID": None},
        ],
    )
    state = str(tmp_path / "pipeline")
    assert incremental.summary_table(spark, state, "summary_by_region").count() == 0
    assert incremental.fact_table(spark, state).count() == incremental.calendar_table(spark, state).count() == 0
    assert incremental.run_once(raw, state, early) == 1
    before = incremental.fact_table(spark, state).collect()

    class Stopped(Exception):
        pass

    step = writes = 0
    left = None

    def stopping(write):
        def wrapped(*args):
            nonlocal left
            if left == 0:
                raise Stopped
            left -= 1
            write(*args)

        return wrapped

    monkeypatch.setattr(incremental, "write_parquet", stopping(incremental.write_parquet))
    monkeypatch.setattr(incremental, "append_parquet", stopping(incremental.append_parquet))
    while True:
        left = writes
        try:
            step = incremental.run_once(raw, state)
            break
        except Stopped:
            assert sorted(map(str, incremental.fact_table(spark, state).collect())) == sorted(map(str, before))
            writes += 1
    assert step == 1 and writes == 9
    assert_same_rows(incremental.fact_table(spark, state), plan.enrich_sales(raw))
    totals = incremental.summary_table(spark, state, "summary_monthly_totals").orderBy("year", "month").collect()
    assert [tuple(r) for r in totals] == [(2024, 1, 18.0, 6.0, 9.0, 1), (2024, 2, 2.0, 2.0, 1.0, 0)]
    assert incremental.calendar_table(spark, state).count() == 20
    assert incremental.unread_versions(spark, state).count() > 0


def test_a_run_writes_only_the_lines_it_adds(spark, tmp_path):
    state, early, late = str(tmp_path / "pipeline"), datetime(2024, 2, 1), datetime(2024, 3, 1)
    raw = feed_of(
        spark,
        [
            *[{"received": early, "Quantity": str(n)} for n in range(1, 6)],
            *[{"received": late, "file": "b.csv", "Quantity": n} for n in ("5", "6", "6", "-1")],
        ],
    )
    written = []
    for until in (early, late):
        incremental.run_once(raw, state, until)
        written.append(spark.read.parquet(f"{state}/cleaned_data").count())
    assert written == [5, 6]
    assert_same_rows(incremental.fact_table(spark, state), plan.enrich_sales(raw))
    assert_same_rows(incremental.summary_table(spark, state, "summary_by_region"), summary_by_region(plan.enrich_sales(raw), FEED_ROLES))


def test_combined_totals_add_both_sources(spark, small):
    combined = runs.combined_monthly_totals(spark, small)
    per = combined.groupBy("year", "month").pivot("source", ["feed", "ledger", "all"]).agg(F.first("lines"))
    bad = per.filter(F.coalesce("feed", F.lit(0)) + F.coalesce("ledger", F.lit(0)) != F.col("all"))
    assert bad.count() == 0


def test_a_late_line_reads_the_customer_totals_of_its_month_only(spark, tmp_path, capsys):
    state = str(tmp_path / "pipeline")
    lines = [{"InvoiceNo": str(n), "InvoiceDate": f"{n % 6 + 1}/5/2024 9:00"} for n in range(60)]
    incremental.run_once(feed_of(spark, lines), state)
    spark.range(1).selectExpr("2024L year", "3L month", "0 bucket").write.parquet(f"{state}/late")
    late = spark.read.parquet(f"{state}/late").filter("bucket >= 0")
    beside = incremental.totals_beside(spark, state, late)
    assert {(r.month, r.bucket == 0) for r in beside.collect()} == {(3, False)}
    capsys.readouterr()
    beside.explain("formatted")
    scans = [part for part in capsys.readouterr().out.split("\n\n") if "/customer_totals" in part]
    # One condition on the month comes from the newest versions, the other from the late line.
    assert scans and all(s.count("dynamicpruningexpression(month#") >= 2 for s in scans)


def test_a_run_looks_for_new_files_among_recent_lines_only(spark, tmp_path, capsys):
    state = str(tmp_path / "pipeline")
    day = lambda n: datetime(2024, 2, n)
    first = [
        {"received": day(1), "InvoiceNo": "1"},
        # The second file is still arriving when the first run starts.
        {"received": day(5), "file": "b.csv", "InvoiceNo": "2"},
        {"received": day(12), "file": "b.csv", "InvoiceNo": "3"},
        {"received": day(10), "file": "c.csv", "InvoiceNo": "4"},
    ]
    assert incremental.arrived_from(spark, state) is None
    assert incremental.run_once(feed_of(spark, first), state, day(10)) == 2
    assert incremental.arrived_from(spark, state) == day(4)
    assert incremental.run_once(feed_of(spark, first), state) == 1
    assert incremental.arrived_from(spark, state) == day(11)

    # One file arrives at the time of the last one taken, one turns up days after its arrival time.
    later = [*first, {"received": day(12), "file": "d.csv", "InvoiceNo": "5"}, {"received": day(3), "file": "e.csv", "InvoiceNo": "6"}]
    feed_of(spark, later).write.parquet(f"{tmp_path}/feed")
    raw = spark.read.parquet(f"{tmp_path}/feed")
    capsys.readouterr()
    incremental.new_files(raw, state, day(11)).explain("formatted")
    assert capsys.readouterr().out.count(",2024-02-11") == 2  # pushed into the scans of the feed and of the finished files
    assert incremental.run_once(raw, state) == 1
    assert incremental.run_once(raw, state) == 0
    assert incremental.run_once(raw, state, all_arrivals=True) == 1
    assert_same_rows(incremental.fact_table(spark, state), plan.enrich_sales(raw))


def test_sums_are_the_same_in_any_order(spark):
    amounts = [0.1, 0.2, 0.3, 1e-9, 0.0, None, 2.5e15, 1234567.891] * 3
    rows = spark.createDataFrame([(x,) for x in amounts], "x double")
    assert rows.agg(exact_sum("x"), exact_mean("x")).first() == (7500000003703705.0, 7500000003703705.0 / 21)
    small = [x for x in amounts if x is not None and 0.01 < x < 1e9]
    sums = {spark.createDataFrame([(x,) for x in order], "x double").agg(exact_sum("x")).first()[0] for order in (small, sorted(small), sorted(small)[::-1])}
    assert sums == {3703705.473}
    assert rows.filter("x is null").agg(exact_sum("x"), exact_mean("x")).first() == (None, None)


def test_batch_and_incremental_figures_are_equal_to_the_last_digit(spark, odd, tmp_path):
    raw, state = read_feed(spark, odd), str(tmp_path / "pipeline")
    for cut in incremental.landing_cutoffs(raw, 3):
        incremental.run_once(raw, state, cut)
    written = runs.read_written(spark, runs.run_feed(raw, str(tmp_path / "batch"), exact=True), "parquet")
    assert written["cleaned_data"].exceptAll(incremental.fact_table(spark, state)).isEmpty()
    for name in incremental.SUMMARY_SCHEMAS:
        assert written[name].exceptAll(incremental.summary_table(spark, state, name)).isEmpty()
        assert written[name].count() == incremental.summary_table(spark, state, name).count()


def test_lines_that_arrived_together_are_dealt_out_before_typing(spark, capsys):
    plan.spread(feed_of(spark, [{}])).explain()
    assert "hashpartitioning(source_file" in capsys.readouterr().out


def test_counts_beside_the_cleaned_lines_equal_the_audit(spark, odd):
    typed = plan.typed_lines(read_feed(spark, odd))
    clean = cleaning.clean(typed, FEED_ROLES, list(CLEAN_COLUMNS))
    beside = cleaning.audit_beside(typed, clean, FEED_ROLES)
    assert beside.collect() == cleaning.audit(typed, FEED_ROLES, list(CLEAN_COLUMNS)).collect()


def test_a_run_with_many_or_few_repeated_lines_rejects_the_same(spark, odd, tmp_path, monkeypatch):
    lines = plan.lines_beside_raw(read_feed(spark, odd))
    for most in (0, runs.MOST_SENT_HASHES):
        monkeypatch.setattr(runs, "MOST_SENT_HASHES", most)
        runs._write_rejected(lines, str(tmp_path / str(most)))
        assert_same_rows(spark.read.parquet(f"{tmp_path}/{most}/rejected_lines"), plan.rejected_lines(read_feed(spark, odd)))
