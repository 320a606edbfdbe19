"""Runs over CSV files by path; all files here are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from invoicelab.functions.dates import parse_with_layout_column
from invoicelab.jobs import exports
from invoicelab.operators.date_vote import date_sample, first_stretches, vote
from invoicelab.sources.export_files import WHOLE_LINE_PATTERN

HEADER = "Invoice No,Stock Code,Description,Quantity,Invoice/Date,Unit-Price,Customer ID,Country\n"
LINE = '1001,22423,"SET, ""RED""\nLARGE",2,3/10/2024 2:30,1.5,17850.0,France\n'


@pytest.mark.parametrize(
    "line, whole",
    [('a,"b,c",d', True), ('a,"b ""c"" d"', True), ('5" pipe,x', True), ('5" pipe,"long', False), ('a,"b ""', False), ('text" 6" x",y', True), ('"', False), ("", True)],
)
def test_lines_that_end_inside_a_quoted_field_are_found(spark, line, whole):
    table = spark.createDataFrame([(line,)], "line string")
    assert table.filter(F.col("line").rlike(WHOLE_LINE_PATTERN)).count() == whole


@pytest.mark.parametrize(
    "text, expected",
    [
        ("5 Jan 2023 14:05:30", datetime(2023, 1, 5, 14, 5, 30)),
        ("Feb 5, 2023 2:05:30 PM", datetime(2023, 2, 5, 14, 5, 30)),
        ("3/25/23 14:05:30", datetime(2023, 3, 25, 14, 5, 30)),
        ("25/3/69 14:05", datetime(1969, 3, 25, 14, 5)),
        ("2/29/68", datetime(2068, 2, 29)),
        ("2023-04-05T14:05:30", datetime(2023, 4, 5, 14, 5, 30)),
        ("2023-03-12T04:30:30+02:00", datetime(2023, 3, 12, 2, 30, 30)),
        ("2023-03-12T02:30:30Z", datetime(2023, 3, 12, 2, 30, 30)),
        ("05-Jun-2023", datetime(2023, 6, 5)),
        ("4/5/2023 2:05 AM", datetime(2023, 4, 5, 2, 5)),
    ],
)
def test_dates_of_other_systems_are_read(spark, text, expected):
    sample = spark.createDataFrame([(1, text)], "sample_pos int, raw_date string")
    choice = vote(sample, wide=True).first()
    parsed = parse_with_layout_column(F.col("raw_date"), F.lit(choice["layout"]), F.lit(choice["dayfirst"]), wide=True)
    assert sample.select(parsed).first()[0] == expected and vote(sample).first()["layout"] is None


def test_a_large_file_is_not_sorted_for_its_first_dates(spark):
    date = F.when(F.col("id") % 2 == 1, F.col("id").cast("string"))
    file = F.when(F.col("id") < 40_000, "a").otherwise("b")
    lines = spark.range(50_000).select(file.alias("_file"), F.lit(0).alias("_block"), F.col("id").alias("_row"), date.alias("when"))
    stretch = [F.col("_block"), F.shiftright("_row", 10)]
    left = first_stretches(lines.filter("when is not null"), ("_file",), stretch, 1000).groupBy("_file").count()
    assert sorted(map(tuple, left.collect())) == [("a", 1024), ("b", 1504)]
    order = ["_block", "_row"]
    short, whole = (date_sample(lines, "when", order, ("_file",), stretch=s) for s in (stretch, None))
    assert sorted(short.collect()) == sorted(whole.collect()) and short.count() == 2000


def dropped(spark, folder, files: dict[str, str]) -> str:
    rows = [(name, datetime(2024, 2, 1), bytearray(text.encode())) for name, text in files.items()]
    table = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, body binary")
    table.write.mode("overwrite").parquet(f"{folder}/export_files.parquet")
    return str(folder)


def test_each_file_has_its_own_tables_and_unreadable_ones_are_set_aside(spark, tmp_path):
    plain = "InvoiceNo,Quantity,InvoiceDate,UnitPrice\n"
    files = {
        "shop/1": plain + "1,2,1/31/2024 10:00,1\n2,1,2/1/2024 10:00,1\n",
        "2": plain,
        "3": plain + '1,2\n1,2,3,4,"a,b",\n',
        "4": "",
    }
    folder = dropped(spark, tmp_path, files)
    listed = {(r["file_name"], r["report"]): (r["written"], r["rows"]) for r in exports.export_file_reports(spark, folder).collect()}
    reports = ("cleaned_data", "summary_by_region", "summary_by_category", "summary_monthly_totals", "date_dimension")
    assert [listed.pop(("shop/1", r)) for r in reports] == [(True, 2), (False, 0), (True, 2), (True, 2), (True, 2)]
    assert [listed.pop(("2", r)) for r in reports] == [(True, 0), (False, 0), (True, 0), (True, 0), (False, 0)]
    assert not listed

    broken = [tuple(r)[:2] + tuple(r)[3:] for r in exports.quarantined_files(spark, folder).orderBy("file_name").collect()]
    assert broken == [
        ("3", 2, "too_many_fields", 4, 6, ["1", "2", "3", "4", "a,b", ""]),
        ("4", None, "no_header", 0, None, None),
    ]

    # The second run no longer has the first file: its tables go.
    folder = dropped(spark, tmp_path, {"2": plain})
    assert exports.export_file_reports(spark, folder).filter("rows > 0").count() == 0


def test_reports_do_not_open_the_folders_of_every_file_again(spark, tmp_path):
    lines = "InvoiceNo,Quantity,InvoiceDate,UnitPrice,Country\n1,2,1/31/2024 10:00,1,France\n2,1,2/1/2024 10:00,1,Italy\n"
    files = exports.read_exports(spark, dropped(spark, tmp_path, {"a": lines, "b": lines + lines[-28:].replace("2,1", "3,1")}))
    tables = exports.write_file_tables(files, str(tmp_path / "out"))
    assert all("/all_files/" in path for table in tables.values() for path in table.inputFiles())
    for name, table in tables.items():
        apart = spark.read.parquet(str(tmp_path / "out" / name)).select(*table.columns)
        assert apart.count() > 0 and sorted(map(str, apart.collect())) == sorted(map(str, table.collect()))


def test_dotted_dates_are_read_day_first_whatever_the_vote(spark, tmp_path):
    lines = "InvoiceNo,Quantity,InvoiceDate,UnitPrice\n1,2,13.02.2024 10:00,1\n2,2,14.02.2024 10:00,1\n"
    folder = dropped(spark, tmp_path, {"a": lines, "b": lines.replace("13.", "03.").replace("14.", "04.")})
    order = {r["file_name"]: tuple(r)[1:] for r in exports.file_date_order(spark, folder).collect()}
    assert order == {"a": (False, "dd.MM.yyyy HH:mm"), "b": (False, "dd.MM.yyyy HH:mm")}
    got = exports.export_file_etl(spark, folder).groupBy("file_name").agg(F.min("invoice_date"), F.max("invoice_date")).collect()
    assert sorted(map(tuple, got)) == [("a", datetime(2024, 2, 13, 10), datetime(2024, 2, 14, 10)), ("b", datetime(2024, 2, 3, 10), datetime(2024, 2, 4, 10))]
