"""Per-file CSV runs: parsing against Python's csv module, and made-up files with odd layouts."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from invoicelab.jobs import exports
from invoicelab.sources.export_files import BOM
from row_compare import assert_rows_close

EXPORT_SCHEMA = "file_name string, exported_at timestamp_ntz, body binary"


def _decode(body: bytes) -> str:
    if body.startswith(BOM):
        body = body[len(BOM):]
    try:
        return body.decode("utf-8")
    except UnicodeDecodeError:
        return body.decode("latin-1")


def _blank(record: list[str]) -> bool:
    """A line with nothing but spaces and tabs."""
    return not record or (len(record) == 1 and not record[0].strip(" \t"))


def _python_cells(body: bytes) -> list[tuple]:
    """Brute force: (record_no, position, column_name, value) by Python's csv reader."""
    text = _decode(body)
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if not _blank(r)]
    header, data = records[0], records[1:]
    out = []
    for i, rec in enumerate(data, start=1):
        for j, name in enumerate(header, start=1):
            out.append((i, j, name, rec[j - 1] if j <= len(rec) else None))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_csv_scan_matches_python_csv(spark, which, request):
    small = request.getfixturevalue(which)
    files = spark.read.parquet(f"{small}/export_files.parquet").collect()
    ours = {}
    for r in exports.csv_scan(spark, small).collect():
        ours.setdefault(r["file_name"], []).append((r["record_no"], r["position"], r["column_name"], r["value"]))
    status = {r["file_name"]: r["status"] for r in exports.export_file_validation(spark, small).collect()}
    checked = 0
    for f in files:
        if status[f["file_name"]] != "ok":
            continue
        assert sorted(ours.get(f["file_name"], [])) == sorted(_python_cells(bytes(f["body"])))
        checked += 1
    assert checked > 0


def _file(name: str, text: str, encoding: str, bom: bool = False) -> tuple:
    body = text.encode(encoding)
    return (name, dt.datetime(2024, 1, 1), (BOM if bom else b"") + body)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    # Made-up shop files: a day-first UTF-8 file with a byte-order mark, quoted
    # commas and line breaks, a repeated line and a cancellation; a Latin-1
    # file with other header spellings, no country column and an extra column.
    first = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\r\n"
        '1001,85123A,"MUG, ""BIG""",2,13/01/2024 10:00,2.50,17850.0,France\r\n'
        '1001,85123A,"MUG, ""BIG""",2,13/01/2024 10:00,2.5,17850,France\r\n'
        'C1002,POST,"LINE\nBREAK",1,14/01/2024 11:00,1.00,,France\r\n'
        "\r\n"
        "1003,gift_0001_10,Café,3,02/02/2024 09:15,4.00,12345,Deutschland\r\n"
    )
    second = (
        " Invoice No ,Stock-Code,description,Quantity,Invoice/Date,Unit-Price,customer_id,Channel\n"
        "2001,22,Crème,5,1/2/2024 8:00,1.00,,web\n"
        "2002,23,Plain,0,1/3/2024 8:00,1.00,7,store\n"
    )
    rows = [_file("a.csv", first, "utf-8", bom=True), _file("b.csv", second, "latin-1")]
    folder = tmp_path_factory.mktemp("exports")
    spark.createDataFrame(rows, EXPORT_SCHEMA).write.parquet(f"{folder}/export_files.parquet")
    return str(folder)


def test_encoding_and_date_order_per_file(spark, made_up):
    enc = {r["file_name"]: (r["encoding"], r["has_bom"]) for r in exports.detect_encoding(spark, made_up).collect()}
    assert enc == {"a.csv": ("UTF-8", True), "b.csv": ("ISO-8859-1", False)}
    order = {r["file_name"]: r["dayfirst"] for r in exports.file_date_order(spark, made_up).collect()}
    assert order == {"a.csv": True, "b.csv": False}


def test_roles_bound_from_header_spellings(spark, made_up):
    roles = {
        (r["file_name"], r["role"]): r["column_name"] for r in exports.resolve_roles(spark, made_up).collect()
    }
    assert roles[("b.csv", "invoice")] == "invoice_no"
    assert roles[("b.csv", "date")] == "invoice_date"
    assert roles[("b.csv", "country")] is None


def test_each_file_cleaned_on_its_own(spark, made_up):
    fact = exports.export_file_etl(spark, made_up).collect()
    by_file = {}
    for r in fact:
        by_file.setdefault(r["file_name"], []).append(r)
    a = sorted(by_file["a.csv"], key=lambda r: r["invoice_no"])
    assert [r["invoice_no"] for r in a] == ["1001", "1003"]
    assert a[0]["description"] == 'MUG, "BIG"'
    assert a[0]["invoice_date"] == dt.datetime(2024, 1, 13, 10, 0)
    assert a[1]["description"] == "Café" and a[1]["category"] == "gift"
    b = by_file["b.csv"]
    assert [r["invoice_no"] for r in b] == ["2001"]
    assert b[0]["invoice_date"] == dt.datetime(2024, 1, 2, 8, 0)
    assert b[0]["description"] == "Crème" and b[0]["country"] is None
    audit = {r["file_name"]: r.asDict() for r in exports.file_cleaning_audit(spark, made_up).collect()}
    assert audit["a.csv"]["raw_rows"] == 4 and audit["a.csv"]["duplicate"] == 1
    assert audit["a.csv"]["cancellation"] == 1 and audit["a.csv"]["clean_rows"] == 2
    assert audit["b.csv"]["non_positive_quantity"] == 1


def test_file_quarantine_matches_file_audit(spark, made_up):
    rejected = exports.export_file_rejected_lines(spark, made_up).collect()
    reasons = sorted((r["file_name"], r["record_no"], r["reason"]) for r in rejected)
    assert reasons == [("a.csv", 2, "duplicate"), ("a.csv", 3, "cancellation"), ("b.csv", 2, "non_positive_quantity")]


def test_reports_of_each_file(spark, made_up):
    assert_rows_close(
        exports.export_file_monthly_totals(spark, made_up).collect(),
        [("a.csv", 2024, 1, 5.0, 5.0, 2.0, 1), ("a.csv", 2024, 2, 12.0, 12.0, 3.0, 1), ("b.csv", 2024, 1, 5.0, 5.0, 5.0, 0)],
    )
    assert_rows_close(  # b.csv has no country column
        exports.export_file_region_summary(spark, made_up).collect(),
        [("a.csv", "France", 2024, 1, 5.0, 2.5, 2.0, 1), ("a.csv", "Deutschland", 2024, 2, 12.0, 4.0, 3.0, 1)],
    )
    assert_rows_close(
        exports.export_file_category_summary(spark, made_up).collect(),
        [("a.csv", "MISC", 2024, 1, 5.0, 0.3, 2.0), ("a.csv", "gift", 2024, 2, 12.0, 0.3, 3.0), ("b.csv", "MISC", 2024, 1, 5.0, 0.3, 5.0)],
    )


def test_calendar_of_each_file_spans_its_own_sales(spark, made_up):
    days = sorted((r["file_name"], r["date"]) for r in exports.export_file_calendar(spark, made_up).collect())
    assert days == [*(("a.csv", dt.date(2024, 1, 13) + dt.timedelta(n)) for n in range(21)), ("b.csv", dt.date(2024, 1, 2))]
    joined = exports.export_file_calendar_join(spark, made_up).collect()
    assert sorted((r["invoice_no"], r["date"], r["month_name"]) for r in joined) == [
        ("1001", dt.date(2024, 1, 13), "January"), ("1003", dt.date(2024, 2, 2), "February"), ("2001", dt.date(2024, 1, 2), "January")
    ]


def _export_folder(spark, tmp_path, bodies: dict[str, str]) -> str:
    """A folder with an export_files table of made-up CSV files."""
    rows = [(name, bytearray(body.encode("utf-8"))) for name, body in bodies.items()]
    table = spark.createDataFrame(rows, "file_name string, body binary").selectExpr("file_name", "timestamp_ntz'2024-05-01 00:00:00' exported_at", "body")
    table.write.parquet(f"{tmp_path}/export_files.parquet")
    return str(tmp_path)


def test_made_up_files_keep_long_values_dotted_dates_and_empty_files(spark, tmp_path):
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    line = "536365,A1,x,1,03.04.2024 08:00,2.5,17850,France"
    long = "1" * 39
    folder = _export_folder(
        spark, tmp_path, {"two.csv": f"{header},Ref\n{line},{long}1\n{line},{long}2\n", "empty.csv": f"{header}\n", "dots.csv": f"{header}\n{line}\n"}
    )
    audit = {r.file_name: r for r in exports.file_cleaning_audit(spark, folder).collect()}
    assert {name: (r.raw_rows, r.clean_rows) for name, r in audit.items()} == {"two.csv": (2, 2), "empty.csv": (0, 0), "dots.csv": (1, 1)}
    # The vote is a tie, which is not day-first; dotted dates are read day-first all the same.
    order = {r.file_name: r.dayfirst for r in exports.file_date_order(spark, folder).collect()}
    assert order == {"two.csv": False, "empty.csv": False, "dots.csv": False}
    days = {(r.file_name, str(r.invoice_date.date())) for r in exports.export_file_etl(spark, folder).collect()}
    assert days == {("dots.csv", "2024-04-03"), ("two.csv", "2024-04-03")}


def test_header_names_and_types_of_other_columns(spark, tmp_path):
    names = "InvoiceNo, Ship-To/Site ,ship to site,Invoice  Day\n1,a,b,c\n"
    types = 'InvoiceNo,whole,real,flag,word,void\n1,+1,1,True,1,\n2,-22,2.5e3,false,x,NA\n3,NA,inf,,2,\n'
    folder = _export_folder(spark, tmp_path, {"names.csv": names, "types.csv": types})
    found = exports.normalize_columns(spark, folder).filter("file_name = 'names.csv'").orderBy("position").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "InvoiceNo", "invoiceno", False),
        (2, " Ship-To/Site ", "ship_to_site", True),
        (3, "ship to site", "ship_to_site", True),
        (4, "Invoice  Day", "invoice__day", False),
    ]
    kinds = {r["column_name"]: r["inferred_type"] for r in exports.infer_types(spark, folder).collect() if r["file_name"] == "types.csv"}
    assert kinds == {"whole": "integer", "real": "float", "flag": "boolean", "word": "string", "void": "float"}
