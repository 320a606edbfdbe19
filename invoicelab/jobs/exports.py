"""Jobs over dropped CSV files (table ``export_files``), one cleaning run per file.

Every file is cleaned, deduplicated, enriched and summarized on its own, with
its own header, roles and date layout, exactly as if the job had been run once
per file. All files go through one Spark job, though: per-file decisions are
expressions on the file's row (see :mod:`invoicelab.sources.export_files`), and
the record rows of all files share the cleaning, enrichment and report code,
with ``file_name`` as an extra grouping key everywhere. Files with a record
longer than their header are quarantined by the validation step and give no
fact rows.

Each file is bounded in size, so the table grows by adding files; the work
is spread over files and, once exploded, over records.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.functions.dates import layout_name
from invoicelab.operators import cleaning
from invoicelab.operators.calendar import calendar, join_calendar
from invoicelab.operators.enrichment import DEFAULT_MARGIN, DERIVED_COLUMNS, enrich, with_line_measures
from invoicelab.operators.reports import summary_by_category, summary_by_region
from invoicelab.plans.roles import ROLE_ALIASES, ROLE_ORDER
from invoicelab.session import output_dir, read_table
from invoicelab.sinks.files import write_parquet
from invoicelab.sources.export_files import (
    FILE_ROLES,
    LINE_COLUMNS,
    PRESENCE,
    column_types,
    decoded,
    file_lines,
    parsed,
    presence,
    voted,
)

EXPORT_TABLE = "export_files"
FILE_KEY = ("file_name",)
ALL_FILES = "all_files"
# Columns compared by a file run's deduplication: the line columns and the
# values of the file's other columns in their inferred types.
DEDUP_COLUMNS: tuple[str, ...] = ("file_name", *LINE_COLUMNS, "extras")
FACT_COLUMNS: tuple[str, ...] = ("file_name", *LINE_COLUMNS, *DERIVED_COLUMNS)


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of dropped files, one row per file, dealt out so that many tasks parse them at once."""
    return read_table(spark, tables_dir, EXPORT_TABLE).repartition(*FILE_KEY)


# -- per-file checks -------------------------------------------------------------


def detect_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: UTF-8 when valid after any byte-order mark, else ISO-8859-1."""
    return decoded(read_exports(spark, tables_dir)).select("file_name", "encoding", "has_bom")


def export_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the files that cannot be read; per file: encoding, data records, roles found and parse status."""
    write_quarantine(read_exports(spark, tables_dir), output_dir(spark, "export_file_validation", tables_dir))
    files = parsed(read_exports(spark, tables_dir))
    roles_found = sum(F.col(f"pos_{r}").isNotNull().cast("bigint") for r in ROLE_ORDER)
    return files.select(
        "file_name",
        "encoding",
        F.size("records").cast("bigint").alias("records"),
        roles_found.alias("roles_found"),
        "status",
    )


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data record and header column of every file that parses."""
    files = parsed(read_exports(spark, tables_dir)).filter(~F.col("too_many"))
    records = files.select("file_name", "header", F.posexplode("records").alias("_r", "_fields"))
    cells = records.select(
        "file_name",
        (F.col("_r") + 1).cast("bigint").alias("record_no"),
        "_fields",
        F.posexplode("header").alias("_p", "column_name"),
    )
    return cells.select(
        "file_name",
        "record_no",
        (F.col("_p") + 1).cast("bigint").alias("position"),
        "column_name",
        F.try_element_at("_fields", F.col("_p") + 1).alias("value"),
    )


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and header position: raw name, normalized name, and whether it collides."""
    files = parsed(read_exports(spark, tables_dir))
    pairs = files.select(
        "file_name",
        "normalized",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw"), F.col("normalized").alias("norm"))).alias(
            "_p", "_h"
        ),
    )
    name = F.col("_h.norm")
    collides = F.size(F.filter("normalized", lambda n: n == name)) > 1
    return pairs.select(
        "file_name",
        (F.col("_p") + 1).cast("bigint").alias("position"),
        F.col("_h.raw").alias("raw_name"),
        name.alias("normalized_name"),
        collides.alias("collides"),
    )


def resolve_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven rows per file: each role and the normalized column bound to it (or null)."""
    files = parsed(read_exports(spark, tables_dir))
    bindings = F.array(
        *[
            F.struct(
                F.lit(role).alias("role"),
                F.try_element_at("normalized", F.col(f"pos_{role}")).alias("column_name"),
            )
            for role in ROLE_ALIASES
        ]
    )
    return files.select("file_name", F.inline(bindings))


def infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column bound to no role: the type inferred from all its values."""
    files = parsed(read_exports(spark, tables_dir))
    typed = files.select("file_name", F.explode(column_types(files)).alias("_t"))
    return typed.select("file_name", F.col("_t.column_name"), F.col("_t.inferred_type"))


def file_date_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: whether its dates are day-first and the layout its run uses."""
    files = voted(parsed(read_exports(spark, tables_dir)))
    return files.select(
        "file_name", F.coalesce("dayfirst", F.lit(False)).alias("dayfirst"), layout_name(F.col("layout")).alias("layout")
    )


# -- per-file runs -----------------------------------------------------------------


def cleaned_lines(lines: DataFrame) -> DataFrame:
    """Each file's surviving distinct lines, with its role flags."""
    kept = cleaning.keep_valid(lines, FILE_ROLES, presence())
    flags = list(PRESENCE.values())
    # The flags are fixed per file, so they never split a set of equal lines.
    return kept.select(*DEDUP_COLUMNS, *flags).distinct()


def file_fact(files: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Fact rows of every file run, with the role flags kept for the reports."""
    lines = cleaned_lines(file_lines(files))
    out = enrich(lines.drop("extras"), FILE_ROLES, margin, group_cols=FILE_KEY)
    # A file without a customer column has no per-customer mean.
    return out.withColumn(
        "revenue_per_customer", F.when(F.col(PRESENCE["customer"]), F.col("revenue_per_customer"))
    )


def file_measured(files: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Each file run's cleaned lines with per-line measures only, for the reports."""
    return with_line_measures(cleaned_lines(file_lines(files)).drop("extras"), FILE_ROLES, margin)


def export_file_etl(spark: SparkSession, tables_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write every file's fact table and reports; return all fact rows, each naming its file."""
    out = output_dir(spark, "export_file_etl", tables_dir)
    return write_file_tables(read_exports(spark, tables_dir), out, margin)["cleaned_data"].select(*FACT_COLUMNS)


def file_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsing file: raw records, records lost to each rule, clean rows."""
    # A file with a header and no records has counts of zero.
    lines = file_lines(read_exports(spark, tables_dir), keep_empty=True)
    return cleaning.audit(
        lines, FILE_ROLES, list(DEDUP_COLUMNS[1:]), group_cols=FILE_KEY, present=presence(), counted="record_no"
    )


def export_file_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file quarantine: each record a file's run removes, with the first rule it fails.

    A record is named by its file and record number; among records of one
    file that are equal once cleaned, the first is kept and the others are
    listed as duplicates.
    """
    lines = file_lines(read_exports(spark, tables_dir))
    key = ["file_name", "record_no"]
    out = cleaning.rejected(
        lines, FILE_ROLES, list(DEDUP_COLUMNS), record_key=key, output=[*key, *LINE_COLUMNS], present=presence()
    )
    return out.select(*key, *LINE_COLUMNS, "reason")


def _when_role(role: str, value: Column, name: str) -> Column:
    """An aggregate that is null for files lacking ``role``."""
    return F.when(F.bool_and(F.col(PRESENCE[role])), value).alias(name)


def file_reports(fact: DataFrame) -> dict[str, DataFrame]:
    """The summaries and the calendar of each file's run, from lines that keep the role flags."""
    return {
        "summary_by_region": summary_by_region(fact.filter(F.col(PRESENCE["country"])), FILE_ROLES, group_cols=FILE_KEY),
        "summary_by_category": summary_by_category(fact, FILE_ROLES, group_cols=FILE_KEY),
        "summary_monthly_totals": fact.groupBy("file_name", "year", "month").agg(
            F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_revenue"),
            F.avg("total_price").alias("avg_order_value"),
            F.sum("quantity").alias("items_sold"),
            _when_role("customer", F.count_distinct("customer_id").cast("bigint"), "unique_customers"),
        ),
        "date_dimension": calendar(fact, "invoice_date", group_cols=FILE_KEY),
    }


def _report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return file_reports(file_measured(read_exports(spark, tables_dir)))[name]


def export_file_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, year and month: revenue, mean line value, units, distinct customers."""
    return _report(spark, tables_dir, "summary_monthly_totals")


def export_file_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file with a country column: the country summary of its run."""
    return _report(spark, tables_dir, "summary_by_region")


def export_file_category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the category summary of its run."""
    return _report(spark, tables_dir, "summary_by_category")


def export_file_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: the calendar over its cleaned date range."""
    return _report(spark, tables_dir, "date_dimension")


def _write_per_file(table: DataFrame, path: str) -> None:
    """Write a table in a folder per file.

    Files are many and small: making their folders takes longer than writing
    the rows. So the folders, not the bytes, are dealt out evenly over tasks.
    """
    tasks = 4 * table.sparkSession.sparkContext.defaultParallelism
    write_parquet(table.repartition(tasks, *FILE_KEY), path, FILE_KEY, gathered=True)


def write_file_tables(files: DataFrame, out_dir: str, margin: float = DEFAULT_MARGIN) -> dict[str, DataFrame]:
    """Write every file's fact table and reports, each in a folder per file; the written tables.

    The lines of all files are also kept together, in the table ``all_files``.
    The reports and the returned tables come from there: finding and opening
    thousands of small folders again takes longer than adding up their lines.

    A rerun replaces each table as a whole, so nothing stays of a file or
    report that is no longer written.
    """
    write_parquet(file_fact(files, margin), f"{out_dir}/{ALL_FILES}")
    fact = files.sparkSession.read.parquet(f"{out_dir}/{ALL_FILES}")
    tables = {"cleaned_data": fact, **file_reports(fact)}
    # Side by side, since the driver puts each table's folders in place one by one.
    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(lambda name: _write_per_file(tables[name], f"{out_dir}/{name}"), tables))
    return tables


def write_file_runs(files: DataFrame, out_dir: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Write every file's tables and list them, with those that do not apply to a file."""
    tables = write_file_tables(files, out_dir, margin)
    counts = [t.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(n)) for n, t in tables.items()]
    runs = parsed(files).filter(F.col("status") == "ok").select(
        "file_name",
        F.col("pos_country").isNotNull().alias("has_country"),
        F.explode(F.array(*[F.lit(n) for n in tables])).alias("report"),
    )
    rows = F.coalesce("rows", F.lit(0).cast("bigint"))
    written = (
        F.when(F.col("report") == "summary_by_region", F.col("has_country"))
        .when(F.col("report") == "date_dimension", rows > 0)
        .otherwise(True)
    )
    return runs.join(reduce(DataFrame.unionByName, counts), ["file_name", "report"], "left").select(
        "file_name", "report", written.alias("written"), rows.alias("rows")
    )


def export_file_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each dropped file's own tables and list what was written and what was not."""
    return write_file_runs(read_exports(spark, tables_dir), output_dir(spark, "export_file_reports", tables_dir))


def breaking_records(files: DataFrame) -> DataFrame:
    """For files that cannot be read: the records longer than the header, or one row if there is no header."""
    bad = parsed(files).filter(F.col("status") != "ok")
    width = F.when(F.col("has_header"), F.size("header")).otherwise(0).cast("bigint")
    numbered = F.transform("records", lambda r, i: F.struct((i + 1).cast("bigint").alias("record_no"), r.alias("values")))
    longer = F.filter(numbered, lambda r: F.size(r["values"]) > F.size("header"))
    found = bad.select(
        "file_name",
        "exported_at",
        "status",
        width.alias("header_fields"),
        F.explode_outer(F.when(F.col("has_header"), longer)).alias("_r"),
    )
    return found.select(
        "file_name",
        F.col("_r.record_no").alias("record_no"),
        "exported_at",
        "status",
        "header_fields",
        F.when(F.col("_r").isNotNull(), F.size("_r.values")).cast("bigint").alias("fields"),
        F.col("_r.values").alias("field_values"),
    )


def write_quarantine(files: DataFrame, out_dir: str) -> DataFrame:
    """Write the files that cannot be read, unchanged, and the records that break them; the written records."""
    write_parquet(breaking_records(files), f"{out_dir}/records")
    records = files.sparkSession.read.parquet(f"{out_dir}/records")
    write_parquet(files.join(records.select("file_name").distinct(), "file_name", "left_semi"), f"{out_dir}/files")
    return records


def quarantined_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the files that cannot be read; return the records that break them."""
    return write_quarantine(read_exports(spark, tables_dir), output_dir(spark, "quarantined_files", tables_dir))


def export_file_calendar_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's fact lines with the calendar attributes of their invoice day."""
    fact = file_measured(read_exports(spark, tables_dir))
    cal = calendar(fact, "invoice_date", group_cols=FILE_KEY)
    joined = join_calendar(fact, cal, "invoice_date", group_cols=FILE_KEY)
    return joined.select(
        "file_name", "invoice_no", "stock_code", "invoice_date", "total_price",
        "date", "quarter", "month_name", "year_month", "day_of_week", "week",
    )


def export_files_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and month over all file runs: totals and how many files contribute.

    Both distinct counts are exact; Spark plans them as one expanded
    aggregation that still combines map-side.
    """
    fact = file_measured(read_exports(spark, tables_dir))
    return fact.groupBy("year", "month").agg(
        F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("total_revenue"),
        F.avg("total_price").alias("avg_order_value"),
        F.sum("quantity").alias("items_sold"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.count_distinct("file_name").cast("bigint").alias("files"),
    )
