"""Whole CSV files dropped by shops (table ``export_files``), one cleaning run each.

Each row of the table holds one file's raw bytes. A file is bounded (at most a
few megabytes), so every per-file decision is made as an expression over that
row, inside the task that holds it, with no shuffle and nothing sent to the
driver:

* the encoding: UTF-8 when the body (after a byte-order mark) is valid UTF-8,
  else ISO-8859-1, which accepts any byte;
* the records: a regular expression that knows CSV quoting splits the text
  into records (quoted fields may hold commas, doubled quotes and line
  breaks; blank lines are skipped) and each record into fields;
* the header: the first record, its names normalized and bound to roles;
* the date layout: the date vote over the file's first 1000 dates;
* the type of each column without a role, inferred from all its values.

Only then are the records exploded into rows, so the rows of all files run
through the shared cleaning and reporting code as one distributed job, kept
apart by ``file_name``.

The regular expressions use possessive quantifiers only, so the Java regex
engine never backtracks and never recurses per character, whatever the field
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelab.functions.dates import (
    first_fitting_layout,
    layout_name,
    parse_with_layout_column,
    starts_with_day_token,
)
from invoicelab.functions.numbers import to_customer_id, to_number
from invoicelab.functions.text import WHITESPACE, clean_text, null_tokens
from invoicelab.operators.date_vote import SAMPLE_SIZE
from invoicelab.plans.roles import ROLE_ALIASES, ROLE_ORDER, Roles

BOM = bytes([0xEF, 0xBB, 0xBF])
UTF8 = "UTF-8"
LATIN1 = "ISO-8859-1"

# One CSV field as it appears in the text: a quoted part (which may hold
# commas, line breaks and doubled quotes) plus any trailing characters, or an
# unquoted run up to the next comma or line break.
_FIELD = r'"(?:[^"]++|"")*+"[^,\r\n]*+|[^,\r\n]*+'
RECORD_PATTERN = rf"(?:{_FIELD})(?:,(?:{_FIELD}))*+"
# One field inside a record with a comma put in front: every field then
# follows exactly one comma, which each match consumes, so an empty field
# (even the first) is an empty group rather than a skipped position (group 1).
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
# A quoted field: the content between the outer quotes, then any trailing text.
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"(.*+)\z'
# A line that is a record of its own: every quoted field ends where it began.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+)'
WHOLE_LINE_PATTERN = rf"(?s)\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
# Lines of only spaces and tabs count as blank.
_BLANK = r"\A[ \t]*+\z"

# Value grammars for type inference of columns without a role.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
FLOAT_PATTERN = r"(?i)\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?|inf|infinity)\z"
BOOLEAN_PATTERN = r"(?i)\A(?:true|false)\z"

# The cleaned column bound to each role in a file run, and the pass-through
# description column.
FILE_COLUMNS: dict[str, str] = {
    "invoice": "invoice_no",
    "stock": "stock_code",
    "description": "description",
    "quantity": "quantity",
    "date": "invoice_date",
    "price": "unit_price",
    "customer": "customer_id",
    "country": "country",
}
LINE_COLUMNS: tuple[str, ...] = tuple(FILE_COLUMNS.values())
FILE_ROLES = Roles(
    invoice="invoice_no",
    stock="stock_code",
    quantity="quantity",
    date="invoice_date",
    price="unit_price",
    customer="customer_id",
    country="country",
)
# Boolean column per role: does this line's file have the role?
PRESENCE: dict[str, str] = {role: f"has_{role}" for role in ROLE_ORDER}


def unquote(field: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes made single."""
    inner = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field.rlike(_QUOTED), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(
        field
    )


def split_fields(record: Column) -> Column:
    """The values of one record, as an array of strings ('' for an empty field)."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(fields, unquote)


def split_records(text: Column) -> Column:
    """The non-blank records of a CSV text, in order."""
    found = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.filter(found, lambda r: ~r.rlike(_BLANK))


def normalize_header(name: Column) -> Column:
    """Strip, turn each space, hyphen and slash into ``_``, lower-case."""
    return F.lower(F.translate(F.btrim(name, F.lit(WHITESPACE)), " -/", "___"))


def decoded(files: DataFrame) -> DataFrame:
    """file_name, exported_at, has_bom, encoding and the decoded text of each file."""
    body = F.col("body")
    has_bom = F.substring(body, 1, 3) == F.lit(BOM)
    payload = F.when(has_bom, F.substring(body, 4, 2**31 - 1)).otherwise(body)
    valid = F.is_valid_utf8(payload.cast("string"))
    text = F.when(valid, F.decode(payload, UTF8)).otherwise(F.decode(payload, LATIN1))
    return files.select(
        "file_name",
        "exported_at",
        has_bom.alias("has_bom"),
        F.when(valid, F.lit(UTF8)).otherwise(F.lit(LATIN1)).alias("encoding"),
        text.alias("text"),
    )


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once per row before later steps use it.

    Catalyst merges adjacent projections and so copies a column's expression
    into each expression that reads it. That is cheap for most columns, but
    here a file's header and records are read inside lambdas that run once per
    record: the copy would split the whole file text again for every record,
    making a file's work quadratic in its size. Passing the row through a
    generator stops the merge, so the per-file values are computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def _first_position(norm: Column, aliases: tuple[str, ...]) -> Column:
    """1-based position of the first header equal to one of ``aliases``, or null."""
    found = [F.nullif(F.array_position(norm, F.lit(a)), F.lit(0)) for a in aliases]
    return found[0] if len(found) == 1 else F.least(*found)


def parsed(files: DataFrame) -> DataFrame:
    """One row per file: header, data records as field arrays, and role positions.

    Columns: file_name, exported_at, has_bom, encoding, has_header, header,
    normalized, records (array of field arrays), too_many (some record is
    longer than the header), status, ``pos_<role>`` and ``pos_description``.
    """
    dec = decoded(files)
    recs = split_records(F.col("text"))
    step = dec.select(
        "file_name", "exported_at", "has_bom", "encoding", recs.alias("_recs")
    ).select(
        "file_name",
        "exported_at",
        "has_bom",
        "encoding",
        (F.size("_recs") > 0).alias("has_header"),
        split_fields(F.try_element_at("_recs", F.lit(1))).alias("header"),
        F.transform(
            F.slice("_recs", 2, F.greatest(F.size("_recs") - 1, F.lit(0))), split_fields
        ).alias("records"),
    )
    step = materialized(step)
    norm = F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")), normalize_header)
    too_many = F.exists("records", lambda r: F.size(r) > F.size("header"))
    status = (
        F.when(too_many, F.lit("too_many_fields"))
        .when(~F.col("has_header"), F.lit("no_header"))
        .otherwise(F.lit("ok"))
    )
    positions = {f"pos_{role}": _first_position(norm, aliases) for role, aliases in ROLE_ALIASES.items()}
    positions["pos_description"] = _first_position(norm, ("description",))
    out = step.select(
        "*",
        norm.alias("normalized"),
        F.coalesce(too_many, F.lit(False)).alias("too_many"),
        status.alias("status"),
        *[expr.cast("int").alias(name) for name, expr in positions.items()],
    )
    return materialized(out)


def _cell(fields: Column, position: Column) -> Column:
    return F.try_element_at(fields, position)


def unbound_positions(df: DataFrame) -> Column:
    """Header positions (1-based) bound to no role."""
    bound = F.array_compact(F.array(*[F.col(f"pos_{r}") for r in ROLE_ORDER]))
    return F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1))),
        lambda i: ~F.array_contains(bound, i) & (i <= F.size("header")),
    )


def column_types(df: DataFrame) -> Column:
    """Per unbound column: struct(position, name, inferred type) from all its values.

    A column is an integer if every non-null value is digits with an optional
    sign, else a float if every non-null value is a decimal number (or an
    infinity), else a boolean if every non-null value is true or false in any
    case, else a string. A column of only nulls is a float.
    """

    def infer(i: Column) -> Column:
        values = F.transform("records", lambda r: null_tokens(_cell(r, i)))

        def every(pattern: str) -> Column:
            return F.forall(values, lambda v: v.isNull() | v.rlike(pattern))

        kind = (
            F.when(every(INTEGER_PATTERN) & F.exists(values, lambda v: v.isNotNull()), F.lit("integer"))
            .when(every(FLOAT_PATTERN), F.lit("float"))
            .when(every(BOOLEAN_PATTERN), F.lit("boolean"))
            .otherwise(F.lit("string"))
        )
        return F.struct(
            i.alias("position"),
            F.try_element_at("header", i).alias("column_name"),
            kind.alias("inferred_type"),
        )

    return F.transform(unbound_positions(df), infer)


def _canonical(value: Column, kind: Column) -> Column:
    """A value in its column's inferred type, as text, so ``1`` equals ``1.0``.

    Integers too long for a decimal stay as they are written.
    """
    return (
        F.when(kind == "integer", F.coalesce(value.try_cast("decimal(38,0)").cast("string"), F.btrim(value, F.lit(WHITESPACE))))
        .when(kind == "float", value.try_cast("double").cast("string"))
        .when(kind == "boolean", F.lower(value))
        .otherwise(F.btrim(value, F.lit(WHITESPACE)))
    )


def date_vote(df: DataFrame) -> dict[str, Column]:
    """The date vote over each file's first 1000 dates, as columns of the file row."""
    dates = F.transform("records", lambda r: clean_text(_cell(r, F.col("pos_date"))))
    sample = F.slice(F.filter(dates, lambda v: v.isNotNull()), 1, SAMPLE_SIZE)
    first = F.try_element_at(sample, F.lit(1))
    return {"_sample": sample, "_first": first}


def voted(df: DataFrame) -> DataFrame:
    """Add dayfirst and layout (null when the first date fits no layout) per file."""
    cols = date_vote(df)
    step = materialized(df.withColumns(cols))
    step = materialized(
        step.withColumns(
            {
                "mdy_layout": first_fitting_layout(F.col("_first"), False),
                "dmy_layout": first_fitting_layout(F.col("_first"), True),
            }
        )
    )
    mdy_ok = F.size(
        F.filter("_sample", lambda v: parse_with_layout_column(v, F.col("mdy_layout"), F.lit(False)).isNotNull())
    )
    dmy_ok = F.size(
        F.filter("_sample", lambda v: parse_with_layout_column(v, F.col("dmy_layout"), F.lit(True)).isNotNull())
    )
    day_token = F.coalesce(F.exists("_sample", starts_with_day_token), F.lit(False))
    step = step.withColumns({"mdy_ok": mdy_ok.cast("bigint"), "dmy_ok": dmy_ok.cast("bigint")})
    dotted = F.coalesce(F.col("_first").rlike(r"^[0-9]{1,2}\.[0-9]{1,2}\."), F.lit(False))
    dayfirst = (
        F.when(F.col("dmy_ok") > F.col("mdy_ok"), F.lit(True))
        .when(F.col("dmy_ok") < F.col("mdy_ok"), F.lit(False))
        .otherwise(day_token)
    )
    step = step.withColumn("dayfirst", dayfirst)
    # Shops that write dates with dots put the day first, whatever the vote.
    layout = F.when(dotted | F.col("dayfirst"), F.col("dmy_layout")).otherwise(F.col("mdy_layout"))
    return materialized(step.withColumn("layout", layout).drop("_sample", "_first"))


def file_date_order(files: DataFrame) -> DataFrame:
    """file_name, dayfirst and the display name of the chosen layout."""
    return voted(parsed(files)).select(
        "file_name", "dayfirst", layout_name(F.col("layout")).alias("layout")
    )


def file_lines(files: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Typed lines of every file that parses, one row per data record.

    With ``keep_empty`` a file without data records has one row, whose
    ``record_no`` is null.

    Columns: file_name, record_no, the eight line columns, ``extras`` (the
    other columns' values in their inferred types, which count in
    deduplication) and one ``has_<role>`` flag per role.
    """
    prepared = voted(parsed(files).filter(F.col("status") == "ok"))
    prepared = materialized(prepared.withColumn("_types", column_types(prepared)))
    exploded = prepared.select(
        "file_name",
        "layout",
        "dayfirst",
        "_types",
        *[F.col(f"pos_{r}") for r in [*ROLE_ORDER, "description"]],
        (F.posexplode_outer if keep_empty else F.posexplode)("records").alias("_pos", "_fields"),
    )
    fields = F.col("_fields")

    def text(role: str) -> Column:
        return clean_text(_cell(fields, F.col(f"pos_{role}")))

    typed = {
        "invoice_no": text("invoice"),
        "stock_code": text("stock"),
        "description": text("description"),
        "quantity": to_number(text("quantity")),
        "invoice_date": parse_with_layout_column(text("date"), F.col("layout"), F.col("dayfirst")),
        "unit_price": to_number(text("price")),
        "customer_id": to_customer_id(text("customer")),
        "country": text("country"),
    }
    extras = F.transform(
        "_types",
        lambda t: _canonical(null_tokens(_cell(fields, t["position"])), t["inferred_type"]),
    )
    lines = exploded.select(
        "file_name",
        (F.col("_pos") + 1).cast("bigint").alias("record_no"),
        *[expr.alias(name) for name, expr in typed.items()],
        extras.alias("extras"),
        *[F.col(f"pos_{r}").isNotNull().alias(PRESENCE[r]) for r in ROLE_ORDER],
    )
    # The row rules read the typed values several times.
    return materialized(lines)


def presence() -> dict[str, Column]:
    """Role presence flags of :func:`file_lines`, for the cleaning rules."""
    return {role: F.col(flag) for role, flag in PRESENCE.items()}
