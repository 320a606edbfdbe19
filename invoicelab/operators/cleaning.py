"""Cleaning rules, their audit and the quarantine of rejected lines.

Rules run in a fixed order and a line is charged to the first rule it fails:

1. ``invalid_date``: the invoice time is missing or did not parse;
2. ``cancellation``: the trimmed invoice number starts with ``C`` or ``c``;
3. ``non_numeric_invoice``: any other invoice number that is null or not made
   only of Unicode decimal digits (adjustments such as ``A1008``, ``12.0``);
4. ``non_positive_quantity`` and 5. ``non_positive_price``: null or not above 0;
6. ``duplicate``: a surviving line equal in every data column to another one.

A rule whose role is absent is skipped. The rules are expressed as one ordered
CASE expression, so filtering, auditing and quarantining all share one
definition and Spark evaluates it inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelab.plans.roles import Roles

REASONS: tuple[str, ...] = (
    "invalid_date",
    "cancellation",
    "non_numeric_invoice",
    "non_positive_quantity",
    "non_positive_price",
    "duplicate",
)

AUDIT_COLUMNS: tuple[str, ...] = ("raw_rows", *REASONS, "clean_rows")

# One or more Unicode decimal digits and nothing else (Java regex anchors).
DIGITS_PATTERN = r"\A\p{Nd}+\z"


def invalid_date(roles: Roles) -> Column | None:
    return F.col(roles.date).isNull() if roles.date else None


def is_cancellation(roles: Roles) -> Column | None:
    if not roles.invoice:
        return None
    return F.coalesce(F.upper(F.col(roles.invoice)).startswith("C"), F.lit(False))


def non_numeric_invoice(roles: Roles) -> Column | None:
    if not roles.invoice:
        return None
    return ~F.coalesce(F.col(roles.invoice).rlike(DIGITS_PATTERN), F.lit(False))


def non_positive(column: str | None) -> Column | None:
    if not column:
        return None
    return ~F.coalesce(F.col(column) > 0, F.lit(False))


# Role each row rule needs; the rule is skipped where the role is absent.
RULE_ROLES: dict[str, str] = {
    "invalid_date": "date",
    "cancellation": "invoice",
    "non_numeric_invoice": "invoice",
    "non_positive_quantity": "quantity",
    "non_positive_price": "price",
}


def rule_conditions(roles: Roles, present: dict[str, Column] | None = None) -> list[tuple[str, Column]]:
    """The row-level rules that apply to this schema, in order.

    ``present`` maps a role to a boolean column telling, row by row, whether
    that row's source has the role. It serves tables that stack sources with
    different schemas (one per file, say): a rule only fires where its role
    exists.
    """
    rules = [
        ("invalid_date", invalid_date(roles)),
        ("cancellation", is_cancellation(roles)),
        ("non_numeric_invoice", non_numeric_invoice(roles)),
        ("non_positive_quantity", non_positive(roles.quantity)),
        ("non_positive_price", non_positive(roles.price)),
    ]
    out = []
    for name, cond in rules:
        if cond is None:
            continue
        if present and RULE_ROLES[name] in present:
            cond = present[RULE_ROLES[name]] & cond
        out.append((name, cond))
    return out


def rejection_reason(roles: Roles, present: dict[str, Column] | None = None) -> Column:
    """First row-level rule a line fails, or null when it passes all of them."""
    expr = None
    for name, cond in rule_conditions(roles, present):
        expr = (expr if expr is not None else F).when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def passes_rules(roles: Roles, present: dict[str, Column] | None = None) -> Column:
    """True when a line passes every row-level rule (duplicates aside)."""
    out = F.lit(True)
    for _, cond in rule_conditions(roles, present):
        out = out & ~cond
    return out


def keep_valid(df: DataFrame, roles: Roles, present: dict[str, Column] | None = None) -> DataFrame:
    """Lines that pass every row-level rule, repeats kept."""
    return df.filter(passes_rules(roles, present))


def deduplicate(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct combination of ``columns``; nulls compare equal.

    ``distinct`` is planned as a partial hash aggregate before the shuffle, so
    repeated lines are merged on the map side and a hot line never travels
    more than once per task.
    """
    return df.select(*columns).distinct()


def clean(
    df: DataFrame, roles: Roles, columns: list[str], present: dict[str, Column] | None = None
) -> DataFrame:
    """Apply all row rules, then keep one of each set of equal lines."""
    return deduplicate(keep_valid(df, roles, present), columns)


def audit(
    df: DataFrame,
    roles: Roles,
    columns: list[str],
    group_cols: tuple[str, ...] = (),
    present: dict[str, Column] | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Cleaning counts: raw rows, rows lost to each rule, duplicates, clean rows.

    One scan and two aggregation levels, no join: rejected lines are grouped by
    reason only, surviving lines by all data columns so that each distinct
    survivor becomes one group. The second level adds up the first. The counts
    always add up to ``raw_rows``. With ``group_cols`` there is one row per group
    (one per file, for example); groups are kept even when nothing survives.
    ``present`` is as in :func:`rule_conditions`. Rows in which the column
    ``counted`` is null only stand for a group without lines.
    """
    reason = rejection_reason(roles, present)
    keyed = df.select(
        *[F.col(g) for g in group_cols],
        (F.col(counted).isNotNull() if counted else F.lit(True)).alias("_line"),
        reason.alias("_reason"),
        *[F.when(reason.isNull(), F.col(c)).alias(f"_k{i}") for i, c in enumerate(columns)],
    )
    first = keyed.groupBy(*group_cols, "_reason", *[f"_k{i}" for i in range(len(columns))]).agg(
        F.count_if("_line").alias("_n")
    )
    survivor = F.col("_reason").isNull() & (F.col("_n") > 0)
    counts = [F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("raw_rows")]
    for name in REASONS[:-1]:
        counts.append(
            F.coalesce(F.sum(F.when(F.col("_reason") == name, F.col("_n"))), F.lit(0))
            .cast("bigint")
            .alias(name)
        )
    counts.append(
        (
            F.coalesce(F.sum(F.when(survivor, F.col("_n"))), F.lit(0)) - F.count_if(survivor)
        )
        .cast("bigint")
        .alias("duplicate")
    )
    counts.append(F.count_if(survivor).cast("bigint").alias("clean_rows"))
    if group_cols:
        return first.groupBy(*group_cols).agg(*counts)
    return first.agg(*counts)


def audit_beside(df: DataFrame, clean_lines: DataFrame, roles: Roles) -> DataFrame:
    """The counts of :func:`audit` where the cleaned lines are at hand, so that no lines are compared again."""
    reason = rejection_reason(roles)
    counts = df.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        *[F.count_if(reason == name).alias(name) for name in REASONS[:-1]],
        F.count_if(reason.isNull()).alias("_passed"),
    )
    clean_rows = clean_lines.agg(F.count(F.lit(1)).alias("clean_rows"))
    return counts.crossJoin(clean_rows).withColumn("duplicate", F.col("_passed") - F.col("clean_rows")).select(*AUDIT_COLUMNS)


def repeated_lines(
    df: DataFrame, roles: Roles, columns: list[str], present: dict[str, Column] | None = None
) -> DataFrame:
    """``line_hash`` of every cleaned line that occurs more than once.

    Two different lines with the same hash are in it too; :func:`rejected`
    compares the lines themselves.
    """
    hashes = keep_valid(df, roles, present).select(F.xxhash64(*columns).alias("line_hash"))
    return hashes.groupBy("line_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("line_hash")


def rejected(
    df: DataFrame,
    roles: Roles,
    columns: list[str],
    record_key: list[str],
    output: list[str],
    present: dict[str, Column] | None = None,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Every input line that cleaning removes, with the first rule it fails.

    ``record_key`` identifies a raw record; rows equal in it must be copies.
    Row-rule failures are a filter. For duplicates, each set of equal cleaned
    lines keeps the record with the smallest key, and every other copy is
    listed. This is done with aggregates and one join instead of a window over
    the data columns, so a very common line cannot pile into one task:

    * cleaned lines that occur once are left aside by their hash, so the text to
      be listed is carried for repeated lines only;
    * records are counted per key (a record loaded twice counts 2);
    * the kept key of each cleaned line is its minimum key;
    * only lines with several copies are joined back to their records;
    * each record is listed ``copies - 1`` times if it is the kept one, else
      ``copies`` times.

    ``present`` is as in :func:`rule_conditions`. ``repeated`` is the result of
    :func:`repeated_lines` if it is known already.
    """
    reason = rejection_reason(roles, present)
    tagged = df.withColumn("_reason", reason)
    failed = tagged.filter(F.col("_reason").isNotNull()).select(
        *output, F.col("_reason").alias("reason")
    )

    if repeated is None:
        repeated = repeated_lines(df, roles, columns, present)
    survivors = tagged.filter(F.col("_reason").isNull()).withColumn("line_hash", F.xxhash64(*columns))
    survivors = survivors.join(repeated, "line_hash", "left_semi")
    per_record = survivors.groupBy(*record_key).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.first(c).alias(c) for c in dict.fromkeys(columns + output) if c not in record_key],
    )
    key_struct = F.struct(*[F.col(k) for k in record_key])
    kept = (
        per_record.groupBy(*columns)
        .agg(F.min(key_struct).alias("_kept"), F.sum("_copies").alias("_all"))
        .filter(F.col("_all") > 1)
    )
    left = per_record.alias("r")
    right = kept.alias("k")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]
    joined = left.join(right, cond, "inner").select(
        *[F.col(f"r.{c}").alias(c) for c in output],
        (
            F.col("r._copies")
            - F.when(F.struct(*[F.col(f"r.{k}") for k in record_key]) == F.col("k._kept"), 1).otherwise(0)
        ).alias("_extra"),
    )
    dups = (
        joined.filter(F.col("_extra") > 0)
        .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_extra"))))
        .select(*output, F.lit("duplicate").alias("reason"))
    )
    return failed.unionByName(dups)
