"""Text cell repair: missing-value tokens and Unicode white space.

Raw invoice feeds spell "missing" in many ways. A cell that exactly equals one
of the tokens below is treated as missing before anything else happens; the
match is case-sensitive and done on the untrimmed text, so ``' NA'`` survives
and is later trimmed to ``'NA'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values read as missing: the standard token set of common CSV readers.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character Python's str.isspace() accepts, built from that rule so the
# trim matches Python's str.strip() exactly (Spark's trim removes only spaces).
WHITESPACE: str = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def null_tokens(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the cell equals a missing-value token, else the cell unchanged."""
    return F.when(~col.isin(*tokens), col)


def trim_ws(col: Column) -> Column:
    """Strip Unicode white space from both ends; null stays null, blanks become ''."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Missing-value tokens to null, then trim: the first step for every raw text field."""
    return trim_ws(null_tokens(col, tokens))
