"""The typed till ledger (table ``ledger_lines``).

The till delivers typed columns under snake_case names, so no text parsing is
needed: text is trimmed of Unicode white space (no missing-value tokens apply,
so a country ``NA`` stays text), NaN and infinite numbers become null, and
invoice times outside the nanosecond-representable range become null. The
ordinary cleaning rules then drop those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from invoicelab.functions.dates import bounded
from invoicelab.functions.numbers import finite
from invoicelab.functions.text import trim_ws

COLUMNS: tuple[str, ...] = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "channel",
)


def repair_ledger(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trimmed text, finite numbers and bounded times, in ledger column order.

    ``keep`` columns are carried through unchanged, ahead of the ledger columns.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    exprs = []
    for c in COLUMNS:
        col = F.col(c)
        if c in text:
            col = trim_ws(col)
        elif c in ("quantity", "unit_price"):
            col = finite(col.cast("double"))
        elif c == "invoice_date":
            col = bounded(col.cast("timestamp_ntz"))
        exprs.append(col.alias(c))
    return df.select(*keep, *exprs)
