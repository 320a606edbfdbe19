"""Product category derived from the stock code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISC = "MISC"


def stock_category(stock: Column | None) -> Column:
    """Leading run of ASCII letters of the stock code, case kept, else MISC.

    ``gift_10`` gives ``gift``, ``BANK CHARGES`` gives ``BANK``, ``85001A`` and
    null give ``MISC``. Without a stock column every line is ``MISC``.
    """
    if stock is None:
        return F.lit(MISC)
    prefix = F.regexp_extract(stock, r"^([A-Za-z]+)", 1)
    return F.coalesce(F.nullif(prefix, F.lit("")), F.lit(MISC))
