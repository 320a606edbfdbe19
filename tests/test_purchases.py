"""Cancellations and their sales, and products bought together, against plain Python over the cleaned lines."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from invoicelab.jobs import feed, insights, purchases
from invoicelab.plans import feed as plan
from made_up_feed import table_of


def sale_of(cancelled, sales):
    """The latest sale that fits, looked for among all of them."""
    fitting = [
        s
        for s in sales
        if cancelled.customerid is not None
        and cancelled.stockcode
        and s.customerid == cancelled.customerid
        and (s.stockcode or "").upper() == cancelled.stockcode.upper()
        and s.invoicedate <= cancelled.invoicedate
        and s.quantity >= -cancelled.quantity
    ]
    if not fitting:
        return None, None, None
    latest = max(s.invoicedate for s in fitting)
    number = min(s.invoiceno for s in fitting if s.invoicedate == latest)
    return number, latest, (cancelled.invoicedate.date() - latest.date()).days


def check_matches(spark, folder):
    sales = feed.clean_sales(spark, folder).collect()
    typed = plan.typed_lines(feed.read_feed(spark, folder))
    cancelled = typed.filter(insights.is_taken_back()).distinct().collect()
    want = Counter((*c, *sale_of(c, sales)) for c in cancelled)
    got = purchases.cancellation_matches(spark, folder)
    assert Counter(tuple(r) for r in got.collect()) == want
    return want


def test_cancellations_find_the_latest_sale_that_covers_them(spark, tmp_path):
    draw = random.Random(3)
    lines = []
    for n in range(400):
        back = draw.random() < 0.3
        when = datetime(2024, 3, 8) + timedelta(hours=draw.randint(0, 99))  # over a change to daylight saving time
        lines.append(
            {
                "InvoiceNo": f"{'C' if back else ''}{1000 + n}",
                "Quantity": str(draw.randint(1, 9) * (-1 if back else 1)),
                "StockCode": draw.choice(["a1", "A1", "7", "", None]),
                "CustomerID": draw.choice(["1", "2", None]),
                "InvoiceDate": f"{when.month}/{when.day}/{when.year} {when.hour}:00",
            }
        )
    want = check_matches(spark, table_of(spark, lines + lines[:50], tmp_path))
    assert 20 < sum(row[8] is not None for row in want) < len(want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_cancellations_of_the_tables(spark, data_root, name):
    check_matches(spark, f"{data_root}/{name}")


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_pairs_are_those_of_all_baskets(spark, small, share):
    baskets: dict[str, set] = {}
    for line in feed.clean_sales(spark, small).filter("stockcode != ''").collect():
        baskets.setdefault(line.invoiceno, set()).add("".join(c.upper() if c.isascii() else c for c in line.stockcode))
    single = Counter(p for b in baskets.values() for p in b)
    double = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    n = len(baskets)
    want = [
        (a, b, k, single[a], single[b], k / n, k / single[a], k / single[b], pytest.approx(k * n / (single[a] * single[b])))
        for (a, b), k in double.items()
        if k / n >= share
    ]
    got = purchases.products_bought_together(spark, small, share).orderBy("product_a", "product_b").collect()
    assert len(got) == len(want) > 0
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: r[:2])


def test_exactly_the_least_share_is_enough(spark):
    items = [(str(n), p) for n in range(100) for p in (("a", "b") if n == 0 else ("a",))]
    table = spark.createDataFrame(items, "invoiceno string, product string")
    assert [tuple(r)[:5] for r in purchases.bought_together(table).collect()] == [("a", "b", 1, 100, 1)]
    assert purchases.bought_together(table, 0.011).count() == 0
    assert purchases.bought_together(table.filter(F.lit(False))).count() == 0
