"""What customers buy together, and which sale a cancellation takes back.

Both jobs first write the few columns they need of the cleaned feed, and then
work on that table. Neither pairs all lines of a customer or an invoice:
products too rare to matter go before pairs are made, and a cancellation is
held against days before it is held against sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.jobs.feed import read_feed
from invoicelab.jobs.insights import is_taken_back, product_code
from invoicelab.operators import cleaning
from invoicelab.plans import feed as plan
from invoicelab.plans.roles import FEED_ROLES
from invoicelab.session import output_dir
from invoicelab.sinks.files import write_parquet
from invoicelab.sources.feed import CLEAN_COLUMNS


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each distinct cancellation with the latest earlier sale that covers its quantity.

    ``lines`` are typed lines that are sales (quantity above 0) or
    cancellations (below 0). Customer and product must be known and the same;
    sales of the same time are told apart by the smallest invoice number.

    The sale lies on the cancellation's own day or on the latest day before it
    on which enough was sold at once. That day is found among one row per
    customer, product and day, so only sales of two days are looked at.
    """
    product = F.nullif(product_code(), F.lit(""))
    sales = lines.filter("quantity > 0 and customerid is not null").select(
        F.col("customerid").alias("buyer"),
        product.alias("sold_product"),
        F.col("invoicedate").cast("date").alias("sold_on"),
        F.col("quantity").alias("sold"),
        F.col("invoiceno").alias("sale_invoiceno"),
        F.col("invoicedate").alias("sale_invoicedate"),
    )
    most_sold = sales.groupBy("buyer", "sold_product", "sold_on").agg(F.max("sold").alias("sold"))

    cancelled = lines.filter("quantity < 0").select(*CLEAN_COLUMNS).distinct().withColumn("product", product)
    traceable = F.col("customerid").isNotNull() & F.col("product").isNotNull()
    day = F.col("invoicedate").cast("date")
    same = (F.col("buyer") == F.col("customerid")) & (F.col("sold_product") == F.col("product"))
    covers = F.col("sold") >= -F.col("quantity")

    days = (
        cancelled.filter(traceable)
        .join(most_sold, same & covers & (F.col("sold_on") < day), "left")
        .groupBy(*CLEAN_COLUMNS, "product")
        .agg(F.max("sold_on").alias("earlier"))
        .select(*CLEAN_COLUMNS, "product", F.explode(F.array_compact(F.array(day, "earlier"))).alias("day"))
    )
    not_later = F.col("sale_invoicedate") <= F.col("invoicedate")
    sale = F.struct(
        (F.col("invoicedate") - F.col("sale_invoicedate")).alias("before"), "sale_invoiceno", "sale_invoicedate"
    )
    found = (
        days.join(sales, same & covers & not_later & (F.col("sold_on") == F.col("day")), "left")
        .groupBy(*CLEAN_COLUMNS)
        .agg(F.min(F.when(F.col("sale_invoicedate").isNotNull(), sale)).alias("sale"))
        .select(*CLEAN_COLUMNS, "sale.sale_invoiceno", "sale.sale_invoicedate")
    )
    untraceable = cancelled.filter(~traceable).select(*CLEAN_COLUMNS)
    return found.unionByName(untraceable, allowMissingColumns=True).withColumn(
        "days_since_sale", F.datediff(F.col("invoicedate"), F.col("sale_invoicedate")).cast("bigint")
    )


def bought_together(items: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all baskets hold, with the strength of their link.

    ``items`` has one row per ``invoiceno`` and ``product``. A pair is never
    more frequent than either product, so rarer products go first. What is
    left is at most the mean basket size divided by ``min_support`` products,
    which also bounds the pairs that one basket can give.
    """
    baskets = items.agg(F.count_distinct("invoiceno")).first()[0]

    def frequent(counted: DataFrame, count: str) -> DataFrame:
        return counted.filter(F.col(count) / F.lit(baskets) >= F.lit(float(min_support)))

    sold = frequent(items.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "n")
    together = (
        items.join(sold, "product", "left_semi")
        .groupBy("invoiceno")
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .select("products", F.posexplode("products").alias("place", "product_a"))
        .select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    pairs = (
        frequent(together, "baskets")
        .join(sold.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
        .join(sold.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
    )
    both, a, b = F.col("baskets"), F.col("baskets_a"), F.col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        "baskets_a",
        "baskets_b",
        (both / F.lit(baskets)).alias("support"),
        (both / a).alias("confidence_a_to_b"),
        (both / b).alias("confidence_b_to_a"),
        (both.cast("double") * F.lit(baskets) / (a.cast("double") * b)).alias("lift"),
    )


# -- over the landed feed ----------------------------------------------------------


def cancellation_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace each cancellation to the sale it takes back, so returns can be charged to the month of the sale."""
    path = f"{output_dir(spark, 'cancellation_matches', tables_dir)}/lines"
    typed = plan.typed_lines(read_feed(spark, tables_dir))
    write_parquet(typed.filter(cleaning.passes_rules(FEED_ROLES) | is_taken_back()), path)
    return match_cancellations(spark.read.parquet(path))


def products_bought_together(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Products that customers buy on the same invoice, for cross-selling."""
    path = f"{output_dir(spark, 'products_bought_together', tables_dir)}/items"
    valid = cleaning.keep_valid(plan.typed_lines(read_feed(spark, tables_dir)), FEED_ROLES).filter("stockcode != ''")
    write_parquet(valid.select("invoiceno", product_code().alias("product")).distinct(), path)
    return bought_together(spark.read.parquet(path), min_support)
