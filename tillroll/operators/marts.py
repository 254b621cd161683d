"""Gold marts: sales by country, product rankings and daily trends.

All three read non-cancelled silver lines.  Money is summed in whole cents and
means are rounded half-up with integer arithmetic.  Distinct counts are exact.
Catalyst plans several of them by copying each row once per count, so lines are
first added up per invoice, which leaves far fewer rows to copy; the product
table makes each of its counts by itself.  The map-side partial step keeps
a hot group (one country holding half the lines) from landing in a single task.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import calendar, money
from tillroll.operators.clean import exclude_cancelled, stamp_layer
from tillroll.operators.ranking import DEFAULT_BUCKETS, global_ranks
from tillroll.operators.stage import materialize, persisted

GOLD_INPUT_COLUMNS = [
    "invoice", "stockcode", "description", "quantity", "invoicedate",
    "price", "customer_id", "country",
]


def gold_lines(silver: DataFrame) -> DataFrame:
    """Non-cancelled silver lines with the columns gold needs and the line
    value in whole cents (``line_cents``)."""
    return (exclude_cancelled(silver)
            .select(*GOLD_INPUT_COLUMNS, money.to_cents(F.col("line_total")).alias("line_cents")))


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Units, cents and lines of each invoice, by customer, country and time.

    These are one for nearly every invoice.  Rows that are totals already are
    returned as they are, so several tables can share one aggregation.
    """
    if "line_count" in lines.columns:
        return lines
    sums = [F.sum(c).alias(c) for c in ("quantity", "line_cents") if c in lines.columns]
    return lines.groupBy("invoice", "customer_id", "country", "invoicedate").agg(*sums, F.count("*").alias("line_count"))


def revenue_per_customer(df: DataFrame) -> DataFrame:
    """``revenue_per_customer``: the two-place total revenue divided by the
    distinct customers, rounded half-up to 2 places (null for none)."""
    return df.withColumn("revenue_per_customer", money.rounded_mean_cents(
        money.to_cents(F.col("total_revenue")), F.col("unique_customers")))


def add_day_labels(df: DataFrame, date: str = "date") -> DataFrame:
    """Weekday number (1 = Sunday), English weekday name, month and year."""
    return df.withColumns(calendar.day_labels(F.col(date)))


def sales_by_country(lines: DataFrame, run_ts: datetime) -> DataFrame:
    """One row per country (null is a group), from lines or invoice totals."""
    agg = invoice_totals(lines).groupBy("country").agg(
        F.coalesce(F.sum(F.when(F.col("invoice").isNotNull(), F.col("line_count"))), F.lit(0)).alias("total_transactions"),
        F.count_distinct("invoice").alias("unique_invoices"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("long").alias("total_items_sold"),
        F.sum("line_cents").alias("_cents"),
        F.sum("line_count").alias("_lines"),
        F.min("invoicedate").alias("first_purchase_date"),
        F.max("invoicedate").alias("last_purchase_date"),
    )
    out = agg.select(
        "country", "total_transactions", "unique_invoices", "unique_customers",
        "total_items_sold",
        money.cents_to_money(F.col("_cents")).alias("total_revenue"),
        money.rounded_mean_cents(F.col("_cents"), F.col("_lines")).alias("avg_transaction_value"),
        money.rounded_ratio(F.col("total_items_sold"), F.col("_lines"), 2).alias("avg_items_per_transaction"),
        "first_purchase_date", "last_purchase_date",
    )
    return stamp_layer(revenue_per_customer(out), "gold", run_ts)


PRODUCT_KEY = ["stockcode", "description"]


def product_hash(products: DataFrame) -> Column:
    """A hash of the product key that is different for each of ``products``."""
    many = products.count()
    for seed in count():
        # Nulls leave a hash as it is, so it has to know which part is missing.
        number = F.xxhash64(F.lit(seed), F.col("stockcode").isNull(), *PRODUCT_KEY)
        if products.select(number.alias("n")).distinct().count() == many:
            return number


def product_metrics(lines: DataFrame, stored: bool = False) -> DataFrame:
    """One row per (stockcode, description): units, revenue (also in cents
    as ``_cents``), invoices, buyers, unweighted mean price, countries.

    Each distinct count reads the lines again and sends a hash of the product
    instead of its texts, which is a quarter of what all in one aggregation would send.
    Lines are persisted for that unless they are ``stored``: a stored table is read
    by column, which takes less time and memory than keeping all of them.
    """
    distinct = {"times_purchased": "invoice", "unique_buyers": "customer_id", "countries_sold": "country"}
    with nullcontext() if stored else persisted(lines):
        products = materialize(lines.groupBy(*PRODUCT_KEY).agg(
            F.sum("quantity").cast("long").alias("total_quantity_sold"),
            F.sum("line_cents").alias("_cents"),
            money.mean_price(F.col("price")).alias("avg_price"),
        ))
        number = product_hash(products).alias("_product")
        out = products.select("*", number)
        for name, column in distinct.items():
            pairs = lines.filter(F.col(column).isNotNull()).select(number, column).distinct()
            out = out.join(pairs.groupBy("_product").agg(F.count("*").alias(name)), "_product", "left")
        return materialize(out.select(
            *PRODUCT_KEY, "total_quantity_sold",
            money.cents_to_money(F.col("_cents")).alias("total_revenue"),
            *[F.coalesce(n, F.lit(0)).alias(n) for n in ("times_purchased", "unique_buyers")],
            "avg_price", F.coalesce("countries_sold", F.lit(0)).alias("countries_sold"), "_cents",
        ))


TOP_PRODUCTS_COLUMNS = [
    "stockcode", "description", "total_quantity_sold", "total_revenue",
    "times_purchased", "unique_buyers", "avg_price", "countries_sold",
    "rank_by_quantity", "rank_by_revenue",
]


def top_products(lines: DataFrame, run_ts: datetime, buckets: int | None = DEFAULT_BUCKETS,
                 stored: bool = False) -> DataFrame:
    """Every product with tied ranks by units and by revenue (1 + the number
    of products with a larger value).

    The stored per-product table is read by the rank histogram and by both rank
    joins; the ranks themselves never gather all products into one task.  ``stored``
    tells that ``lines`` come from a stored table.
    """
    ranked = rank_products(product_metrics(lines, stored), buckets)
    return stamp_layer(ranked.select(*TOP_PRODUCTS_COLUMNS), "gold", run_ts)


def rank_products(products: DataFrame, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Tied ranks by units sold and by revenue, largest first (gaps after ties)."""
    units = products.withColumn("_units", F.col("total_quantity_sold").cast("decimal(38,0)"))
    return global_ranks(units, {"rank_by_quantity": "_units", "rank_by_revenue": "_cents"},
                        buckets=buckets).drop("_units")


# The order each gold table is presented in, as (column, direction) pairs;
# the group key breaks ties.
TABLE_ORDER = {
    "sales_by_country": [("total_revenue", "desc"), ("country", "asc_nulls_last")],
    "top_products": [("rank_by_revenue", "asc"), ("stockcode", "asc_nulls_last"),
                     ("description", "asc_nulls_last")],
    "customer_metrics": [("customer_id", "asc")],
    "daily_trends": [("date", "asc_nulls_first")],
}


def sort_table(df: DataFrame, table: str) -> DataFrame:
    """Sort a gold table into its presentation order (a total order).

    Files don't keep an order between readers, so tables are sorted when they are
    read, not before they are written.
    """
    return df.orderBy(*[getattr(F.col(c), d)() for c, d in TABLE_ORDER[table]])


def daily_trends(lines: DataFrame, run_ts: datetime, totals: DataFrame | None = None) -> DataFrame:
    """One row per calendar date of the invoice time (null is a group).

    ``totals`` are the invoice totals of ``lines``, if they are there already.
    """
    date = F.to_date("invoicedate").alias("date")
    agg = (invoice_totals(lines) if totals is None else totals).groupBy(date).agg(
        F.count_distinct("invoice").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("quantity").cast("long").alias("total_items"),
        F.sum("line_cents").alias("_cents"),
        F.sum("line_count").alias("_lines"),
        F.count_distinct("country").alias("countries_with_orders"),
    )
    products = lines.groupBy(date).agg(F.count_distinct("stockcode").alias("unique_products_sold"))
    both = agg.join(products.withColumnRenamed("date", "_date"), F.col("date").eqNullSafe(F.col("_date")))
    out = both.select(
        "date", "total_orders", "unique_customers", "total_items",
        money.cents_to_money(F.col("_cents")).alias("daily_revenue"),
        money.rounded_mean_cents(F.col("_cents"), F.col("_lines")).alias("avg_order_value"),
        "unique_products_sold", "countries_with_orders",
    )
    return stamp_layer(add_day_labels(out), "gold", run_ts)
