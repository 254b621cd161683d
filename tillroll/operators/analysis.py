"""Analyses over silver that the gold tables leave out: net sales after
returns, customer cohorts, products bought together, and descriptions that
differ only by Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.clean import (
    dedup_rows,
    exclude_anonymous,
    exclude_cancelled,
    fill_customer_id,
    fill_description,
    unify_business_columns,
)
from tillroll.operators.stage import materialize
from tillroll.schemas import BUSINESS_COLUMNS


def returned_lines(bronze: DataFrame) -> DataFrame:
    """Lines of cancellations that send goods back: a ``C`` invoice, a negative
    quantity and a positive, finite price; filled and deduplicated as in silver."""
    price = F.col("price")
    rows = unify_business_columns(bronze).filter(
        F.col("invoice").startswith("C") & (F.col("quantity") < 0)
        & (price > 0) & ~F.isnan(price) & (price < float("inf")))
    return dedup_rows(fill_description(fill_customer_id(rows)).select(*BUSINESS_COLUMNS))


def net_sales(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Units and revenue sold, returned and net per month and stock code.

    Both sides are one table of signed lines, so one aggregation serves both.
    """
    month = F.trunc("invoicedate", "month").alias("month")
    sold = exclude_cancelled(silver).select(
        month, "stockcode", F.col("quantity").cast("long").alias("units_sold"),
        money.to_cents(F.col("line_total")).alias("_gross"))
    units = -F.col("quantity").cast("long")
    back = returns.select(month, "stockcode", units.alias("units_returned"),
                          money.to_cents(money.line_total(units, F.col("price"))).alias("_refunds"))
    both = sold.unionByName(back, allowMissingColumns=True).groupBy("month", "stockcode").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("units_sold", "_gross", "units_returned", "_refunds")])
    return both.select(
        "month", "stockcode", "units_sold", money.cents_to_money(F.col("_gross")).alias("gross_revenue"),
        "units_returned", money.cents_to_money(F.col("_refunds")).alias("refunds"),
        money.cents_to_money(F.col("_gross") - F.col("_refunds")).alias("net_revenue"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much."""
    months = (exclude_anonymous(lines).filter(F.col("invoicedate").isNotNull())
              .groupBy("customer_id", F.trunc("invoicedate", "month").alias("month"))
              .agg(F.sum("line_cents").alias("_cents")))
    # A customer has one row a month, so these windows are small.
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_customers"), F.sum("_cents").alias("_cents"))
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        money.cents_to_money(F.col("_cents")).alias("revenue"))


def bought_together(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all invoices, in both directions.

    A product of a frequent pair is frequent itself, so the others leave before
    invoices are joined with themselves.  There are at most (mean invoice size /
    ``min_support``) frequent products, which bounds an invoice's pairs.
    """
    items = materialize(lines.select("invoice", "stockcode").dropna().distinct())
    total = items.select("invoice").distinct().count()
    least = F.lit(str(min_support)).cast("decimal(20,10)") * total
    counts = items.groupBy("stockcode").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    frequent = materialize(items.join(counts, "stockcode"))
    other = frequent.select("invoice", F.col("stockcode").alias("with_stockcode"), F.col("n").alias("with_n"))
    pairs = (frequent.join(other, "invoice").filter("stockcode != with_stockcode")
             .groupBy("stockcode", "with_stockcode", "n", "with_n").agg(F.count("*").alias("baskets"))
             .filter(F.col("baskets") >= least))
    confidence = F.col("baskets") / F.col("n")
    return pairs.select("stockcode", "with_stockcode", "baskets", (F.col("baskets") / total).alias("support"),
                        confidence.alias("confidence"), (confidence / (F.col("with_n") / total)).alias("lift"))


def unicode_variants(silver: DataFrame) -> DataFrame:
    """Descriptions spelled in several Unicode forms, and the rows that one form would merge."""
    # Spark has no function for Unicode's composed form.
    @F.pandas_udf("string")
    def composed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")

    names = silver.select(F.col("description").alias("exact")).distinct().withColumn("composed", composed("exact"))
    several = materialize(names.withColumn("spellings", F.count("*").over(Window.partitionBy("composed")))
                          .filter("spellings > 1"))
    rows = silver.select(*BUSINESS_COLUMNS).join(several, F.col("description") == F.col("exact"))
    keys = [c for c in BUSINESS_COLUMNS if c != "description"]
    merged = rows.groupBy("composed", "spellings", *keys).agg(F.count("*").alias("n"))
    return merged.groupBy(F.col("composed").alias("description"), "spellings").agg(
        F.sum("n").alias("line_count"), (F.sum("n") - F.count("*")).alias("rows_merged"))
