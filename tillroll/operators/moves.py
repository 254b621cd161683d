"""How customers move between RFM segments from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.clean import exclude_anonymous
from tillroll.operators.ranking import cumulative_counts
from tillroll.operators.rfm import MEASURES, QUARTILES, measures_long, rfm_segments, score_measures
from tillroll.operators.stage import materialize


def monthly_rfm(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer at the end of each
    month with sales, from the customer's first month on.

    Lines are added up per customer and month; running sums over those few rows
    give each month's state, so no month reads the lines before it again.
    """
    dated = exclude_anonymous(lines).filter(F.col("invoicedate").isNotNull())
    invoices = dated.groupBy("customer_id", "invoice", F.trunc("invoicedate", "month").alias("month")).agg(
        F.sum("line_cents").alias("_cents"), F.max("invoicedate").alias("_last"))
    # An invoice counts in the first of its months.
    first = F.min("month").over(Window.partitionBy("customer_id", "invoice")) == F.col("month")
    active = materialize(invoices.withColumn("_new", first & F.col("invoice").isNotNull())
                         .groupBy("customer_id", "month")
                         .agg(F.sum("_cents").alias("_cents"), F.max("_last").alias("_last"),
                              F.count_if("_new").alias("_invoices")))
    # One row per calendar month, so it can be sent to every task.
    months = F.broadcast(active.select("month").distinct())
    since = active.groupBy("customer_id").agg(F.min("month").alias("_since"))
    states = since.join(months, F.col("month") >= F.col("_since")).join(active, ["customer_id", "month"], "left")
    so_far = (Window.partitionBy("customer_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return states.select(
        "customer_id", "month",
        F.datediff(F.last_day("month"), F.to_date(F.max("_last").over(so_far))).alias("recency_days"),
        F.sum("_invoices").over(so_far).alias("frequency"),
        money.cents_to_money(F.sum("_cents").over(so_far)).alias("monetary_value"))


def monthly_cuts(states: DataFrame) -> DataFrame:
    """Each month's exact quartiles of the three measures, as one row a month."""
    counts = measures_long(states, "month").groupBy("month", "measure", "value").agg(F.count("*").alias("_n"))
    ranked = cumulative_counts(counts, "value", "_n", by=["month", "measure"])
    return ranked.groupBy("month").agg(*[
        F.min(F.when((F.col("measure") == m) & (F.col("_le") >= F.col("_total") * F.lit(p)), F.col("value")))
        .alias(f"_{m[0]}{i}") for m in MEASURES for i, p in enumerate(QUARTILES, start=1)])


def segment_moves(lines: DataFrame) -> DataFrame:
    """Customers per month, segment in the month before and segment in this one.

    ``from_segment`` is null for customers whose first purchase is in this month.
    """
    states = materialize(monthly_rfm(lines))
    named = rfm_segments(score_measures(states.join(monthly_cuts(states), "month")))
    previous = F.lag("customer_segment").over(Window.partitionBy("customer_id").orderBy("month"))
    return (named.withColumn("from_segment", previous)
            .groupBy("month", "from_segment", F.col("customer_segment").alias("to_segment"))
            .agg(F.count("*").alias("customers")))
