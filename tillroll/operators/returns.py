"""Tracing returned units to the purchases they came from.

A customer's units of a product form a queue: each return takes back the
earliest units that were sold by then and not taken before.  The units taken so
far are therefore always the first ones sold, and both sales and returns are
stretches of one line of units.  Running sums place them there, and stretches
that overlap belong together; no sale is paired with every return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.clean import exclude_anonymous, exclude_cancelled
from tillroll.operators.stage import materialize

OWNER = ["customer_id", "stockcode"]


def lots(lines: DataFrame, is_return: bool) -> DataFrame:
    """Units by customer, product, invoice and time; lines that lack one of them are left out."""
    return (exclude_anonymous(lines).dropna(subset=["stockcode", "invoice", "invoicedate"])
            .groupBy(*OWNER, "invoice", "invoicedate")
            .agg(F.sum(F.abs(F.col("quantity").cast("long"))).alias("units"))
            .withColumn("is_return", F.lit(is_return)))


def place_on_line(events: DataFrame) -> DataFrame:
    """Add the stretch ``start`` to ``end`` of each sale or return on its line of units.

    A return ends at the units returned so far, less those that found no sale.
    That shortfall is the largest lead that returns ever had over sales.
    """
    order = Window.partitionBy(*OWNER).orderBy("invoicedate", "is_return", "invoice")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    is_return, units = F.col("is_return"), F.col("units")
    sums = events.withColumns({"_sold": F.sum(F.when(is_return, 0).otherwise(units)).over(so_far),
                               "_back": F.sum(F.when(is_return, units).otherwise(0)).over(so_far)})

    def shortfall(window: Window) -> Column:
        return F.greatest(F.lit(0), F.max(F.when(is_return, F.col("_back") - F.col("_sold"))).over(window))

    return sums.withColumns({
        "start": F.when(is_return, F.col("_back") - units - shortfall(earlier)).otherwise(F.col("_sold") - units),
        "end": F.when(is_return, F.col("_back") - shortfall(so_far)).otherwise(F.col("_sold")),
    }).drop("_sold", "_back")


def match_returns(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per return and sale that share units, and one per return with units that find no sale.

    ``returns`` are the lines of :func:`tillroll.operators.analysis.returned_lines`.
    A window holds one customer's invoices of one product, and only products that
    the customer returned; it spills to disk where that is much.
    """
    back = materialize(lots(returns, True))
    sold = lots(exclude_cancelled(silver), False).join(back.select(*OWNER).distinct(), OWNER, "left_semi")
    placed = materialize(place_on_line(sold.unionByName(back)))

    # A sale sorts before a return that starts at the same unit, so the return sees it.
    so_far = (Window.partitionBy(*OWNER).orderBy("start", "is_return")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lot = F.struct("invoice", "invoicedate", "end")
    shared = (placed.filter("end > start")
              .withColumn("sale", F.last(F.when(~F.col("is_return"), lot), ignorenulls=True).over(so_far))
              .withColumn("back", F.last(F.when(F.col("is_return"), lot), ignorenulls=True).over(so_far))
              .filter("start < back.end"))
    matched = shared.select(
        *OWNER, F.col("back.invoice").alias("return_invoice"), F.col("back.invoicedate").alias("returned_at"),
        F.col("sale.invoice").alias("sale_invoice"), F.col("sale.invoicedate").alias("sold_at"),
        (F.least("sale.end", "back.end") - F.col("start")).alias("units"))
    missing = F.col("units") - (F.col("end") - F.col("start"))
    unmatched = placed.filter(F.col("is_return") & (missing > 0)).select(
        *OWNER, F.col("invoice").alias("return_invoice"), F.col("invoicedate").alias("returned_at"),
        F.lit(None).cast("string").alias("sale_invoice"), F.lit(None).cast("timestamp_ntz").alias("sold_at"),
        missing.alias("units"))
    return matched.unionByName(unmatched)
