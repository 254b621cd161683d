"""Grouping customers by how they buy, as an alternative to fixed score bands.

Recency, frequency and monetary value are put on a logarithmic scale and
standardised.  Customers with equal measures are one point, so they always share
a cluster.  Lloyd's iterations move each cluster's centre to the mean of its
members until no centre moves far; a cluster that loses all members restarts at
the point farthest from its centre.  The driver only sees one row per cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.rfm import MEASURES
from tillroll.operators.stage import materialize

AXES = ["x", "y", "z"]
Centre = tuple[float, float, float]


def standardised(rfm: DataFrame) -> DataFrame:
    """Add the three measures' logarithms with mean 0 and deviation 1 (all 0 if they don't vary)."""
    logs = [F.log1p(F.col(m).cast("double")) for m in MEASURES]
    stats = rfm.agg(*(F.avg(x).alias(f"mean_{a}") for a, x in zip(AXES, logs)),
                    *(F.stddev_pop(x).alias(f"spread_{a}") for a, x in zip(AXES, logs)))
    scaled = {a: F.when(F.col(f"spread_{a}") > 1e-12, (x - F.col(f"mean_{a}")) / F.col(f"spread_{a}")).otherwise(0.0)
              for a, x in zip(AXES, logs)}
    return rfm.crossJoin(F.broadcast(stats)).withColumns(scaled).drop(*stats.columns)


def assign(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add each point's nearest centre: ``cluster`` and ``distance``."""
    table = points.sparkSession.createDataFrame([([(k, *c) for k, c in enumerate(centres)],)],
                                                "centres array<struct<cluster: int, x: double, y: double, z: double>>")

    def apart(c: Column) -> Column:
        return F.struct(F.sqrt(sum((F.col(a) - c[a]) ** 2 for a in AXES)).alias("distance"), c["cluster"].alias("cluster"))

    near = F.array_min(F.transform("centres", apart))
    return points.crossJoin(F.broadcast(table)).withColumn("near", near).select(*points.columns, "near.cluster", "near.distance")


def first_centres(points: DataFrame, k: int) -> list[Centre]:
    """Means of ``k`` bands from worst to best customers, by the sum of their standardised measures."""
    value = F.col("y") + F.col("z") - F.col("x")
    cuts = points.agg(F.percentile_approx(value, [j / k for j in range(1, k)] or [0.5], 10_000)).first()[0] or []
    band = sum(((value > c).cast("int") for c in cuts[: k - 1]), F.lit(0))
    return [tuple(r[1:]) for r in points.groupBy(band.alias("band")).agg(*(F.avg(a) for a in AXES)).orderBy("band").collect()]


def customer_clusters(rfm: DataFrame, k: int = 5, tolerance: float = 0.01) -> DataFrame:
    """Each customer's id, measures and ``cluster`` (0 to ``k`` - 1).

    Customers are at most ``tolerance`` farther from the mean of their own
    cluster than from the nearest one.  With fewer than ``k`` distinct customers
    each is a cluster; customers without a recency are left out.
    """
    customers = materialize(standardised(rfm.where("recency_days is not null").select("customer_id", *MEASURES)))
    points = materialize(customers.groupBy(*AXES).agg(F.count("*").alias("n")))
    wanted = min(k, points.count())
    centres = first_centres(points, k)[:wanted] if wanted else []
    while centres:
        placed = assign(points, centres)
        found = placed.groupBy("cluster").agg(
            *((F.sum(F.col(a) * F.col("n")) / F.sum("n")).alias(a) for a in AXES),
            F.max(F.struct("distance", *AXES)).alias("farthest")).collect()
        means = {r["cluster"]: tuple(r[a] for a in AXES) for r in found}
        # Both centres that a customer compares may have moved.
        if len(means) == wanted and all(math.dist(means[j], c) <= tolerance / 2.1 for j, c in enumerate(centres)):
            break
        outliers = sorted((tuple(r["farthest"]) for r in found), reverse=True)
        centres = [*means.values(), *(p[1:] for p in outliers[: wanted - len(means)])]
    placed = assign(customers, centres) if centres else customers.withColumn("cluster", F.lit(0))
    return placed.select("customer_id", *MEASURES, "cluster")
