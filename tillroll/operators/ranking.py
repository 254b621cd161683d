"""Global ranks and cumulative counts without a single-partition window.

``rank().over(Window.orderBy(...))`` moves every row into one task.  Here
the same numbers come from a histogram of distinct values:

1. count rows per distinct value (an aggregation with map-side combine, so
   a value shared by millions of rows is one histogram row);
2. let Spark deal the distinct values out in order (a range partitioning)
   and store them with the number of their partition, their range;
3. add up the rows of each range (one row per range) and turn the totals
   into offsets;
4. run the ordered window inside each range only, so every task sorts
   about ``distinct values / buckets`` rows.

Equal values are one histogram row, so they are never in two ranges.  The
only broadcast is the range offsets, whose size is fixed by ``buckets`` and
the number of groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.stage import materialize

DEFAULT_BUCKETS = None


def bucket_count(df: DataFrame, buckets: int | None) -> int:
    """``buckets``, or by default the session's shuffle parallelism, so each
    range's window stays small as the cluster grows."""
    return int(buckets or df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def cumulative_counts(hist: DataFrame, value: str, count: str,
                      by: list[str] | None = None,
                      buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_le`` (rows of the group with a value <= this one) and
    ``_total`` (rows of the group) to a histogram.

    ``hist`` must hold each non-null ``value`` once per group with its row
    ``count``.  ``by`` names grouping columns with few, non-null values
    (e.g. a measure name).
    """
    by = list(by or [])
    dealt = hist.repartitionByRange(bucket_count(hist, buckets), *by, value)
    ranged = materialize(dealt.withColumn("_b", F.spark_partition_id()))

    below = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*by, "_b").agg(F.sum(count).alias("_bn"))
               .select(*by, "_b", F.coalesce(F.sum("_bn").over(below), F.lit(0)).alias("_below"),
                       F.sum("_bn").over(Window.partitionBy(*by)).alias("_total")))
    upto = (Window.partitionBy(*by, "_b").orderBy(value)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = ranged.withColumn("_le_in", F.sum(count).over(upto))
    return (within.join(F.broadcast(offsets), [*by, "_b"])
                  .withColumn("_le", F.col("_below") + F.col("_le_in"))
                  .drop("_b", "_below", "_le_in"))


def global_ranks(df: DataFrame, ranks: dict[str, str], descending: bool = True,
                 buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add one rank column per ``{out: value}`` pair: 1 + the number of rows
    with a strictly better value.

    Ties share a rank and leave gaps, as ``rank()`` does.  ``descending``
    ranks the largest value first.  Rows with a null value get a null rank.
    All ranks come from one histogram of (measure, value) pairs, so several
    ranks cost one set of stages; the values must share one type.  The ranks
    are joined back on the value; a value shared by many rows is a skewed
    join key that adaptive execution splits.
    """
    cells = F.array(*[F.struct(F.lit(out).alias("_measure"), F.col(value).alias("_value"))
                      for out, value in ranks.items()])
    hist = (df.select(F.explode(cells).alias("_c")).select("_c.*")
            .filter(F.col("_value").isNotNull())
            .groupBy("_measure", "_value").agg(F.count(F.lit(1)).alias("_n")))
    cum = cumulative_counts(hist, "_value", "_n", by=["_measure"], buckets=buckets)
    better = (F.col("_total") - F.col("_le")) if descending else (F.col("_le") - F.col("_n"))
    table = cum.select("_measure", "_value", (better + 1).cast("int").alias("_rank"))
    out = df
    for name, value in ranks.items():
        one = table.filter(F.col("_measure") == name).select(
            F.col("_value").alias(value), F.col("_rank").alias(name))
        out = out.join(one, value, "left")
    return out.select(*df.columns, *ranks)
