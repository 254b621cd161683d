"""Customer RFM (recency, frequency, monetary value) metrics and segments.

Recency is counted in calendar days from a customer's last purchase to the
reference date: the latest invoice time over all non-cancelled lines,
anonymous ones included.  Scores compare each measure with its quartiles;
a value equal to a cut gets the better score.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.clean import exclude_anonymous, stamp_layer
from tillroll.operators.marts import invoice_totals
from tillroll.operators.ranking import DEFAULT_BUCKETS, cumulative_counts
from tillroll.operators.stage import materialize

MEASURES = ["recency_days", "frequency", "monetary_value"]
QUARTILES = [0.25, 0.5, 0.75]

# Segment names by total score (3 to 12), best first: lowest total of each band.
SEGMENT_BANDS = [
    (10, "Champions"),
    (8, "Loyal Customers"),
    (6, "Potential Loyalists"),
    (4, "At Risk"),
    (3, "Lost"),
]

RFM_COLUMNS = [
    "customer_id", "recency_days", "frequency", "monetary_value",
    "total_items_purchased", "avg_order_value", "first_purchase",
    "last_purchase", "countries_purchased_from",
]
SCORE_COLUMNS = ["r_score", "f_score", "m_score", "rfm_score", "customer_segment"]


def reference_date(lines: DataFrame) -> DataFrame:
    """One row: the latest invoice time (null when there is none)."""
    return lines.agg(F.max("invoicedate").alias("reference_date"))


def customer_rfm(lines: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """One row per identified customer with the nine RFM columns.

    Lines (or invoice totals) are aggregated once per customer id, the anonymous id included;
    the reference date is the latest purchase over those groups (a one-row
    aggregate of the small per-customer table, joined by broadcast), and the
    anonymous group is dropped afterwards.  The per-customer table is stored
    once, so the lines are read once however often the result is.  ``as_of``
    is a wall-clock time; a time zone on it is ignored.
    """
    per_customer = materialize(invoice_totals(lines).groupBy("customer_id").agg(
        F.max("invoicedate").alias("last_purchase"),
        F.min("invoicedate").alias("first_purchase"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum("line_cents").alias("_cents"),
        F.sum("line_count").alias("total_items_purchased"),
        F.count_distinct("country").alias("countries_purchased_from"),
    ))
    identified = exclude_anonymous(per_customer)
    if as_of is None:
        ref_row = per_customer.agg(F.max("last_purchase").alias("reference_date"))
        with_ref = identified.crossJoin(F.broadcast(ref_row))
        ref = F.col("reference_date")
    else:
        # Through text, because a Python datetime would be read in the local time zone.
        text = as_of.replace(tzinfo=None).isoformat(sep=" ")
        with_ref, ref = identified, F.lit(text).cast("timestamp_ntz")
    return with_ref.select(
        "customer_id",
        F.datediff(F.to_date(ref), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency",
        money.cents_to_money(F.col("_cents")).alias("monetary_value"),
        "total_items_purchased",
        money.rounded_mean_cents(F.col("_cents"), F.col("total_items_purchased")).alias("avg_order_value"),
        "first_purchase", "last_purchase", "countries_purchased_from",
    )


def measures_long(rfm: DataFrame, *by: str) -> DataFrame:
    """(measure, value) rows for the three measures, with the columns ``by``; nulls left out."""
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                      for m in MEASURES])
    return rfm.select(*by, F.explode(cells).alias("c")).select(*by, "c.*").filter(F.col("value").isNotNull())


def _all_measures(rfm: DataFrame, cuts: DataFrame) -> DataFrame:
    names = rfm.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return names.join(cuts, "measure", "left").select("measure", "q1", "q2", "q3")


def exact_quartile_cuts(rfm: DataFrame, buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Exact discrete quartiles: the smallest value v with at least p*n
    customers at or below it.  Computed from distributed cumulative counts,
    so no task ever holds all values of a measure."""
    hist = measures_long(rfm).groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_n"))
    cum = cumulative_counts(hist, "value", "_n", by=["measure"], buckets=buckets)
    cuts = cum.groupBy("measure").agg(*[
        F.min(F.when(F.col("_le") >= F.col("_total") * F.lit(p), F.col("value"))).alias(f"q{i}")
        for i, p in enumerate(QUARTILES, start=1)
    ])
    return _all_measures(rfm, cuts)


def approx_quartile_cuts(rfm: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """Quartiles of the three measures in one pass of ``percentile_approx``
    (rank error at most ``relative_error`` times the customer count)."""
    accuracy = int(math.ceil(1.0 / relative_error))
    row = rfm.agg(*[F.percentile_approx(F.col(m).cast("double"), QUARTILES, accuracy).alias(m)
                    for m in MEASURES])
    cells = F.array(*[F.struct(F.lit(m).alias("measure"),
                               *[F.col(m)[i].alias(f"q{i + 1}") for i in range(3)])
                      for m in MEASURES])
    return row.select(F.explode(cells).alias("c")).select("c.*")


def quartile_cuts(rfm: DataFrame, relative_error: float = 0.05,
                  buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """(measure, q1, q2, q3); ``relative_error`` 0 means exact."""
    if relative_error <= 0:
        return exact_quartile_cuts(rfm, buckets)
    return approx_quartile_cuts(rfm, relative_error)


def _wide_cuts(cuts: DataFrame) -> DataFrame:
    """The three measures' cuts as one row (r1..r3, f1..f3, m1..m3)."""
    cols = []
    for m, short in zip(MEASURES, "rfm"):
        for q in ("q1", "q2", "q3"):
            cols.append(F.max(F.when(F.col("measure") == m, F.col(q))).alias(f"_{short}{q[1]}"))
    return cuts.agg(*cols)


def _score_low_is_good(v: Column, q1: Column, q2: Column, q3: Column) -> Column:
    return F.when(v <= q1, 4).when(v <= q2, 3).when(v <= q3, 2).otherwise(1)


def _score_high_is_good(v: Column, q1: Column, q2: Column, q3: Column) -> Column:
    return F.when(v >= q3, 4).when(v >= q2, 3).when(v >= q1, 2).otherwise(1)


def segment_name(score: Column) -> Column:
    expr = None
    for low, name in SEGMENT_BANDS[:-1]:
        expr = F.when(score >= low, name) if expr is None else expr.when(score >= low, name)
    return expr.otherwise(SEGMENT_BANDS[-1][1])


def score_measures(rfm: DataFrame) -> DataFrame:
    """Add r, f and m scores (1-4) to rows that carry their cuts (``_r1`` to ``_m3``)."""
    r, f, m = [[F.col(f"_{short}{q}") for q in (1, 2, 3)] for short in "rfm"]
    return rfm.withColumns({
        "r_score": _score_low_is_good(F.col("recency_days"), *r).cast("int"),
        "f_score": _score_high_is_good(F.col("frequency"), *f).cast("int"),
        "m_score": _score_high_is_good(F.col("monetary_value"), *m).cast("int"),
    })


def rfm_scores(rfm: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add r, f and m scores (1-4).  The cuts are one broadcast row, the
    same for every customer."""
    scored = score_measures(rfm.crossJoin(F.broadcast(_wide_cuts(cuts))))
    return scored.select(*rfm.columns, "r_score", "f_score", "m_score")


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add ``rfm_score`` (the sum of the three scores, 3 to 12) and the
    segment it names."""
    total = (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int")
    return (scored.withColumn("rfm_score", total)
                  .withColumn("customer_segment", segment_name(F.col("rfm_score"))))


def customer_metrics(lines: DataFrame, run_ts: datetime, relative_error: float = 0.0,
                     as_of: datetime | None = None,
                     buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """The gold customer table: RFM metrics, scores and segment.

    Quartiles are exact by default, so the scores do not depend on how the
    lines are partitioned; approximate ones may differ from run to run.
    """
    return score_customers(customer_rfm(lines, as_of), run_ts, relative_error, buckets)


def score_customers(rfm: DataFrame, run_ts: datetime, relative_error: float = 0.0,
                    buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Compare customers' metrics with their quartiles; gives the gold customer table."""
    cuts = quartile_cuts(rfm, relative_error, buckets)
    scored = rfm_segments(rfm_scores(rfm, cuts))
    return stamp_layer(scored.select(*RFM_COLUMNS, *SCORE_COLUMNS), "gold", run_ts)
