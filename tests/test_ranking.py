"""Distributed ranks and quartiles against brute-force definitions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.money import half_up_ratio
from tillroll.operators.ranking import cumulative_counts, global_ranks
from tillroll.operators.rfm import approx_quartile_cuts, exact_quartile_cuts

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(-5, 5)), min_size=1, max_size=80))
def test_global_ranks_match_brute_force(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id int, a long, b long")
    got = {r["id"]: (r["ra"], r["rb"]) for r in
           global_ranks(df, {"ra": "a", "rb": "b"}, buckets=4).collect()}
    for i, (a, b) in enumerate(pairs):
        assert got[i] == (1 + sum(x > a for x, _ in pairs), 1 + sum(y > b for _, y in pairs))


def test_ascending_rank_and_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 3), (4, None)], "id int, v long")
    got = {r["id"]: r["r"] for r in global_ranks(df, {"r": "v"}, descending=False, buckets=2).collect()}
    assert got == {1: 3, 2: 1, 3: 1, 4: None}


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 20)), min_size=1, max_size=60))
def test_cumulative_counts_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, v long")
    hist = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    got = {(r["g"], r["v"]): (r["_le"], r["_total"]) for r in
           cumulative_counts(hist, "v", "n", by=["g"], buckets=3).collect()}
    for (g, v), (le, total) in got.items():
        assert le == sum(1 for h, w in rows if h == g and w <= v)
        assert total == sum(1 for h, _ in rows if h == g)


def _disc(values, p):
    s = sorted(values)
    n = len(s)
    return next(v for v in s if sum(x <= v for x in s) >= p * n)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 400)), st.integers(1, 30),
                          st.integers(1, 10 ** 6)), min_size=1, max_size=70))
def test_exact_quartiles_match_definition(spark, rows):
    df = spark.createDataFrame([(r, f, m / 100.0) for r, f, m in rows],
                               "recency_days int, frequency long, monetary_value double")
    got = {r["measure"]: (r["q1"], r["q2"], r["q3"]) for r in exact_quartile_cuts(df, buckets=4).collect()}
    columns = {"recency_days": [r for r, _, _ in rows if r is not None],
               "frequency": [f for _, f, _ in rows],
               "monetary_value": [m / 100.0 for _, _, m in rows]}
    for measure, values in columns.items():
        want = tuple(float(_disc(values, p)) for p in (0.25, 0.5, 0.75)) if values else (None,) * 3
        assert got[measure] == want, measure


def test_exact_quartiles_match_percentile_disc(spark):
    df = spark.range(1, 1501).select(F.col("id").cast("int").alias("recency_days"),
                                       (F.col("id") % 37).alias("frequency"),
                                       (F.col("id") * 1.5).alias("monetary_value"))
    got = {r["measure"]: (r["q1"], r["q2"], r["q3"]) for r in exact_quartile_cuts(df).collect()}
    for measure in got:
        want = df.selectExpr(*[f"percentile_disc({p}) WITHIN GROUP (ORDER BY {measure})"
                               for p in (0.25, 0.5, 0.75)]).first()
        assert got[measure] == tuple(float(x) for x in want)


def test_no_customers_gives_null_cuts(spark):
    df = spark.createDataFrame([], "recency_days int, frequency long, monetary_value double")
    for cuts in (exact_quartile_cuts(df), approx_quartile_cuts(df)):
        assert sorted(tuple(r) for r in cuts.collect()) == [
            ("frequency", None, None, None), ("monetary_value", None, None, None),
            ("recency_days", None, None, None)]


def test_approx_quartiles_stay_within_rank_error(spark):
    n = 5000
    df = spark.range(n).repartition(7).select(
        ((F.col("id") * 7919) % 1013).cast("int").alias("recency_days"),
        (F.col("id") % 53).alias("frequency"),
        ((F.col("id") * 104729) % 99991 / 100.0).alias("monetary_value"))
    e = 0.05
    local = df.collect()
    for row in approx_quartile_cuts(df, e).collect():
        values = [r[row["measure"]] for r in local]
        for p, cut in zip((0.25, 0.5, 0.75), (row["q1"], row["q2"], row["q3"])):
            assert cut in values
            assert sum(v < cut for v in values) <= p * n + e * n
            assert sum(v <= cut for v in values) >= p * n - e * n


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)), min_size=1, max_size=40))
def test_half_up_ratio_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("num"), F.col("den"))).collect()]
    want = [int((Decimal(a) / Decimal(b)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == want


def test_half_up_ratio_zero_denominator(spark):
    df = spark.createDataFrame([(5, 0)], "num long, den long")
    assert df.select(half_up_ratio(F.col("num"), F.col("den"))).first()[0] is None
