"""Pipeline properties on the odd tables (nulls, repeated rows, repeated
keys): cleaning is idempotent, the funnel adds up, and exact results do
not depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import clean, marts, quality, rfm
from tillroll.plans import from_tables
from tillroll.schemas import BUSINESS_COLUMNS


def test_cleaning_is_idempotent(spark, tables_odd):
    silver = from_tables.silver(spark, tables_odd)
    again = clean.clean_to_silver(silver.select(*BUSINESS_COLUMNS), from_tables.DEFAULT_RUN_TS)
    cols = [*BUSINESS_COLUMNS, "line_total", "is_cancelled"]
    assert silver.select(*cols).exceptAll(again.select(*cols)).isEmpty()
    assert again.select(*cols).exceptAll(silver.select(*cols)).isEmpty()


def test_funnel_adds_up(spark, tables_odd):
    f = quality.cleaning_funnel(from_tables.bronze(spark, tables_odd)).first()
    assert f["rows_in"] == f["invalid_removed"] + f["duplicates_removed"] + f["rows_out"]
    assert f["rows_out"] == from_tables.silver(spark, tables_odd).count()


def test_exact_results_ignore_partitioning(spark, tables_odd):
    lines = from_tables.gold_input(spark, tables_odd)
    shapes = [lines.repartition(1), lines.repartition(13, "invoice"), lines.repartition(5, "country")]
    # One range, which is a single ordered window, and many ranges must agree.
    cuts = [sorted(tuple(r) for r in rfm.quartile_cuts(rfm.customer_rfm(x), 0.0, buckets=b).collect())
            for x, b in zip(shapes, (1, 7, 64))]
    assert cuts[0] == cuts[1] == cuts[2]
    ranks = [sorted((tuple(r) for r in marts.top_products(x, from_tables.DEFAULT_RUN_TS, buckets=b)
                    .select("stockcode", "description", "rank_by_quantity", "rank_by_revenue").collect()), key=str)
             for x, b in zip(shapes, (1, 16, 64))]
    assert ranks[0] == ranks[1] == ranks[2]
    money = [x.agg(F.sum("line_cents")).first()[0] for x in shapes]
    assert money[0] == money[1] == money[2]


def test_late_lines_independent_of_zone_and_ranges(spark, tables_odd):
    lines = from_tables.landed_lines(spark, tables_odd)
    ranged = sorted(map(tuple, quality.late_lines(lines).collect()), key=str)
    settings = {"spark.sql.session.timeZone": "America/New_York", "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        single = sorted(map(tuple, quality.late_lines(lines).collect()), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r[3:] for r in ranged] == [r[3:] for r in single]
    assert sum(r[4] for r in ranged) > 0
