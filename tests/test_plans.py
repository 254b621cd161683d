"""Physical-plan checks: filters reach the scan, only needed columns are
read, partitions are pruned, and no step falls back to Python or to a
single-partition global window."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillroll.operators import clean, marts, quality, rfm
from tillroll.operators.stage import materialize
from tillroll.plans import from_tables
from tillroll.plans.jobs import store_silver, write_silver
from tillroll.plans.layout import Lake
from tillroll.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(spark, df) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_scan_pushes_filters_and_prunes(spark, tables_small):
    df = from_tables.gold_input(spark, tables_small)
    text = formatted(spark, df)
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThan(quantity,0)" in pushed and "StringEndsWith(source_file,.csv)" in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "landed_at" not in schema
    text = plan(df)
    # The gold path drops lineage, so deduplication is a pure hash aggregate
    # and the cancellation filter runs before it.
    assert "SortAggregate" not in text and "HashAggregate" in text


def test_partition_pruning(spark, tables_small, scratch):
    lake = Lake(str(scratch / "pruning"))
    write_silver(from_tables.silver(spark, tables_small), lake)
    silver = read_table(spark, lake.silver)
    one_month = silver.filter((F.col("invoice_year") == 2024) & (F.col("invoice_month") == 5))
    assert "PartitionFilters: [isnotnull(invoice_year" in formatted(spark, one_month)
    assert 0 < files_read(one_month) < files_read(silver)


def files_read(df) -> int:
    """The ``numFiles`` metric of the file scan after running ``df``."""
    qe = df._jdf.queryExecution()
    df.collect()
    node = qe.executedPlan()
    if node.nodeName() == "AdaptiveSparkPlan":
        node = node.executedPlan()
    leaves = node.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if "Scan" in leaf.nodeName():
            return int(leaf.metrics().apply("numFiles").value())
    raise AssertionError("no file scan in plan")


def test_no_python_and_no_global_window(spark, tables_small):
    lines = from_tables.gold_input(spark, tables_small)
    for df in (marts.top_products(lines, from_tables.DEFAULT_RUN_TS),
               rfm.customer_metrics(lines, from_tables.DEFAULT_RUN_TS, 0.0),
               marts.sales_by_country(lines, from_tables.DEFAULT_RUN_TS),
               marts.daily_trends(lines, from_tables.DEFAULT_RUN_TS)):
        df.write.format("noop").mode("overwrite").save()
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)
        # Every window is partitioned (an empty partition spec would put all
        # rows into one task), except over the bounded table of range totals.
        for spec in re.findall(r"Window \[[^\n]*", text):
            assert "], [], [" not in spec or "_bn" in spec, spec


def test_grouping_lines_shuffles_once_and_builds_no_tables_before(spark, tables_small):
    """Compressed files unfold to many lines a task, so lines are dealt out before they are grouped."""
    rows = from_tables.bronze(spark, tables_small)
    for df in (clean.clean_to_silver(rows, from_tables.DEFAULT_RUN_TS, by_month=True),
               clean.clean_to_silver(rows, from_tables.DEFAULT_RUN_TS),
               clean.dedup_rows(rows, ["invoice", "price", "customer_id"]), clean.dedup_rows(rows)):
        grouped, dealt = plan(df).split("Exchange")
        assert "Aggregate" in grouped and "Aggregate" not in dealt
    for df in (quality.duplicate_count(rows), quality.cleaning_funnel(rows)):
        assert "Aggregate" not in plan(df).split("Exchange")[-1]


def test_more_lines_are_dealt_over_more_tasks(spark, tables_small, monkeypatch):
    """A task's memory must not grow with the table, whatever the session's number of shuffle partitions."""
    rows = from_tables.bronze(spark, tables_small)
    monkeypatch.setattr(clean, "ROWS_PER_TASK", -(-rows.count() // 40))
    for df in (clean.dedup_rows(rows), clean.clean_to_silver(rows, from_tables.DEFAULT_RUN_TS, by_month=True)):
        assert df.rdd.getNumPartitions() >= 39


def test_product_counts_do_not_copy_lines(spark, tables_small, monkeypatch):
    """Each distinct count sends its own pairs; one aggregation would copy every line once per count."""
    plans = []
    monkeypatch.setattr(marts, "materialize", lambda df: plans.append(plan(df)) or materialize(df))
    marts.product_metrics(from_tables.gold_input(spark, tables_small))
    assert plans and not any("Expand" in p for p in plans)


def test_products_that_lack_different_parts_are_counted_apart(spark):
    rows = [("a", None, "1", 7), ("a", None, "2", 8), (None, "a", "1", 7), (None, None, None, 7)]
    lines = spark.createDataFrame(rows, "stockcode string, description string, invoice string, customer_id int").selectExpr(
        "*", "1 quantity", "1.0D price", "'X' country", "cast(100 as decimal(38,0)) line_cents")
    found = {(r.stockcode, r.description): (r.times_purchased, r.unique_buyers, r.countries_sold)
             for r in marts.product_metrics(lines).collect()}
    assert found == {("a", None): (2, 2, 1), (None, "a"): (1, 1, 1), (None, None): (0, 1, 1)}


def test_stored_silver_equals_cleaned_bronze(spark, tables_odd, scratch):
    lake = Lake(str(scratch / "stored-silver"))
    bronze = from_tables.bronze(spark, tables_odd)
    rows = store_silver(bronze, lake, from_tables.DEFAULT_RUN_TS)
    stored, cleaned = read_table(spark, lake.silver), clean.clean_to_silver(bronze, from_tables.DEFAULT_RUN_TS)
    assert rows == cleaned.count() and stored.columns == cleaned.columns
    assert stored.exceptAll(cleaned).isEmpty() and cleaned.exceptAll(stored).isEmpty()


def test_equal_numbers_written_differently_are_one_row(spark):
    rows = spark.createDataFrame([(0.0, 1), (-0.0, 1), (float("nan"), 2), (-float("nan"), 2), (None, 3), (None, 3)], "x double, n int")
    assert clean.dedup_rows(rows).count() == clean.dedup_rows(rows, ["x"]).count() == 3
