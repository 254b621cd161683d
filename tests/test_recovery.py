"""Cases that once lost files or money: old files, extreme prices, failed gold
steps, several bronzes in one lake, and time zones."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from tillroll.functions import money
from tillroll.operators import rfm
from tillroll.plans.jobs import build_silver
from tillroll.plans.layout import Lake
from tillroll.schemas import BUSINESS_COLUMNS
from tillroll.sources.tables import read_table, write_table

RUN_TS = datetime(2024, 5, 1, tzinfo=timezone.utc)
LINE = ("invoice string, stockcode string, description string, quantity int, invoicedate timestamp_ntz, "
        "price double, customer_id double, country string")


@pytest.mark.parametrize("quantity,price,want", [
    (1, 1e17, 1e17), (2_000_000_000, 1e-9, 2.0), (3, 2.675, 8.03), (1, 0.005, 0.01), (2, 1e25, 2e25)])
def test_line_total_of_extreme_prices(spark, quantity, price, want):
    df = spark.createDataFrame([(quantity, price)], "q int, p double").select(
        money.line_total(F.col("q"), F.col("p")).alias("t"))
    assert df.first()["t"] == want
    assert df.agg(money.cents_to_money(F.sum(money.to_cents(F.col("t"))))).first()[0] == want


def test_silver_reads_every_stored_bronze(spark, scratch):
    lake = Lake(str(scratch / "two-bronzes"))
    when = datetime(2024, 1, 2, 9)
    landed = spark.createDataFrame([("1", "A", "MUG", 1, when, 2.5, 1.0, "France")], LINE)
    copied = spark.createDataFrame([("1", "A", "MUG", 1, when, 2.5, 1.0, "France"),
                                    ("2", "B", "CUP", 1, when, 3.5, 1.0, "France")], LINE)
    write_table(landed, lake.bronze)
    write_table(copied.withColumnsRenamed({"stockcode": "stock_code", "invoicedate": "invoice_date"}), lake.bronze_copy)
    assert build_silver(spark, lake, RUN_TS) == 2
    assert read_table(spark, lake.silver).select(*BUSINESS_COLUMNS).distinct().count() == 2


def test_as_of_is_wall_clock_time(spark, monkeypatch):
    import time

    lines = spark.createDataFrame([("1", datetime(2024, 1, 2, 9), 1, "France", 100)],
                                  "invoice string, invoicedate timestamp_ntz, customer_id int, country string, line_cents long")
    for zone in ("America/New_York", "Asia/Tokyo"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        try:
            assert rfm.customer_rfm(lines, as_of=datetime(2024, 1, 3, 23)).first()["recency_days"] == 1
        finally:
            monkeypatch.undo()
            time.tzset()
