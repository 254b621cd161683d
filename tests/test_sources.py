"""CSV parsing, column names, the stored-table guard, history and listings."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tillroll.functions.calendar import parse_wall_clock
from tillroll.functions.names import ColumnNameCollision, normalize_columns, normalize_name
from tillroll.operators.clean import clean_to_silver
from tillroll.operators.quality import null_report
from tillroll.plans import maintenance
from tillroll.sources.csv import escape_per_file, parse_landing_text, read_csv_typed
from tillroll.sources.tables import (IncompleteTable, SchemaChangeRefused, read_table,
                                     table_history, write_table)

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"


def test_normalize_names():
    assert [normalize_name(n) for n in ["StockCode", "Customer ID", "InvoiceDate", "a.b", "x-y"]] == [
        "stockcode", "customer_id", "invoicedate", "a_b", "x_y"]


def test_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "`A B` int, `a-b` int")
    with pytest.raises(ColumnNameCollision):
        normalize_columns(df)


def test_dotted_column_profiled_and_renamed(spark):
    df = spark.createDataFrame([(1,), (None,)], "`a.b` int")
    assert [tuple(r) for r in null_report(df).collect()] == [("a.b", 1, 50.0)]
    assert normalize_columns(df).columns == ["a_b"]


def _text(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_escape_styles_per_file(spark):
    # Made-up landing lines: one file doubles quotes, the other escapes them.
    text = _text(spark, {
        "doubled.csv": ["﻿" + HEADER, '1,A,"7"" FRAME, RED",1,2024-01-02 10:00:00,1.5,10.0,UK'],
        "backslash.csv": [HEADER + "\r", '2,B,"8\\" FRAME, RED",2,01/03/2024 11:30,2.5,,FR\r', ""],
    })
    modes = {r["file_name"]: r["escape"] for r in escape_per_file(text).collect()}
    assert modes == {"doubled.csv": '"', "backslash.csv": "\\"}
    got = {r["file_name"]: r for r in parse_landing_text(text, escape=None).collect()}
    assert got["doubled.csv"]["description"] == '7" FRAME, RED'
    assert got["backslash.csv"]["description"] == '8" FRAME, RED'
    assert got["backslash.csv"]["invoicedate"] == datetime(2024, 1, 3, 11, 30)
    assert got["backslash.csv"]["country"] == "FR"
    assert got["backslash.csv"]["customer_id"] is None
    assert {r["field_count"] for r in got.values()} == {8}
    # With one fixed setting, the other file's field does not parse as written.
    fixed = {r["file_name"]: r for r in parse_landing_text(text).collect()}
    assert fixed["doubled.csv"]["description"] != '7" FRAME, RED'


def test_bad_values_become_null(spark):
    text = _text(spark, {"f.csv": [HEADER, "1,A,X,x,2024-01-02 10:00:00,NaN,10.0,UK",
                                   "2,B,Y,3.0,2024-13-45 10:00:00,1.0,10.0",
                                   "3,C,Z,4,2024-01-02 10:00:00,1.0,10.0,UK,EXTRA"]})
    got = {r["invoice"]: r for r in parse_landing_text(text).collect()}
    assert got["1"]["quantity"] is None and got["1"]["price"] != got["1"]["price"]  # NaN
    assert got["2"]["quantity"] is None and got["2"]["invoicedate"] is None and got["2"]["country"] is None
    assert got["3"]["country"] == "UK"
    assert [got[k]["field_count"] for k in ("1", "2", "3")] == [8, 7, 9]


def test_wall_clock_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("3/10/2024 2:30",), ("02/30/2024 10:00",)], "s string")
        got = [r[0] for r in df.select(parse_wall_clock(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 2, 30), None]


def test_files_only_csv_and_failfast(spark, scratch):
    folder = scratch / "csv-files"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + '\n1,A,"Q, R",2,2024-01-02 10:00:00,1.5,10.0,UK\n')
    (folder / "a_export.txt").write_text(HEADER + "\n9,Z,ZZ,1,2024-01-02 10:00:00,1.5,10.0,UK\n")
    (folder / "empty.csv").write_text("")
    rows = read_csv_typed(spark, str(folder)).collect()
    assert [(r["invoice"], r["description"]) for r in rows] == [("1", "Q, R")]
    bad = scratch / "csv-bad"
    bad.mkdir()
    (bad / "b.csv").write_text(HEADER + "\n1,A,X,x,2024-01-02 10:00:00,1.5,10.0,UK\n")
    assert read_csv_typed(spark, str(bad)).first()["quantity"] is None
    with pytest.raises(Exception):
        read_csv_typed(spark, str(bad), mode="FAILFAST").collect()


def test_schema_guard_and_history(spark, scratch):
    path, history = str(scratch / "guard" / "t"), str(scratch / "guard" / "history")
    df = spark.createDataFrame([(1, "a", 2024), (2, "b", 2025)], "id int, name string, year int")
    assert write_table(df, path, partition_by=["year"], history=history, table_name="t") == 2
    for changed in (df.withColumnRenamed("name", "label"), df.withColumn("x", F.lit(1)),
                    df.drop("name"), df.withColumn("id", F.col("id").cast("bigint"))):
        with pytest.raises(SchemaChangeRefused):
            write_table(changed, path, partition_by=["year"], history=history, table_name="t")
    assert read_table(spark, path).count() == 2
    assert read_table(spark, path).columns == ["id", "name", "year"]
    # Column order alone is not a change.
    write_table(df.select("year", "name", "id"), path, partition_by=["year"], history=history, table_name="t")
    hist = table_history(spark, history, "t").collect()
    assert [(r["version"], r["operation"], r["row_count"]) for r in hist] == [(2, "WRITE", 2), (1, "WRITE", 2)]


def test_unfinished_table_is_not_read(spark, scratch):
    folder = scratch / "unfinished"
    spark.range(3).write.parquet(str(folder))
    (folder / "_SUCCESS").unlink()
    with pytest.raises(IncompleteTable):
        read_table(spark, str(folder))


def test_empty_table_keeps_schema(spark, scratch):
    path = str(scratch / "empty-table")
    empty = spark.createDataFrame([], "id int, year int")
    assert write_table(empty, path, partition_by=["year"]) == 0
    out = read_table(spark, path)
    assert out.columns == ["id", "year"] and out.count() == 0


def test_odd_values_in_silver(spark):
    rows = [  # made-up invoice lines with odd values
        ("c1", "A", None, 1, None, 1.0, float("nan"), "UK"),
        (None, "B", "x", 2, datetime(2024, 1, 1, 23, 59), 1.005, 3e9, "UK"),
        ("C2", "C", "y", 3, datetime(2024, 1, 1), float("nan"), 1.0, "UK"),
        ("3", "D", "z", 4, datetime(2024, 1, 1), float("inf"), 1.0, "UK"),
        ("4", "E", "w", 5, datetime(2024, 2, 1), 0.125, -10233.5, None),
    ]
    df = spark.createDataFrame(rows, "invoice string, stockcode string, description string, quantity int, "
                                     "invoicedate timestamp_ntz, price double, customer_id double, country string")
    got = {r["stockcode"]: r for r in clean_to_silver(df, datetime(2025, 1, 1)).collect()}
    assert set(got) == {"A", "B", "E"}
    assert got["A"]["customer_id"] == -1 and got["A"]["is_cancelled"] is False
    assert got["A"]["description"] == "NO DESCRIPTION" and got["A"]["invoice_year"] is None
    assert got["B"]["customer_id"] == -1 and got["B"]["is_cancelled"] is False
    assert got["B"]["line_total"] == 2.01 and got["B"]["day_of_week"] == 2
    assert got["E"]["customer_id"] == -10233 and got["E"]["line_total"] == 0.63


def test_file_timestamps_in_both_formats(spark, scratch):
    folder = scratch / "csv-dates"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + "\n1,A,X,1,2024-01-02 10:00:00,1.5,10.0,UK\n"
                                  "2,B,Y,1,08/05/2024 12:21,1.5,10.0,UK\n")
    got = {r["invoice"]: r["invoicedate"] for r in read_csv_typed(spark, str(folder)).collect()}
    assert got == {"1": datetime(2024, 1, 2, 10, 0), "2": datetime(2024, 8, 5, 12, 21)}
    bad = scratch / "csv-bad-date"
    bad.mkdir()
    (bad / "b.csv").write_text(HEADER + "\n1,A,X,1,2024-02-30 10:00:00,1.5,10.0,UK\n")
    assert read_csv_typed(spark, str(bad)).first()["invoicedate"] is None
    with pytest.raises(Exception, match="malformed invoice time"):
        read_csv_typed(spark, str(bad), mode="FAILFAST").collect()


def test_field_count_on_very_long_fields(spark):
    # Made-up line with a 50,000-character quoted description.
    long_text = ("A, B " * 10_000).strip()
    line = f'1,A,"{long_text} 5"" ""X""",1,2024-01-02 10:00:00,1.5,10.0,UK'
    text = spark.createDataFrame([("f.csv", 2, line)], "file_name string, line_no int, line string")
    row = parse_landing_text(text, escape='"').first()
    assert row["field_count"] == 8 and row["description"].startswith("A, B") and row["country"] == "UK"


def test_compaction_joins_whole_files_without_a_shuffle(spark, tmp_path, monkeypatch):
    src, dst, plans = str(tmp_path / "small"), str(tmp_path / "large"), []
    rows = spark.range(0, 900, 1, 9).selectExpr("id", "nullif(cast(id % 3 as int), 2) AS part")
    write_table(rows, src, partition_by=["part"], rebalance=False)

    def write(df, *args, rebalance=True, **options):
        plans.append((rebalance, df._jdf.queryExecution().executedPlan().toString()))
        return write_table(df, *args, rebalance=rebalance, **options)

    monkeypatch.setattr(maintenance, "write_table", write)
    assert maintenance.compact_table(spark, src, dst, ["part"], 200) == 900
    assert [(rebalance, "Exchange" in plan) for rebalance, plan in plans] == [(False, False)]
    found = maintenance.partition_files(spark, dst, ["part"]).collect()
    assert [(r["part"], r["row_count"]) for r in found] == [(None, 300), (0, 300), (1, 300)]
    assert all(2 <= r["files"] <= 4 for r in found)
    assert sorted(r["id"] for r in read_table(spark, dst).collect()) == list(range(900))
