"""A 16-line landing file through bronze, silver and gold, checked against
values worked out by hand.

The rows are made up for the test.  They cover an exact duplicate, a
duplicate that appears only after the missing description is filled,
anonymous buyers, one stock code with two descriptions, both kinds of
cancellation, invalid quantities and prices, tied ranks, equal quartiles
and half-cent means.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tillroll.operators import  quality
from tillroll.plans import jobs
from tillroll.plans.layout import Lake
from tillroll.sources.tables import read_table

GOLDEN_CSV = """Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,RED MUG,2,2011-01-02 09:00:00,2.50,1.0,United Kingdom
1001,A1,RED MUG,2,2011-01-02 09:00:00,2.50,1.0,United Kingdom
1001,B2,"BOWL, BLUE",1,2011-01-02 09:00:00,10.00,1.0,United Kingdom
1002,A1,RED MUG,4,2011-01-03 23:59:00,2.50,2.0,France
1002,C3,,3,2011-01-03 23:59:00,1.25,2.0,France
1002,C3,NO DESCRIPTION,3,2011-01-03 23:59:00,1.25,2.0,France
1003,A1,RED MUG LARGE,1,2011-01-08 10:00:00,3.00,,United Kingdom
1004,B2,"BOWL, BLUE",5,2011-01-10 12:00:00,10.00,3.0,Germany
1005,D4,LAMP,6,2011-02-01 08:30:00,20.00,1.0,France
1006,E5,CARD,1,2011-02-01 15:00:00,0.50,4.0,United Kingdom
1007,E5,CARD,1,2011-02-04 00:01:00,0.55,,Spain
C1008,A1,RED MUG,-2,2011-01-04 09:00:00,2.50,1.0,United Kingdom
C1009,M,MANUAL,1,2011-03-01 09:00:00,7.00,2.0,France
1010,A1,RED MUG,0,2011-01-05 09:00:00,2.50,1.0,United Kingdom
1011,A1,RED MUG,1,2011-01-05 09:00:00,0.00,1.0,United Kingdom
1012,A1,RED MUG,,2011-01-05 09:00:00,2.50,1.0,United Kingdom
"""

RUN_TS = datetime(2011, 3, 2, 6, 0, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def lake(spark, scratch):
    landing = scratch / "golden" / "landing"
    landing.mkdir(parents=True)
    (landing / "online_retail.csv").write_text(GOLDEN_CSV, encoding="utf-8")
    (landing / "notes.txt").write_text("not a landing file\n", encoding="utf-8")
    out = Lake(str(scratch / "golden" / "lake"))
    jobs.full_refresh(spark, str(landing), out, RUN_TS)
    return out


def rows(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_funnel(spark, lake):
    funnel = quality.cleaning_funnel(read_table(spark, lake.bronze)).first().asDict()
    assert funnel == {"rows_in": 16, "invalid_removed": 4, "valid_rows": 12,
                      "valid_without_customer": 2, "duplicates_removed": 2, "rows_out": 10,
                      "reduction": 6, "reduction_pct": 37.5}
    silver = read_table(spark, lake.silver)
    assert silver.count() == 10
    assert silver.filter("NOT is_cancelled").count() == 9


def test_profile(spark, lake):
    bronze = read_table(spark, lake.bronze)
    nulls = quality.null_counts(bronze).first().asDict()
    assert (nulls["description"], nulls["quantity"], nulls["customer_id"]) == (1, 1, 2)
    assert quality.duplicate_count(bronze).first()["duplicates"] == 1


def test_sales_by_country(spark, lake):
    got = rows(read_table(spark, lake.gold("sales_by_country")), "country")
    cols = ["total_transactions", "unique_invoices", "unique_customers", "total_items_sold",
            "total_revenue", "avg_transaction_value", "avg_items_per_transaction",
            "revenue_per_customer"]
    want = {
        "France": (3, 2, 2, 13, 133.75, 44.58, 4.33, 66.88),
        "Germany": (1, 1, 1, 5, 50.00, 50.00, 5.00, 50.00),
        "United Kingdom": (4, 3, 3, 5, 18.50, 4.63, 1.25, 6.17),
        "Spain": (1, 1, 1, 1, 0.55, 0.55, 1.00, 0.55),
    }
    assert set(got) == set(want)
    for country, values in want.items():
        assert tuple(got[country][c] for c in cols) == values, country
    assert all(r["_gold_timestamp"] is not None for r in got.values())


def test_top_products(spark, lake):
    got = {(r["stockcode"], r["description"]): r for r in
           read_table(spark, lake.gold("top_products")).collect()}
    cols = ["total_quantity_sold", "total_revenue", "times_purchased", "unique_buyers",
            "avg_price", "countries_sold", "rank_by_quantity", "rank_by_revenue"]
    want = {
        ("D4", "LAMP"): (6, 120.00, 1, 1, 20.00, 1, 1, 1),
        ("B2", "BOWL, BLUE"): (6, 60.00, 2, 2, 10.00, 2, 1, 2),
        ("A1", "RED MUG"): (6, 15.00, 2, 2, 2.50, 2, 1, 3),
        ("C3", "NO DESCRIPTION"): (3, 3.75, 1, 1, 1.25, 1, 4, 4),
        ("A1", "RED MUG LARGE"): (1, 3.00, 1, 1, 3.00, 1, 6, 5),
        ("E5", "CARD"): (2, 1.05, 2, 2, 0.53, 2, 5, 6),
    }
    assert set(got) == set(want)
    for key, values in want.items():
        assert tuple(got[key][c] for c in cols) == values, key


def test_rerun_is_identical(spark, lake, scratch):
    """A second refresh over the same landing and run time gives the same
    tables (rebuild from the layer before)."""
    before = {n: sorted(map(tuple, read_table(spark, p).drop("_source_file").collect()), key=str)
              for n, p in lake.tables().items()}
    jobs.full_refresh(spark, str(scratch / "golden" / "landing"), lake, RUN_TS)
    after = {n: sorted(map(tuple, read_table(spark, p).drop("_source_file").collect()), key=str)
             for n, p in lake.tables().items()}
    assert before == after


def test_views_catalog_and_compaction(spark, lake, scratch):
    from tillroll.plans.maintenance import compact_table, partition_counts, partition_files
    from tillroll.sources.catalog import register_catalog, register_views
    from tillroll.sources.tables import table_history

    views = register_views(spark, lake.tables())
    counts = {v: spark.sql(f"SELECT COUNT(*) FROM {v}").first()[0] for v in views}
    assert counts["bronze_online_retail"] == 16 and counts["silver_online_retail"] == 10
    names = register_catalog(spark, jobs.stored_tables(spark, lake), "golden_db",
                             location=str(scratch / "golden" / "catalog"))
    assert "golden_db.gold_sales_by_country" in names
    assert spark.sql("SELECT COUNT(*) FROM golden_db.silver_online_retail").first()[0] == 10
    spark.sql("DROP TABLE golden_db.silver_online_retail")
    assert read_table(spark, lake.silver).count() == 10

    compacted = f"{lake.root}/silver/compacted"
    assert compact_table(spark, lake.silver, compacted, ["invoice_year", "invoice_month"], 2,
                         history=lake.history, table_name="silver") == 10
    files = {(r["invoice_year"], r["invoice_month"]): (r["row_count"], r["files"])
             for r in partition_files(spark, compacted, ["invoice_year", "invoice_month"]).collect()}
    assert files == {(2011, 1): (6, 3), (2011, 2): (3, 2), (2011, 3): (1, 1)}
    before = {tuple(r) for r in partition_counts(spark, lake.silver, ["invoice_year", "invoice_month"]).collect()}
    assert before == {(2011, 1, 6), (2011, 2, 3), (2011, 3, 1)}
    ops = [r["operation"] for r in table_history(spark, lake.history, "silver").collect()]
    assert ops[0] == "OPTIMIZE" and set(ops[1:]) == {"WRITE"}
    with pytest.raises(ValueError):
        compact_table(spark, lake.silver, lake.silver, ["invoice_year", "invoice_month"], 2)
