"""Jobs that run over a folder of source tables.

The folder holds Parquet tables of invoice lines as they landed
(``invoice_lines``: the eight business columns plus the landing file's path
and arrival time), the copy path's output (``copied_lines``), raw landing
text (``landing_text``: one row per physical line) and the landing store's
listing (``landing_listing``).  Each function takes a session and the
folder, runs one job of the pipeline over the whole tables and returns its
result as a DataFrame.  Jobs that store tables write them into a fresh lake
folder below the session's shared checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.functions.names import normalized_names
from tillroll.operators import analysis, clean, clusters, marts, moves, quality, reports, returns, rfm
from tillroll.operators.stage import materialize
from tillroll.plans.jobs import build_gold, build_silver, store_silver, stored_bronzes, write_bronze
from tillroll.plans.layout import Lake
from tillroll.plans.maintenance import partition_counts
from tillroll.plans.merge import merge_into_silver
from tillroll.plans.star import DIMENSIONS, FACT, changed_keys, load_star
from tillroll.schemas import BUSINESS_COLUMNS, SILVER_PARTITION
from tillroll.session import new_work_dir
from tillroll.sources.catalog import VIEW_NAMES, register_view
from tillroll.sources.csv import parse_landing_text
from tillroll.sources.exports import load_exports
from tillroll.sources.listing import file_manifest as manifest_of
from tillroll.sources.listing import validate_landing
from tillroll.sources.tables import read_table, write_table

# Run time used when none is given, so that repeated runs over the same
# tables give identical stamps.
DEFAULT_RUN_TS = datetime(2026, 1, 1, 6, 0, 0, tzinfo=timezone.utc)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "invoice_lines")


def bronze(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Bronze as the ingestion job builds it: rows of ``.csv`` files with lineage."""
    return clean.bronze_from_landed_rows(landed_lines(spark, tables_dir), run_ts)


def silver(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver, computed lazily from bronze (not stored)."""
    return clean.clean_to_silver(bronze(spark, tables_dir, run_ts), run_ts)


def gold_input(spark: SparkSession, tables_dir: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    return marts.gold_lines(silver(spark, tables_dir, run_ts))


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(new_work_dir(spark, name))


def _store_gold(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    lake = _lake(spark, f"gold-{name}")
    write_table(df, lake.gold(name), history=lake.history, table_name=name)
    return marts.sort_table(read_table(spark, lake.gold(name)), name)


# --- gold tables -------------------------------------------------------------

def sales_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold sales per country, written to a lake folder and read back."""
    df = marts.sales_by_country(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return _store_gold(spark, "sales_by_country", df)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold product table with tied ranks, written and read back."""
    df = marts.top_products(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return _store_gold(spark, "top_products", df)


def daily_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = marts.daily_trends(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return _store_gold(spark, "daily_trends", df)


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold customer table, written and read back."""
    df = rfm.customer_metrics(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return _store_gold(spark, "customer_metrics", df)


def customer_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table against exact quartiles: repeatable run to run."""
    return rfm.customer_metrics(gold_input(spark, tables_dir), DEFAULT_RUN_TS, 0.0).orderBy("customer_id")


def reference_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.reference_date(gold_input(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.customer_rfm(gold_input(spark, tables_dir)).orderBy("customer_id")


def quartile_cuts_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.quartile_cuts(rfm.customer_rfm(gold_input(spark, tables_dir)), 0.0).orderBy("measure")


def quartile_cuts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm.quartile_cuts(rfm.customer_rfm(gold_input(spark, tables_dir)), 0.05).orderBy("measure")


# --- reports ----------------------------------------------------------------

def segment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = rfm.customer_metrics(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return reports.segment_distribution(customers)


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = rfm.customer_metrics(gold_input(spark, tables_dir), DEFAULT_RUN_TS)
    return reports.segment_summary(customers)


def weekday_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_summary(marts.daily_trends(gold_input(spark, tables_dir), DEFAULT_RUN_TS))


def top_countries_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten countries through SQL on the ``silver_online_retail`` view."""
    silver(spark, tables_dir).createOrReplaceTempView("silver_online_retail")
    return reports.top_countries_silver(spark, "silver_online_retail", 10)


def top_countries_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_countries_gold(marts.sales_by_country(gold_input(spark, tables_dir), DEFAULT_RUN_TS))


def best_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.best_products(marts.top_products(gold_input(spark, tables_dir), DEFAULT_RUN_TS))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_customers(rfm.customer_rfm(gold_input(spark, tables_dir)))


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = gold_input(spark, tables_dir)
    return reports.gold_reconciliation(
        lines, marts.sales_by_country(lines, DEFAULT_RUN_TS),
        marts.product_metrics(lines), marts.daily_trends(lines, DEFAULT_RUN_TS))


def sample_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sample_rows(silver(spark, tables_dir))


# --- bronze quality ----------------------------------------------------------

def bronze_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.profile_shape(bronze(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_counts(bronze(spark, tables_dir))


def null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_report(bronze(spark, tables_dir)).orderBy("column_name")


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_count(bronze(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cleaning_funnel(bronze(spark, tables_dir))


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze deduplicated on the eight landing columns."""
    return clean.dedup_rows(bronze(spark, tables_dir), BUSINESS_COLUMNS)


def rows_per_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rows_per_source_file(bronze(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed .csv file, the lines dated before the previous file's arrival."""
    return quality.late_lines(landed_lines(spark, tables_dir))


def country_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries spelled more than one way in bronze."""
    return quality.country_variants(bronze(spark, tables_dir))


def description_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock codes with more than one description in bronze."""
    return quality.description_variants(bronze(spark, tables_dir))


def valid_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean.landed_csv_rows(landed_lines(spark, tables_dir))
    return clean.filter_valid_lines(rows).select(*BUSINESS_COLUMNS, "source_file")


def column_name_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and normalised column names of the landed and copied tables;
    raises when two columns of one table would collide."""
    rows = []
    for name in ("invoice_lines", "copied_lines"):
        cols = table(spark, tables_dir, name).columns
        rows += [(name, src, dst) for src, dst in zip(cols, normalized_names(cols))]
    return spark.createDataFrame(rows, "table_name string, source_name string, normalized_name string")


# --- silver --------------------------------------------------------------------

def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written to a lake folder (partitioned by year and month),
    registered as the ``silver_online_retail`` view and read back."""
    lake = _lake(spark, "silver")
    store_silver(bronze(spark, tables_dir), lake, DEFAULT_RUN_TS)
    return register_view(spark, VIEW_NAMES["silver"], lake.silver)


def silver_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _lake(spark, "silver-partitions")
    store_silver(bronze(spark, tables_dir), lake, DEFAULT_RUN_TS)
    return partition_counts(spark, lake.silver, SILVER_PARTITION)


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores silver, then builds the four gold tables from it."""
    lake = _lake(spark, "gold-build")
    store_silver(bronze(spark, tables_dir), lake, DEFAULT_RUN_TS)
    return build_gold(spark, lake, DEFAULT_RUN_TS)


SILVER_BUSINESS_OUTPUT = [*BUSINESS_COLUMNS, "line_total", "is_cancelled"]


def _copied_as_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy-path rows under silver spellings (no lineage)."""
    copied = table(spark, tables_dir, "copied_lines")
    return clean.unify_business_columns(copied).select(*BUSINESS_COLUMNS)


def silver_from_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean.clean_to_silver(_copied_as_bronze(spark, tables_dir), DEFAULT_RUN_TS)
    return out.select(*BUSINESS_COLUMNS, "line_total", "invoice_year", "invoice_month", "is_cancelled")


def silver_both_writers(spark: SparkSession, tables_dir: str) -> DataFrame:
    both = (bronze(spark, tables_dir).select(*BUSINESS_COLUMNS)
            .unionByName(_copied_as_bronze(spark, tables_dir)))
    return clean.clean_to_silver(both, DEFAULT_RUN_TS).select(*SILVER_BUSINESS_OUTPUT)


def default_cut(lines: DataFrame) -> datetime:
    """A cut time halfway through the arrivals (the median landing time)."""
    return lines.agg(F.percentile_approx("landed_at", 0.5, 10_000)).first()[0]


def incremental_silver_merge(spark: SparkSession, tables_dir: str,
                             cut: datetime | None = None) -> DataFrame:
    """Silver built from files landed before ``cut``, then merged with the
    rows landed at or after it."""
    lines = clean.landed_csv_rows(landed_lines(spark, tables_dir))
    cut = cut or default_cut(lines)
    lake = _lake(spark, "merge")
    early = clean.bronze_from_landed_rows(lines.filter(F.col("landed_at") < F.lit(cut)), DEFAULT_RUN_TS)
    late = clean.bronze_from_landed_rows(lines.filter(F.col("landed_at") >= F.lit(cut)), DEFAULT_RUN_TS)
    store_silver(early, lake, DEFAULT_RUN_TS)
    merge_into_silver(spark, lake.silver, late, DEFAULT_RUN_TS, history=lake.history)
    return read_table(spark, lake.silver).select(
        *BUSINESS_COLUMNS, "line_total", "invoice_year", "invoice_month", "is_cancelled")


# --- analyses ----------------------------------------------------------------

def net_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales per product after returns."""
    rows = bronze(spark, tables_dir)
    return analysis.net_sales(clean.clean_to_silver(rows, DEFAULT_RUN_TS), analysis.returned_lines(rows))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their spending by month of first purchase."""
    return analysis.cohort_retention(gold_input(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share at least one in a hundred invoices."""
    return analysis.bought_together(gold_input(spark, tables_dir))


def unicode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions that occur in several Unicode forms."""
    return analysis.unicode_variants(silver(spark, tables_dir))


def customer_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five groups of customers with similar recency, frequency and monetary value."""
    return clusters.customer_clusters(rfm.customer_rfm(gold_input(spark, tables_dir)), k=5)


def match_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units and the purchases they came from."""
    rows = bronze(spark, tables_dir)
    return returns.match_returns(clean.clean_to_silver(rows, DEFAULT_RUN_TS), analysis.returned_lines(rows))


def segment_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who moved from one RFM segment to another, by month."""
    return moves.segment_moves(gold_input(spark, tables_dir))


def star_schema(spark: SparkSession, tables_dir: str,
                cut: datetime = datetime(2025, 1, 1, tzinfo=timezone.utc)) -> DataFrame:
    """A star schema loaded from the files landed before ``cut``, then from all.

    Gives each table's rows after both loads, and how many members of the first got another key.
    """
    lake, lines = _lake(spark, "star"), clean.landed_csv_rows(landed_lines(spark, tables_dir))
    loads = []
    for landed in (lines.filter(F.col("landed_at") < F.lit(cut)), lines):
        store_silver(clean.bronze_from_landed_rows(landed, DEFAULT_RUN_TS), lake, DEFAULT_RUN_TS)
        load_star(spark, lake)
        loads.append({name: materialize(read_table(spark, lake.star(name))) for name in (*DIMENSIONS, FACT)})
    first, final = loads
    rows = [(name, first[name].count(), final[name].count(),
             changed_keys(first[name], final[name], name) if name in DIMENSIONS else None) for name in final]
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_final bigint, keys_changed bigint")


# The column of each stored table that adds up to its revenue.
REVENUE_COLUMNS = {"silver": "line_total", "sales_by_country": "total_revenue", "top_products": "total_revenue",
                   "customer_metrics": "monetary_value", "daily_trends": "daily_revenue"}


def table_revenue(name: str, df: DataFrame) -> DataFrame:
    """One row: the table's name, rows and revenue (null for bronze)."""
    if name not in REVENUE_COLUMNS:
        revenue = F.lit(None).cast("double")
    else:
        cents = money.to_cents(F.col(REVENUE_COLUMNS[name]))
        cents = F.when(~F.col("is_cancelled"), cents) if name == "silver" else cents
        revenue = money.cents_to_money(F.coalesce(F.sum(cents), F.lit(0)))
    return df.agg(F.count("*").alias("row_count"), revenue.alias("revenue")).select(
        F.lit(name).alias("table_name"), "row_count", "revenue")


def refresh_both_writers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver and gold from a lake that holds the landing load's and the copy path's bronze."""
    lake = _lake(spark, "both-writers")
    write_bronze(bronze(spark, tables_dir), lake)
    write_table(table(spark, tables_dir, "copied_lines"), lake.bronze_copy, history=lake.history, table_name="bronze_copy")
    build_silver(spark, lake, DEFAULT_RUN_TS)
    build_gold(spark, lake, DEFAULT_RUN_TS)
    stored = {**lake.tables(), **stored_bronzes(spark, lake)}
    return reduce(DataFrame.unionByName, [table_revenue(n, read_table(spark, p)) for n, p in stored.items()])


# --- landing -------------------------------------------------------------------

def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return manifest_of(table(spark, tables_dir, "landing_listing")).orderBy("path")


def landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_landing(table(spark, tables_dir, "landing_listing"))


def csv_read_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing text parsed with the declared schema and a backslash escape."""
    return parse_landing_text(table(spark, tables_dir, "landing_text"))


def csv_escape_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing text parsed with the escape setting each file uses."""
    return parse_landing_text(table(spark, tables_dir, "landing_text"), escape=None)


def raw_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing text loaded line by line: typed rows into bronze, the rest into quarantine."""
    return load_exports(spark, table(spark, tables_dir, "landing_text"), _lake(spark, "exports"), DEFAULT_RUN_TS)
