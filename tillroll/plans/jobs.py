"""The medallion jobs: landing -> bronze -> silver -> gold, and a full
refresh that runs them in order with one run time.

Each stage reads only what the previous stage stored, so a failed or
stopped refresh is repaired by running it again: every stage overwrites
its own tables from the layer before it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.clean import add_lineage, clean_to_silver, unify_business_columns
from tillroll.operators.marts import daily_trends, gold_lines, invoice_totals, sales_by_country, top_products
from tillroll.operators.rfm import customer_metrics
from tillroll.plans.layout import Lake
from tillroll.schemas import BRONZE_COLUMNS, BRONZE_PARTITION, GOLD_TABLES, SILVER_PARTITION
from tillroll.sources.catalog import VIEW_NAMES, register_view, register_views
from tillroll.sources.csv import BACKSLASH, read_csv_typed
from tillroll.sources.fs import path_exists
from tillroll.sources.listing import list_folder, require_usable, validate_landing
from tillroll.sources.tables import read_table, stored_schema, write_table
from tillroll.session import resolve_run_ts


def write_bronze(bronze: DataFrame, lake: Lake) -> int:
    """Replace bronze (partitioned by ingestion date) and return its rows.

    A load has one ingestion date, so every task writes into the same
    folder and each input split already becomes one file: no rebalancing
    shuffle is needed.
    """
    return write_table(bronze.select(*BRONZE_COLUMNS), lake.bronze, lake.fmt, BRONZE_PARTITION,
                       history=lake.history, table_name="bronze", rebalance=False)


def build_bronze(spark: SparkSession, landing: str, lake: Lake, run_ts: datetime,
                 escape: str = BACKSLASH, path_glob: str = "*.csv", expected: list[str] | None = None) -> int:
    """Landing CSV files -> bronze with lineage, replacing all earlier bronze.

    Files are read with the declared schema (no inference pass); only names
    matching ``path_glob`` are read.  Bronze is read back, registered as the
    ``bronze_online_retail`` view and counted.  If a file named in ``expected``
    is missing or empty, nothing is written and ``LandingNotReady`` is raised.
    """
    if expected:
        require_usable(validate_landing(list_folder(spark, landing, path_glob), expected))
    rows = read_csv_typed(spark, landing, escape=escape, path_glob=path_glob)
    write_bronze(add_lineage(rows, run_ts), lake)
    return register_view(spark, VIEW_NAMES["bronze"], lake.bronze, lake.fmt).count()


def write_silver(silver: DataFrame, lake: Lake) -> int:
    """Replace silver, partitioned by invoice year and month.

    The write is compacted as it happens: rows are rebalanced on the
    partition columns, so each month gets files of the advisory size (split
    further when a month is large) instead of one small file per task.
    :func:`tillroll.plans.maintenance.compact_table` rewrites an existing
    table into a new folder.
    """
    return write_table(silver, lake.silver, lake.fmt, SILVER_PARTITION,
                       history=lake.history, table_name="silver")


def store_silver(bronze: DataFrame, lake: Lake, run_ts: datetime) -> int:
    """Clean ``bronze``, replace silver with it and return its rows.

    The shuffle that finds repeated lines also sorts the rows by month, so each
    task writes few files and nothing is rebalanced again.
    """
    return write_table(clean_to_silver(bronze, run_ts, by_month=True), lake.silver, lake.fmt, SILVER_PARTITION,
                       history=lake.history, table_name="silver", rebalance=False)


def stored_bronzes(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """Name and path of each bronze table the lake holds: the landing load's,
    the arrival stream's and the copy path's."""
    paths = {"bronze": lake.bronze, "bronze_arrivals": lake.bronze_arrivals, "bronze_copy": lake.bronze_copy}
    # An unfinished bronze is named too, so that reading it fails instead of leaving its rows out.
    found = {name: path for name, path in paths.items() if path_exists(spark, path)}
    return found or {"bronze": lake.bronze}


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    """All stored bronze rows under silver's column names; rows of the copy
    path have no lineage."""
    parts = [unify_business_columns(read_table(spark, path, lake.fmt))
             for path in stored_bronzes(spark, lake).values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def build_silver(spark: SparkSession, lake: Lake, run_ts: datetime) -> int:
    """Bronze -> silver: clean, fill, deduplicate, enrich; replace silver
    (partitioned by invoice year and month) and register its view."""
    rows = store_silver(read_bronze(spark, lake), lake, run_ts)
    register_view(spark, VIEW_NAMES["silver"], lake.silver, lake.fmt)
    return rows


def gold_builders(lines: DataFrame, run_ts: datetime, relative_error: float = 0.0, totals: DataFrame | None = None,
                  stored: bool = False) -> dict[str, Callable[[], DataFrame]]:
    """What makes each gold table from non-cancelled silver lines and their invoice ``totals``, if there.

    ``stored`` tells that the lines come from a stored table.
    """
    source = lines if totals is None else totals
    return {
        "sales_by_country": lambda: sales_by_country(source, run_ts),
        "top_products": lambda: top_products(lines, run_ts, stored=stored),
        "customer_metrics": lambda: customer_metrics(source, run_ts, relative_error),
        "daily_trends": lambda: daily_trends(lines, run_ts, totals),
    }


def build_gold(spark: SparkSession, lake: Lake, run_ts: datetime,
               relative_error: float = 0.0, parallel: int = 4) -> DataFrame:
    """Silver -> the four gold tables, all stamped with ``run_ts``.

    The invoice totals are persisted (memory, spilling to disk) for the three tables
    that are made from them.  Lines are read from silver where they are needed, a few
    columns at a time, so that memory stays free for the aggregations.  The
    tables do not depend on each other, so their jobs are submitted from
    ``parallel`` threads and share the cluster; any failure is raised after
    the others finish.  Returns one row per table written with its row count.
    """
    lines = gold_lines(read_table(spark, lake.silver, lake.fmt))
    totals = invoice_totals(lines).persist(StorageLevel.MEMORY_AND_DISK)
    builders = gold_builders(lines, run_ts, relative_error, totals, stored=True)

    def write_one(name: str) -> tuple[str, int]:
        return name, write_table(builders[name](), lake.gold(name), lake.fmt,
                                 history=lake.history, table_name=name)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = [pool.submit(write_one, name) for name in GOLD_TABLES]
            counts = [f.result() for f in futures]
    finally:
        totals.unpersist()
    for name in GOLD_TABLES:
        register_view(spark, VIEW_NAMES[name], lake.gold(name), lake.fmt)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


Stage = Callable[[SparkSession, str, Lake, datetime], object]


def bronze_stage(spark: SparkSession, landing: str, lake: Lake, run_ts: datetime) -> object:
    return build_bronze(spark, landing, lake, run_ts)


def silver_stage(spark: SparkSession, landing: str, lake: Lake, run_ts: datetime) -> object:
    return build_silver(spark, lake, run_ts)


def gold_stage(spark: SparkSession, landing: str, lake: Lake, run_ts: datetime) -> object:
    return build_gold(spark, lake, run_ts)


DEFAULT_STAGES: tuple[Stage, ...] = (bronze_stage, silver_stage, gold_stage)


def full_refresh(spark: SparkSession, landing: str, lake: Lake,
                 run_ts: datetime | None = None,
                 stages: Sequence[Stage] = DEFAULT_STAGES) -> DataFrame:
    """Run the stages in order with one run time and report every stored
    table.  The first failing stage raises and later stages do not run."""
    run_ts = resolve_run_ts(run_ts)
    for stage in stages:
        stage(spark, landing, lake, run_ts)
    return layer_summary(spark, lake)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("path", T.StringType()),
])


def layer_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every stored table read back: layer, name, format, rows, columns, path.
    The counts run as one Spark job."""
    parts = []
    others = {name: path for name, path in lake.tables().items() if name != "bronze"}
    for name, path in {**stored_bronzes(spark, lake), **others}.items():
        df = read_table(spark, path, lake.fmt)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(lake.layer(name)).alias("layer"), F.lit(name).alias("table_name"),
            F.lit(lake.fmt).alias("format"), "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"), F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_lake(spark: SparkSession, lake: Lake) -> list[str]:
    """Register the six session views over whatever bronzes the lake holds."""
    read_bronze(spark, lake).createOrReplaceTempView(VIEW_NAMES["bronze"])
    others = {name: path for name, path in lake.tables().items() if name != "bronze"}
    return [VIEW_NAMES["bronze"], *register_views(spark, others, lake.fmt)]


def stored_tables(spark: SparkSession, lake: Lake) -> dict[str, tuple[str, list[str]]]:
    """Stored tables with their partition columns, for catalog registration."""
    return {name: (path, lake.partitioning(name)) for name, path in lake.tables().items()
            if stored_schema(spark, path, lake.fmt) is not None}
