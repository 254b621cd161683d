"""Exposing stored layers to SQL: session views, or external tables in a
catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import read_table, stored_schema

# View name of each stored table; gold views drop the ``gold_`` prefix that
# catalog tables keep.
VIEW_NAMES = {
    "bronze": "bronze_online_retail",
    "silver": "silver_online_retail",
    "sales_by_country": "sales_by_country",
    "top_products": "top_products",
    "customer_metrics": "customer_metrics",
    "daily_trends": "daily_trends",
}
CATALOG_NAMES = {
    "bronze": "bronze_online_retail",
    "silver": "silver_online_retail",
    "sales_by_country": "gold_sales_by_country",
    "top_products": "gold_top_products",
    "customer_metrics": "gold_customer_metrics",
    "daily_trends": "gold_daily_trends",
}


def register_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    df = read_table(spark, path, fmt)
    df.createOrReplaceTempView(name)
    return df


def register_views(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> list[str]:
    """Register a session view over each stored table (``{table: path}``)."""
    names = []
    for table, path in tables.items():
        register_view(spark, VIEW_NAMES[table], path, fmt)
        names.append(VIEW_NAMES[table])
    return names


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_catalog(spark: SparkSession, tables: dict[str, tuple[str, list[str]]],
                     database: str = "retail_medallion", fmt: str = "parquet",
                     location: str | None = None) -> list[str]:
    """Create ``database`` if missing and one external table per stored
    table (``{table: (path, partition_columns)}``), then discover the
    partitions of partitioned ones.  Dropping such a table keeps its files.
    ``location`` places a newly created database's folder (default: the
    session's warehouse folder).
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    names = []
    for table, (path, partition_by) in tables.items():
        name = f"`{database}`.`{CATALOG_NAMES[table]}`"
        schema = stored_schema(spark, path, fmt)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        spark.sql(f"CREATE TABLE {name} ({_ddl_columns(schema)}) USING {fmt}{parts} LOCATION '{path}'")
        if partition_by:
            spark.catalog.recoverPartitions(f"{database}.{CATALOG_NAMES[table]}")
        names.append(f"{database}.{CATALOG_NAMES[table]}")
    return names
