"""Table maintenance: compaction into a new folder, and per-partition file
and row counts of a stored layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table, write_table


def compact_table(spark: SparkSession, src: str, dst: str, partition_by: list[str],
                  rows_per_file: int, history: str | None = None,
                  table_name: str | None = None, fmt: str = "parquet") -> int:
    """Rewrite a table's small files as fewer, larger ones in ``dst``.

    Never in place: a Parquet overwrite is not atomic, so the source stays
    untouched until the caller switches readers to ``dst``.  Each new file
    holds at most ``rows_per_file`` rows.  Partitions that need several such files
    are not shuffled: a task joins some of their old files.  Rows of the others are
    rebalanced on the partition columns.  The compaction is recorded as ``OPTIMIZE``.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compaction writes to a new folder, never in place")
    table = read_table(spark, src, fmt)

    def within(part: Row) -> Column:
        return reduce(lambda a, c: a & F.col(c).eqNullSafe(F.lit(part[c])), partition_by, F.lit(True))

    parts = table.groupBy(*partition_by).agg(F.count("*").alias("_rows")).collect()
    large = [p for p in parts if p["_rows"] > rows_per_file]
    rows = table
    if large:
        joined = [table.where(within(p)).coalesce(-(-p["_rows"] // rows_per_file)) for p in large]
        if len(large) < len(parts):
            small = reduce(lambda a, b: a | b, [within(p) for p in parts if p not in large])
            joined.append(table.where(small).hint("rebalance", *partition_by))
        rows = reduce(DataFrame.unionByName, joined)
    return write_table(rows, dst, fmt, partition_by, history=history, table_name=table_name, rebalance=not large,
                       max_records_per_file=rows_per_file, operation="OPTIMIZE", guard=False)


def partition_files(spark: SparkSession, path: str, partition_by: list[str],
                    fmt: str = "parquet") -> DataFrame:
    """Rows and data files per partition of a stored table."""
    df = read_table(spark, path, fmt).withColumn("_file", F.col("_metadata.file_path"))
    return (df.groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file").alias("files"))
            .orderBy(*[F.asc_nulls_first(c) for c in partition_by]))


def partition_counts(spark: SparkSession, path: str, partition_by: list[str],
                     fmt: str = "parquet") -> DataFrame:
    """Rows per partition; answered from the partition values, so a filter
    on them prunes whole folders."""
    return (read_table(spark, path, fmt).groupBy(*partition_by)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(*[F.asc_nulls_first(c) for c in partition_by]))
