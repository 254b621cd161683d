"""Stored tables: writes with a schema guard and an audit trail, and reads
that only accept complete tables.

Parquet keeps no transaction log, so a table here is a folder written by
Spark's commit protocol plus a small ``_table_schema`` side folder holding
the schema it was written with.  A folder without Spark's ``_SUCCESS``
marker or without the side folder is an unfinished write and is never read
as a table.  Overwrites are not atomic: after a failure, rebuild the table
from the layer before it.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tillroll.sources.fs import path_exists, read_text, touch, write_text

SCHEMA_DIR = "_table_schema"

HISTORY_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("operation", T.StringType()),
    T.StructField("partition_by", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
    T.StructField("written_at_us", T.LongType()),
    T.StructField("path", T.StringType()),
])


class SchemaChangeRefused(ValueError):
    """An overwrite would change a stored table's columns or types."""


class IncompleteTable(RuntimeError):
    """A table folder exists but its last write did not finish."""


def schema_map(schema: T.StructType) -> dict[str, str]:
    """Column name -> type; order and nullability do not count."""
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def schema_difference(old: T.StructType, new: T.StructType) -> list[str]:
    """Readable differences between two schemas (empty when equal)."""
    a, b = schema_map(old), schema_map(new)
    out = [f"missing column {n}" for n in a if n not in b]
    out += [f"new column {n}" for n in b if n not in a]
    out += [f"{n}: {a[n]} -> {b[n]}" for n in a if n in b and a[n] != b[n]]
    return out


def stored_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType | None:
    """The schema a table was written with, or None when there is no table."""
    text = read_text(spark, f"{path}/{SCHEMA_DIR}/schema.json")
    if text is not None:
        return T.StructType.fromJson(json.loads(text))
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return None


def _write_schema(spark: SparkSession, path: str, schema: T.StructType) -> None:
    write_text(spark, f"{path}/{SCHEMA_DIR}/schema.json", schema.json())


def record_event(spark: SparkSession, history: str, table_name: str, operation: str,
                 partition_by: list[str] | None, rows: int, path: str) -> None:
    """Append one audit row for a write or compaction.

    Each event is one small JSON file created in a single call, so an event
    is either recorded whole or not at all, and concurrent writers never
    touch the same file.
    """
    now = datetime.now(timezone.utc)
    event = {"table_name": table_name, "operation": operation,
             "partition_by": list(partition_by or []), "row_count": int(rows),
             "written_at_us": int(now.timestamp() * 1_000_000), "path": path}
    name = f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}.json"
    write_text(spark, f"{history}/{name}", json.dumps(event) + "\n")


def table_history(spark: SparkSession, history: str, table_name: str) -> DataFrame:
    """One row per write or compaction of a table, newest first; version 1
    is the first event."""
    events = (spark.read.schema(HISTORY_SCHEMA).json(history)
              .filter(F.col("table_name") == table_name))
    order = Window.partitionBy("table_name").orderBy("written_at_us", "operation")
    return (events.withColumn("version", F.row_number().over(order).cast("long"))
            .withColumn("written_at", F.timestamp_micros("written_at_us"))
            .select("table_name", "version", "operation", "partition_by", "row_count", "written_at")
            .orderBy(F.desc("version")))


def observed_rows(obs: Observation) -> int | None:
    """Rows counted by an observation, or None when the write ran no task
    (an empty partitioned write) and so reported nothing."""
    try:
        return int(obs.get.get("rows", 0))
    except Exception:
        return None


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, *,
                history: str | None = None, table_name: str | None = None,
                guard: bool = True, rebalance: bool = True,
                max_records_per_file: int | None = None,
                operation: str = "WRITE") -> int:
    """Replace the table at ``path`` and return the rows written.

    * The schema guard compares column names and types with the stored
      table and raises :class:`SchemaChangeRefused` before any file is
      touched.
    * A partitioned write is rebalanced on its partition columns, so each
      partition gets files of the advisory size instead of one small file
      per task; adaptive execution splits a partition that is too big.
    * The row count comes from an ``Observation`` on the write itself, so no
      second pass is needed.
    """
    spark = df.sparkSession
    partition_by = list(partition_by or [])
    if guard:
        old = stored_schema(spark, path, fmt)
        if old is not None:
            diff = schema_difference(old, df.schema)
            if diff:
                raise SchemaChangeRefused(f"{path}: " + "; ".join(diff))
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if partition_by and rebalance:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "parquet":
        writer = writer.option("compression", "snappy")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    rows = observed_rows(obs)
    if rows is None:
        rows = spark.read.format(fmt).schema(df.schema).load(path).count()
    _write_schema(spark, path, df.schema)
    if history:
        record_event(spark, history, table_name or path, operation, partition_by, rows, path)
    return rows


def mark_complete(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make a folder that grows by batches readable as a table."""
    _write_schema(spark, path, schema)
    touch(spark, f"{path}/_SUCCESS")


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS") and path_exists(spark, f"{path}/{SCHEMA_DIR}")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a complete table with the schema it was written with (partition
    columns keep their written types and position)."""
    if not is_complete(spark, path):
        raise IncompleteTable(f"{path} is missing or its last write did not finish")
    schema = stored_schema(spark, path, fmt)
    return spark.read.format(fmt).schema(schema).load(path).select(*[F.col(f"`{n}`") for n in schema.names])
