"""The column-mapping copy path: one landed CSV file to typed, renamed
snappy Parquet, without lineage columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import BUSINESS_COLUMNS, COPY_COLUMNS
from tillroll.sources.csv import read_csv_typed
from tillroll.sources.listing import require_usable, validate_landing
from tillroll.sources.tables import observed_rows


def copy_mapped(spark: SparkSession, landing_root: str, relative_path: str, dst: str,
                listing: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Copy ``landing_root/relative_path`` to Parquet at ``dst``.

    The copy runs only when ``listing`` (the landing store's listing, keyed
    by ``path`` relative to ``landing_root``) has the file with at least
    ``min_bytes``.  Parsing is fail-fast: a value that does not parse as its
    declared type fails the copy.  Returns one row: file_name, rows_copied.
    """
    require_usable(validate_landing(listing, [relative_path], min_bytes, key="path"), key="path")
    src = f"{landing_root.rstrip('/')}/{relative_path}"
    rows = read_csv_typed(spark, src, mode="FAILFAST", path_glob=None, recursive=False)
    mapped = rows.select(*[F.col(a).alias(b) for a, b in zip(BUSINESS_COLUMNS, COPY_COLUMNS)])
    obs = Observation(f"copy_{uuid.uuid4().hex}")
    (mapped.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").option("compression", "snappy").parquet(dst))
    copied = observed_rows(obs)
    if copied is None:
        copied = spark.read.parquet(dst).count()
    return spark.createDataFrame([(relative_path, copied)], "file_name string, rows_copied bigint")
