"""Cleaning rules that turn bronze invoice lines into silver.

The order matters and is part of silver's definition:
normalise names, keep valid lines, fill customer id and description,
deduplicate on the eight business columns, then derive line totals, date
parts, the cancellation flag and the layer stamp.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import calendar, money
from tillroll.functions.names import normalize_columns
from tillroll.schemas import BUSINESS_COLUMNS, COPY_TO_SILVER, LINEAGE_COLUMNS, SILVER_COLUMNS, SILVER_PARTITION
from tillroll.session import resolve_run_ts, run_date

ANONYMOUS_CUSTOMER = -1
MISSING_DESCRIPTION = "NO DESCRIPTION"
ROWS_PER_TASK = 250_000


def run_timestamp(run_ts: datetime) -> Column:
    """The run time as a ``timestamp`` literal."""
    return F.lit(resolve_run_ts(run_ts)).cast("timestamp")


def add_lineage(df: DataFrame, run_ts: datetime, source_col: str | None = None) -> DataFrame:
    """Add ``_ingestion_timestamp``, ``_source_file`` and ``_ingestion_date``.

    The source file comes from the file scan's hidden ``_metadata`` column,
    or from ``source_col`` when rows were parsed elsewhere and carry their
    file path with them.
    """
    source = F.col(source_col) if source_col else F.col("_metadata.file_path")
    return df.withColumns({
        "_ingestion_timestamp": run_timestamp(run_ts),
        "_source_file": source,
        "_ingestion_date": F.lit(run_date(run_ts)),
    })


def landed_csv_rows(lines: DataFrame, source_col: str = "source_file",
                    suffix: str = ".csv") -> DataFrame:
    """Rows of landed files whose name ends in ``suffix`` (case-sensitive)."""
    return lines.filter(F.col(source_col).endswith(suffix))


def bronze_from_landed_rows(lines: DataFrame, run_ts: datetime,
                            source_col: str = "source_file",
                            suffix: str = ".csv") -> DataFrame:
    """Bronze rows from landing rows that were already parsed and carry the
    path of their file, e.g. rows delivered by an upstream loader."""
    rows = landed_csv_rows(lines, source_col, suffix)
    return add_lineage(rows, run_ts, source_col).select(*BUSINESS_COLUMNS, *LINEAGE_COLUMNS)


def unify_business_columns(df: DataFrame) -> DataFrame:
    """Normalise names and accept the copy path's spellings
    (``stock_code``, ``invoice_date``) as the silver ones."""
    df = normalize_columns(df)
    renames = {src: dst for src, dst in COPY_TO_SILVER.items()
               if src in df.columns and dst not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def valid_line(quantity: Column, price: Column) -> Column:
    """Positive quantity and a positive, finite price; null fails."""
    return (quantity > 0) & (price > 0) & ~F.isnan(price) & (price < F.lit(float("inf")))


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Keep lines with ``quantity > 0`` and a positive, finite ``price``."""
    return df.filter(valid_line(F.col("quantity"), F.col("price")))


def clean_customer_id(customer_id: Column, sentinel: int = ANONYMOUS_CUSTOMER) -> Column:
    """Truncate a double id toward zero to int; null, NaN or out of range
    gives ``sentinel``."""
    usable = F.when(~F.isnan(customer_id), customer_id)
    return F.coalesce(usable.try_cast("int"), F.lit(sentinel))


def fill_customer_id(df: DataFrame, sentinel: int = ANONYMOUS_CUSTOMER) -> DataFrame:
    return df.withColumn("customer_id", clean_customer_id(F.col("customer_id"), sentinel))


def fill_description(df: DataFrame, default: str = MISSING_DESCRIPTION) -> DataFrame:
    """Null descriptions become ``default``; others are left exactly as typed."""
    return df.withColumn("description", F.coalesce(F.col("description"), F.lit(default)))


def task_count(df: DataFrame) -> int:
    """How many tasks to deal the rows of ``df`` over, so that a task's rows fit in memory at any size."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def deal_rows(df: DataFrame, columns: list[str], tasks: int | None = None) -> DataFrame:
    """Bring rows that are equal in ``columns`` together, by a hash of them kept as ``_key``.

    Groups that start with ``_key`` need no other shuffle.  Their tables are built
    from dealt rows only, so a task's memory follows neither how much one compressed
    input file unfolds to nor the size of the input: more rows make more tasks.
    """
    return df.withColumn("_key", F.xxhash64(*columns)).repartition(tasks or task_count(df), "_key")


def dedup_rows(df: DataFrame, subset: list[str] | None = None, by_month: bool = False,
               tasks: int | None = None) -> DataFrame:
    """Remove exact duplicates, or keep one survivor per ``subset`` value.

    Nulls compare equal and text compares exactly.  With a subset, the
    survivor is the copy whose remaining columns, compared left to right in
    column order with nulls first, are smallest, so the result never depends
    on partitioning.  ``by_month`` deals and sorts the rows by ``invoicedate``
    (one of ``subset``) and adds ``invoice_year`` and ``invoice_month``: they can
    be stored by month without another shuffle, and lines of an invoice, which
    compress well together, stay close.  Rows are counted unless ``tasks`` is given.
    """
    keys = [c for c in df.columns if not subset or c in subset]
    rest = [c for c in df.columns if c not in keys]
    tasks = tasks or task_count(df)
    months, first = [], ["_key"]
    if by_month:
        months, first = SILVER_PARTITION, ["invoicedate", "_key"]
        parts, key = calendar.date_parts(F.col("invoicedate")), F.xxhash64(*keys)
        # What follows from other columns is added after the shuffle, which then has less to send.
        dealt = df.repartitionByRange(tasks, "invoicedate", key).withColumns({"_key": key, **{c: parts[c] for c in months}})
    else:
        dealt = deal_rows(df, keys, tasks)
    groups = dealt.groupBy(*months, *first, *[c for c in keys if c not in first])
    if not rest:
        return groups.agg(F.lit(1)).select(*df.columns, *months)
    survivor = F.min(F.struct(*[F.col(c) for c in rest])).alias("_survivor")
    return groups.agg(survivor).select(*[F.col(c) if c in keys else F.col(f"_survivor.{c}") for c in df.columns], *months)


def add_line_total(df: DataFrame) -> DataFrame:
    """``line_total``: exact quantity x price rounded half-up to cents."""
    return df.withColumn("line_total",
                         money.line_total(F.col("quantity"), F.col("price")))


def add_date_parts(df: DataFrame, ts: str = "invoicedate") -> DataFrame:
    """Calendar parts of the invoice time that ``df`` lacks."""
    return df.withColumns({c: part for c, part in calendar.date_parts(F.col(ts)).items() if c not in df.columns})


def cancelled(invoice: Column, prefix: str = "C") -> Column:
    """Case-sensitive prefix test; a null invoice is not cancelled."""
    return F.coalesce(invoice.startswith(prefix), F.lit(False))


def flag_cancelled(df: DataFrame, prefix: str = "C") -> DataFrame:
    return df.withColumn("is_cancelled", cancelled(F.col("invoice"), prefix))


def stamp_layer(df: DataFrame, layer: str, run_ts: datetime) -> DataFrame:
    """Add ``_<layer>_timestamp`` holding the run time."""
    return df.withColumn(f"_{layer}_timestamp", run_timestamp(run_ts))


def exclude_cancelled(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_cancelled"))


def exclude_anonymous(df: DataFrame, sentinel: int = ANONYMOUS_CUSTOMER) -> DataFrame:
    return df.filter(F.col("customer_id") != sentinel)


def cleaned_business_rows(bronze: DataFrame) -> DataFrame:
    """Valid lines with customer id and description filled, not yet deduplicated."""
    df = unify_business_columns(bronze)
    return (filter_valid_lines(df)
            .transform(fill_customer_id).transform(fill_description))


def enrich(df: DataFrame, run_ts: datetime) -> DataFrame:
    """Derived silver columns; Catalyst merges them into one projection."""
    return stamp_layer(flag_cancelled(add_date_parts(add_line_total(df))), "silver", run_ts)


def clean_to_silver(bronze: DataFrame, run_ts: datetime, by_month: bool = False) -> DataFrame:
    """The whole bronze -> silver transformation, lazily.

    One shuffle (the deduplication on the eight business columns); every
    other step is a filter or projection fused into the scan's stage.  With
    ``by_month`` that shuffle also arranges the rows as silver is stored.
    """
    rows = cleaned_business_rows(bronze)
    lineage = [c for c in LINEAGE_COLUMNS if c in rows.columns]
    rows = rows.select(*BUSINESS_COLUMNS, *lineage)
    # Bronze has at least as many rows, and counting them reads no columns.
    unique = dedup_rows(rows, BUSINESS_COLUMNS, by_month, task_count(bronze))
    out = enrich(unique, run_ts)
    return out.select(*[c for c in SILVER_COLUMNS if c in out.columns])
