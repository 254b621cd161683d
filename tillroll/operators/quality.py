"""Data-quality figures: shape, nulls, duplicates, the cleaning funnel and
per-file lineage.  Each report is a single aggregation pass (plus, for
duplicates, one shuffle on the row's columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators.clean import (MISSING_DESCRIPTION, clean_customer_id, deal_rows,
                                     unify_business_columns, valid_line)
from tillroll.operators.ranking import cumulative_counts
from tillroll.operators.stage import materialize
from tillroll.schemas import BUSINESS_COLUMNS


def _c(name: str) -> F.Column:
    """A column reference that also works for names with dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def profile_shape(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type, and the table's row and
    column counts."""
    fields = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    meta = df.sparkSession.createDataFrame(
        fields, "ordinal int, column_name string, data_type string")
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    return (meta.crossJoin(F.broadcast(rows))
            .withColumn("column_count", F.lit(len(fields)).cast("int"))
            .orderBy("ordinal"))


def null_counts(df: DataFrame) -> DataFrame:
    """One wide row: the null count of every column, under its own name.
    NaN is a value, not a null."""
    return df.agg(*[F.count_if(_c(c).isNull()).alias(c) for c in df.columns])


def null_report(df: DataFrame) -> DataFrame:
    """Columns with at least one null: count and percentage of rows."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_c(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    long = wide.select("_rows", F.explode(cells).alias("c")).select("_rows", "c.*")
    return (long.filter(F.col("null_count") > 0)
            .select("column_name", "null_count",
                    money.rounded_ratio(F.col("null_count") * 100, F.col("_rows"), 2).alias("null_pct")))


def duplicate_count(df: DataFrame, business: list[str] | None = None) -> DataFrame:
    """Total rows, distinct rows over all columns, and the duplicates over
    all columns and over the business columns alone."""
    business = business or [c for c in BUSINESS_COLUMNS if c in df.columns]
    full = deal_rows(df, business).groupBy("_key", *df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = full.groupBy("_key", *business).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_d"))
    agg = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                      F.coalesce(F.sum("_d"), F.lit(0)).cast("long").alias("distinct_rows"),
                      F.count(F.lit(1)).alias("_keys"))
    return agg.select("total_rows", "distinct_rows",
                      (F.col("total_rows") - F.col("distinct_rows")).alias("duplicates"),
                      (F.col("total_rows") - F.col("_keys")).alias("business_duplicates"))


def cleaning_funnel(bronze: DataFrame) -> DataFrame:
    """How bronze shrinks into silver, in one shuffle.

    Rows are grouped by validity and cleaned business key; the group count
    gives rows in and valid rows, and the number of valid groups is the
    silver row count.
    """
    df = unify_business_columns(bronze)
    keyed = df.select(
        valid_line(F.col("quantity"), F.col("price")).alias("_valid"),
        F.col("customer_id").isNull().alias("_no_customer"),
        *[F.col(c) for c in BUSINESS_COLUMNS if c not in ("customer_id", "description")],
        clean_customer_id(F.col("customer_id")).alias("customer_id"),
        F.coalesce(F.col("description"), F.lit(MISSING_DESCRIPTION)).alias("description"),
    ).withColumn("_valid", F.coalesce(F.col("_valid"), F.lit(False)))
    # Invalid rows need no business columns after they were dealt out by them.
    dealt = deal_rows(keyed, BUSINESS_COLUMNS).select("_key", "_valid", "_no_customer",
                                                      *[F.when(F.col("_valid"), F.col(c)).alias(c) for c in BUSINESS_COLUMNS])
    groups = dealt.groupBy("_key", "_valid", *BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_no_customer")).alias("_nc"))
    agg = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_n"))), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum(F.when(F.col("_valid"), F.col("_nc"))), F.lit(0)).cast("long").alias("valid_without_customer"),
        F.count_if(F.col("_valid")).alias("rows_out"),
    )
    reduction = F.col("rows_in") - F.col("rows_out")
    return agg.select(
        "rows_in",
        (F.col("rows_in") - F.col("valid_rows")).alias("invalid_removed"),
        "valid_rows", "valid_without_customer",
        (F.col("valid_rows") - F.col("rows_out")).alias("duplicates_removed"),
        "rows_out",
        reduction.alias("reduction"),
        money.rounded_ratio(reduction * 100, F.col("rows_in"), 1).alias("reduction_pct"),
    )


def base_name(path: F.Column) -> F.Column:
    """The last component of a path or URI."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def rows_per_source_file(bronze: DataFrame) -> DataFrame:
    """Rows and invoice time range per landed file (by base name)."""
    return (bronze.groupBy(base_name(F.col("_source_file")).alias("source_file"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.min("invoicedate").alias("first_invoice_at"),
                 F.max("invoicedate").alias("last_invoice_at"),
                 F.max("_ingestion_date").alias("ingestion_date"))
            .orderBy("source_file"))


def _canonical(text: F.Column) -> F.Column:
    """Text folded for comparison: surrounding spaces removed, upper case."""
    return F.upper(F.trim(text))


def country_variants(lines: DataFrame) -> DataFrame:
    """Countries written more than one way (case or surrounding spaces):
    per folded name, the spellings seen, the lines and the most used
    spelling (ties to the smallest text).  Two aggregations, both with
    map-side combining, so a dominant country never lands in one task
    unreduced."""
    per_spelling = (lines.filter(F.col("country").isNotNull())
                    .groupBy(_canonical(F.col("country")).alias("canonical"), "country")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_spelling.groupBy("canonical")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("lines"),
                 F.min(F.struct((-F.col("_n")).alias("n"), F.col("country").alias("c"))).alias("_top"))
            .filter(F.col("spellings") > 1)
            .select("canonical", "spellings", "lines", F.col("_top.c").alias("main_spelling"))
            .orderBy(F.desc("lines"), "canonical"))


def description_variants(lines: DataFrame) -> DataFrame:
    """Stock codes that carry more than one description: the distinct
    descriptions, how many remain distinct after folding case and spaces,
    the lines, and the most used description (ties to the smallest text)."""
    per_text = (lines.filter(F.col("stockcode").isNotNull() & F.col("description").isNotNull())
                .groupBy("stockcode", "description").agg(F.count(F.lit(1)).alias("_n")))
    return (per_text.groupBy("stockcode")
            .agg(F.count(F.lit(1)).alias("descriptions"),
                 F.count_distinct(_canonical(F.col("description"))).alias("folded_descriptions"),
                 F.sum("_n").alias("lines"),
                 F.min(F.struct((-F.col("_n")).alias("n"), F.col("description").alias("d"))).alias("_top"))
            .filter(F.col("descriptions") > 1)
            .select("stockcode", "descriptions", "folded_descriptions", "lines",
                    F.col("_top.d").alias("main_description"))
            .orderBy(F.desc("lines"), "stockcode"))


def late_lines(lines: DataFrame, source_col: str = "source_file",
               arrival_col: str = "landed_at", suffix: str = ".csv") -> DataFrame:
    """Per landed file: lines dated before the previous file's arrival.

    Files are ordered by arrival time; a file's previous arrival is the
    latest arrival strictly before its own (null for the first).  A line is
    late when its invoice time, read as UTC wall clock, is earlier than that
    previous arrival: an earlier file already covered its period.  The
    arrival order comes from cumulative counts over distinct arrival times
    (no single-task window over all files), and the per-file table is joined
    back to the lines without a broadcast hint.
    """
    rows = lines.filter(F.col(source_col).endswith(suffix))
    files = materialize(rows.groupBy(F.col(source_col).alias("source_file")).agg(
        F.min(arrival_col).alias("landed_at")))
    arrivals = (files.select(F.unix_micros("landed_at").alias("_t")).distinct()
                .withColumn("_n", F.lit(1).cast("long")))
    order = cumulative_counts(arrivals, "_t", "_n")
    ordinal = order.select("_t", F.col("_le").alias("_k"))
    previous = ordinal.select((F.col("_k") + 1).alias("_k"), F.col("_t").alias("_prev"))
    per_file = (files.withColumn("_t", F.unix_micros("landed_at"))
                .join(ordinal, "_t").join(previous, "_k", "left")
                .select("source_file", "landed_at", "_prev",
                        F.timestamp_micros("_prev").alias("previous_landed_at")))
    ts = F.col("invoicedate")
    invoice_utc = F.unix_micros(F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                                 F.hour(ts), F.minute(ts), F.second(ts),
                                                 F.lit("UTC")))
    counted = (rows.select(F.col(source_col).alias("source_file"), invoice_utc.alias("_inv"), ts)
               .join(per_file, "source_file")
               .groupBy("source_file", "landed_at", "previous_landed_at")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.count_if(F.col("_inv") < F.col("_prev")).alias("late_rows"),
                    F.min("invoicedate").alias("earliest_invoice_at")))
    return counted.orderBy("landed_at", "source_file")
