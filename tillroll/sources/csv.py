"""Landing CSV readers.

Files are read with Spark's CSV source.  Landing text that is already held
as rows of lines (file name, line number, text) is parsed with
``from_csv``, which runs the same CSV parser per line inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.calendar import TIMESTAMP_PATTERNS, parse_wall_clock
from tillroll.schemas import LANDING_HEADER, landing_schema

BACKSLASH = "\\"
DOUBLE_QUOTE = '"'
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"
BOM = "﻿"


def csv_options(sep: str = ",", quote: str = DOUBLE_QUOTE, escape: str = BACKSLASH,
                header: bool = True, mode: str = "PERMISSIVE") -> dict[str, str]:
    """Reader options of the landing files: UTF-8, nothing trimmed."""
    return {
        "header": str(header).lower(), "sep": sep, "quote": quote, "escape": escape,
        "encoding": "UTF-8", "mode": mode,
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
    }


def landing_write_options(escape: str = BACKSLASH) -> dict[str, str]:
    """Writer options whose files :func:`read_csv_typed` reads back unchanged:
    nothing trimmed, nulls as empty fields, one file for each landing file
    whatever the session's limit."""
    return {
        "header": "true", "quote": DOUBLE_QUOTE, "escape": escape, "escapeQuotes": "true",
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "nullValue": "", "encoding": "UTF-8",
        "maxRecordsPerFile": "0",
    }


def read_csv_typed(spark: SparkSession, path: str | list[str],
                   schema: T.StructType | None = None, sep: str = ",",
                   quote: str = DOUBLE_QUOTE, escape: str = BACKSLASH,
                   mode: str = "PERMISSIVE", path_glob: str | None = "*.csv",
                   recursive: bool = True,
                   timestamp_formats: tuple[str, ...] = tuple(TIMESTAMP_PATTERNS)) -> DataFrame:
    """Read landing files with the declared eight-column schema (no
    inference pass).  Only names matching ``path_glob`` are read.

    The invoice time is read as text and parsed with each accepted format
    (``yyyy-MM-dd HH:mm:ss`` and ``MM/dd/yyyy HH:mm``).  With
    ``mode='FAILFAST'`` any value that does not parse as its declared type,
    the invoice time included, fails the job.
    """
    schema = schema or landing_schema()
    reader = spark.read.schema(_string_schema(schema)).options(**csv_options(sep, quote, escape, True, mode))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return with_invoice_time(reader.csv(path), timestamp_formats, mode)


def with_invoice_time(rows: DataFrame,
                      timestamp_formats: tuple[str, ...] = tuple(TIMESTAMP_PATTERNS),
                      mode: str = "PERMISSIVE") -> DataFrame:
    """Turn the text ``invoicedate`` of rows read with
    :func:`landing_text_schema` into ``timestamp_ntz``; in ``FAILFAST`` mode
    a value that matches no format fails the job."""
    if "invoicedate" not in rows.columns:
        return rows
    text = F.col("invoicedate")
    parsed = parse_wall_clock(text, timestamp_formats)
    if mode.upper() == "FAILFAST":
        parsed = F.when(text.isNotNull() & parsed.isNull(),
                        F.raise_error(F.concat(F.lit("malformed invoice time: "), text))
                        ).otherwise(parsed).cast("timestamp_ntz")
    return rows.withColumn("invoicedate", parsed)


def landing_text_schema(schema: T.StructType | None = None) -> T.StructType:
    """The declared landing schema with the invoice time read as text."""
    return _string_schema(schema or landing_schema())


def read_csv_inferred(spark: SparkSession, path: str | list[str],
                      path_glob: str | None = "*.csv") -> DataFrame:
    """Read landing files with a header and inferred types (an extra pass
    over the data).  Names are kept as written in the header."""
    reader = spark.read.options(header="true", inferSchema="true", encoding="UTF-8",
                                recursiveFileLookup="true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.csv(path)


def _clean_line(line: F.Column) -> F.Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), "\r$", "")


def data_lines(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Lines that carry data: not a file's header (line 1 or a repeat of the
    header text) and not blank.  The line text is cleaned of BOM and CR."""
    text = _clean_line(F.col(line))
    header = ",".join(LANDING_HEADER)
    return (lines.withColumn(line, text)
            .filter((F.col(line_no) > 1) & (F.col(line) != header) & (F.trim(F.col(line)) != "")))


def _string_schema(schema: T.StructType) -> T.StructType:
    """The same fields with the invoice time read as text, so more than one
    timestamp format can be accepted."""
    return T.StructType([T.StructField(f.name, T.StringType() if f.name == "invoicedate" else f.dataType, True)
                         for f in schema.fields])


def parse_csv_lines(lines: DataFrame, schema: T.StructType | None = None,
                    sep: str = ",", quote: str = DOUBLE_QUOTE, escape: str | F.Column = BACKSLASH,
                    line: str = "line", keep: list[str] | None = None,
                    timestamp_formats: tuple[str, ...] = tuple(TIMESTAMP_PATTERNS)) -> DataFrame:
    """Parse data lines into the declared schema.

    A value that does not parse becomes null (permissive mode), short lines
    get nulls for missing fields and extra fields are dropped; the
    ``field_count`` column tells how many fields the line really had.
    ``escape`` is either one character or a column naming the escape
    character per row (e.g. chosen per file, see :func:`escape_per_file`).
    """
    schema = schema or landing_schema()
    text_schema = _string_schema(schema)
    keep = keep if keep is not None else [c for c in lines.columns if c != line]

    def parsed(esc: str) -> F.Column:
        opts = {"sep": sep, "quote": quote, "escape": esc,
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        return F.from_csv(F.col(line), text_schema.simpleString(), opts)

    if isinstance(escape, str):
        record = parsed(escape)
    else:
        record = F.when(escape == F.lit(DOUBLE_QUOTE), parsed(DOUBLE_QUOTE)).otherwise(parsed(BACKSLASH))
    out = lines.select(*keep, record.alias("_r"), field_count(F.col(line), sep).alias("field_count"))
    fields = []
    for f in schema.fields:
        c = F.col(f"_r.{f.name}")
        if f.name == "invoicedate":
            c = parse_wall_clock(c, timestamp_formats)
        fields.append(c.alias(f.name))
    return out.select(*keep, *fields, "field_count")


# A quoted field in either escape style: "..." where inner quotes are doubled
# or escaped with a backslash.  The quantifiers are possessive, so the regex
# engine takes runs of plain characters in one step and never backtracks:
# its stack depth grows with the quotes and escapes in a field, not with its
# length (fields can run to thousands of characters).
QUOTED_FIELD = r'"(?:[^"\\]++|\\.|"")*+"'


def field_count(line: F.Column, sep: str = ",") -> F.Column:
    """Number of fields on a CSV line: separators outside quoted fields + 1.
    The declared schema has eight; short and long lines show up here."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "")
    return (F.length(bare) - F.length(F.regexp_replace(bare, re.escape(sep), "")) + 1).cast("int")


def escape_per_file(lines: DataFrame, file_col: str = "file_name", line: str = "line") -> DataFrame:
    """One row per file with the escape character its quoted fields use:
    a backslash when any line holds ``\\"``, otherwise a doubled quote."""
    return (lines.groupBy(file_col)
            .agg(F.max(F.col(line).contains('\\"').cast("int")).alias("_bs"))
            .select(file_col, F.when(F.col("_bs") == 1, F.lit(BACKSLASH))
                    .otherwise(F.lit(DOUBLE_QUOTE)).alias("escape")))


def parse_landing_text(lines: DataFrame, schema: T.StructType | None = None,
                       escape: str | None = BACKSLASH, file_col: str = "file_name") -> DataFrame:
    """Parse landing text held as (file, line_no, line) rows.

    ``escape=None`` picks the escape setting per file.  The per-file table
    has one row per file and is joined back without a broadcast hint, so
    adaptive execution broadcasts it only when it is small.
    """
    body = data_lines(lines)
    if escape is None:
        body = body.join(escape_per_file(lines, file_col), file_col)
        return parse_csv_lines(body, schema, escape=F.col("escape"),
                               keep=[file_col, "line_no", "escape"])
    return parse_csv_lines(body, schema, escape=escape, keep=[file_col, "line_no"])
