"""Column names and schemas of the landing files and of every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight business columns of an invoice line, in landing order, under the
# names used from bronze on.
BUSINESS_COLUMNS = [
    "invoice", "stockcode", "description", "quantity",
    "invoicedate", "price", "customer_id", "country",
]

# Header of a landing CSV file as exported by the shop system.
LANDING_HEADER = [
    "Invoice", "StockCode", "Description", "Quantity",
    "InvoiceDate", "Price", "Customer ID", "Country",
]

# Column names written by the column-mapping copy path (landing -> Parquet).
COPY_COLUMNS = [
    "invoice", "stock_code", "description", "quantity",
    "invoice_date", "price", "customer_id", "country",
]

# Spellings accepted for a business column when bronze holds rows from
# either writer: copy-path name -> silver name.
COPY_TO_SILVER = {"stock_code": "stockcode", "invoice_date": "invoicedate"}

LINEAGE_COLUMNS = ["_ingestion_timestamp", "_source_file", "_ingestion_date"]
BRONZE_COLUMNS = BUSINESS_COLUMNS + LINEAGE_COLUMNS
BRONZE_PARTITION = ["_ingestion_date"]

SILVER_DERIVED = [
    "line_total", "invoice_year", "invoice_month", "invoice_day",
    "invoice_hour", "day_of_week", "is_cancelled", "_silver_timestamp",
]
SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_DERIVED
SILVER_PARTITION = ["invoice_year", "invoice_month"]

GOLD_TABLES = ["sales_by_country", "top_products", "customer_metrics", "daily_trends"]


def landing_schema(names: list[str] | None = None,
                   timestamp_type: T.DataType | None = None) -> T.StructType:
    """The declared eight-column schema of a landing file."""
    names = names or BUSINESS_COLUMNS
    types = [
        T.StringType(), T.StringType(), T.StringType(), T.IntegerType(),
        timestamp_type or T.TimestampNTZType(), T.DoubleType(), T.DoubleType(),
        T.StringType(),
    ]
    return T.StructType([T.StructField(n, t, True) for n, t in zip(names, types)])


def bronze_schema() -> T.StructType:
    return T.StructType(landing_schema().fields + [
        T.StructField("_ingestion_timestamp", T.TimestampType(), True),
        T.StructField("_source_file", T.StringType(), True),
        T.StructField("_ingestion_date", T.DateType(), True),
    ])
