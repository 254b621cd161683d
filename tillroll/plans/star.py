"""Silver as a star schema: a fact table and its dimensions.

Members of a dimension get a number when they are first seen and keep it; a load
appends new members only, so reports that store keys stay right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.keys import join_keys, number_rows
from tillroll.operators.stage import materialize
from tillroll.plans.layout import Lake
from tillroll.schemas import SILVER_PARTITION
from tillroll.sources.tables import read_table, record_event, stored_schema, write_table

# Dimension -> its key in the fact table and the columns that make up a member.
DIMENSIONS = {
    "dim_product": ("product_key", ["stockcode", "description"]),
    "dim_customer": ("customer_key", ["customer_id"]),
    "dim_country": ("country_key", ["country"]),
    "dim_date": ("date_key", ["date"]),
}
FACT = "fact_sales"
FACT_COLUMNS = ["invoice", "invoicedate", "quantity", "price", "line_total", "is_cancelled"]


class MissingMembers(RuntimeError):
    """Facts do not each find exactly one member in every dimension."""


def load_dimension(spark: SparkSession, lake: Lake, name: str, rows: DataFrame) -> None:
    """Append the members in ``rows`` that the dimension lacks; null is a member like any other."""
    key, columns = DIMENSIONS[name]
    path, members = lake.star(name), rows.select(*columns).distinct()
    if stored_schema(spark, path, lake.fmt) is None:
        write_table(number_rows(members, key), path, lake.fmt, history=lake.history, table_name=name)
        return
    stored = read_table(spark, path, lake.fmt)
    last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = materialize(number_rows(join_keys(members, stored, columns, "left_anti"), key, last + 1))
    added = new.count()
    if added:
        new.write.format(lake.fmt).mode("append").save(path)
        record_event(spark, lake.history, name, "APPEND", None, added, path)


def load_star(spark: SparkSession, lake: Lake) -> None:
    """Add silver's new members to the dimensions and replace the fact table.

    The fact table has one row per silver row.  Loading the same silver again changes
    nothing.  Raises :class:`MissingMembers` if a fact lacks a member or finds several.
    """
    silver = read_table(spark, lake.silver, lake.fmt).withColumn("date", F.to_date("invoicedate"))
    facts = silver
    for name, (_, columns) in DIMENSIONS.items():
        load_dimension(spark, lake, name, silver)
        facts = join_keys(facts, read_table(spark, lake.star(name), lake.fmt), columns, "left")
    keys = [key for key, _ in DIMENSIONS.values()]
    rows = write_table(facts.select(*keys, *FACT_COLUMNS, *SILVER_PARTITION), lake.star(FACT), lake.fmt, SILVER_PARTITION,
                       history=lake.history, table_name=FACT)
    found, expected = read_table(spark, lake.star(FACT), lake.fmt).dropna(subset=keys).count(), silver.count()
    if not rows == found == expected:
        raise MissingMembers(f"{expected} silver rows, {rows} facts, {found} of them with all members")


def changed_keys(before: DataFrame, after: DataFrame, name: str) -> int:
    """Members of ``before`` that have another key in ``after``, or none."""
    key, columns = DIMENSIONS[name]
    both = join_keys(before, after.withColumnRenamed(key, "_now"), columns, "left")
    return both.filter(~F.col(key).eqNullSafe(F.col("_now"))).count()
