"""Exact deduplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text seen so far,
bucketed and sorted by the text's SHA-256.  A new batch is first reduced to
one row per distinct text (combined before the shuffle, so a text that makes
up a third of the batch is one row per task), then compared with the index by
a sort-merge anti-join that reads the buckets in place, and what is left is
appended.  Only digests and ids are shuffled, never texts.

Defined results for odd input: null text counts as the empty text; a null id
loses to any other id; repeated rows are copies like any others; an empty
batch appends nothing; further columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import store, text_of

INDEX_SCHEMA = "digest binary, keep_id bigint, batch string"


class DigestIndex:
    """The stored digests of all texts kept so far.

    ``buckets`` fixes the table's layout when it is first created; choose it so
    that a bucket of the finished index (about 50 bytes a text) fits in an
    executor's memory.  Each append adds one file per bucket.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        self.spark, self.table, self.path, self.buckets = spark, table, path, buckets
        if not spark.catalog.tableExists(table):
            self._save(spark.createDataFrame([], INDEX_SCHEMA))

    def _save(self, rows: DataFrame) -> None:
        (rows.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .bucketBy(self.buckets, "digest").sortBy("digest")
         .option("path", self.path).saveAsTable(self.table))

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame, batch: str, id_col: str = "doc_id",
            text_col: str = "text") -> DataFrame:
        """Deduplicate a batch within itself and against the index.

        Returns one row per document: ``id``, ``digest``, ``keep_id`` (the id
        that stays for this text: the one of an earlier batch, else the largest
        of this batch), ``group_size`` (copies in this batch), ``seen_before``
        and ``kept``.  Of repeated rows that share the kept id, all are marked
        as kept.  Adding a batch again under its name changes nothing: its own
        rows in the index count as new, so a failed run can be repeated.
        """
        ids = documents.select(
            F.col(id_col).cast("bigint").alias("id"),
            F.unhex(F.sha2(text_of(text_col).cast("binary"), 256)).alias("digest"))
        groups = store(ids.groupBy("digest").agg(
            F.max("id").alias("newest"), F.count("*").alias("group_size")), "digest-groups")
        index = self.read()
        fresh = groups.join(index.hint("merge"), "digest", "left_anti")
        self._save(fresh.select("digest", F.col("newest").alias("keep_id"), F.lit(batch).alias("batch")))
        self.spark.catalog.refreshTable(self.table)
        known = store(groups.join(self.read().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size", (F.col("batch") != batch).alias("seen_before")), "digest-kept")
        return ids.join(known.hint("merge"), "digest").select(
            "id", "digest", "keep_id", "group_size", "seen_before",
            (~F.col("seen_before") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"))

    def deduplicate(self, documents: DataFrame, batch: str, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
        """The batch's documents that stay, one row per new text, with all their columns."""
        kept = self.add(documents, batch, id_col, text_col).where("kept").select("id", "digest").distinct()
        rows = documents.select(
            F.struct("*").alias("document"), F.col(id_col).cast("bigint").alias("id"),
            F.unhex(F.sha2(text_of(text_col).cast("binary"), 256)).alias("digest"))
        staying = rows.alias("r").join(kept.alias("k").hint("merge"), F.col("r.id").eqNullSafe(F.col("k.id"))
                                       & (F.col("r.digest") == F.col("k.digest")), "left_semi")
        return staying.dropDuplicates(["id", "digest"]).select("document.*")
