"""Reading the document tables and storing intermediate ones."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillroll
from tillroll.session import new_work_dir


def let_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Machines that don't have it at the same path need it shipped with
    ``--py-files``, which this leaves as it is.
    """
    root, env = str(Path(tillroll.__file__).parents[1]), spark.sparkContext.environment
    if root not in (paths := env.get("PYTHONPATH", "").split(":")):
        env["PYTHONPATH"] = ":".join(filter(None, [*paths, root]))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    let_workers_import(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the shared checkpoint folder and
    return a DataFrame that reads it.

    Several branches can then read it without computing it again, unused
    columns are not read, and a lost executor costs no recomputation.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id's decimal text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text``, ``label`` (0 or 1) and ``pick`` (a number from 0 to 1) of at most ``rows`` labelled documents.

    The rows with the smallest hashes are taken, so the sample is the same on
    every run.  It is small enough to be broadcast to where the texts are read.
    Of documents that share an id, the one with the smallest text is taken.
    """
    hashed = F.xxhash64(F.col(id_col).cast("string"))
    chosen = (labels.where(F.col(label).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("sample_id"), F.col(label).cast("int").alias("label"),
                      (F.pmod(hashed, F.lit(1000)) / 1000).alias("pick"))
              .orderBy(hashed, "label").limit(rows))
    texts = documents.select(F.col(id_col).alias("sample_id"), text_of(text_col).alias("text"))
    found = texts.join(F.broadcast(chosen), "sample_id").repartition(16, "sample_id")
    return found.groupBy("sample_id").agg(F.min(F.struct("text", "label", "pick")).alias("row")).select("row.*")


def keep_rows(documents: DataFrame, decide, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, for which ``decide`` holds.

    ``decide`` maps a list of texts (null is read as empty) to as many booleans.
    Rows are filtered where they are read, without a join or shuffle.
    """
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [t or "" for t in part[text_col].to_pylist()]
                yield part.filter(pa.array([bool(x) for x in decide(texts)], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)
