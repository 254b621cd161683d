"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that stay, with the columns of ``documents``; the last one returns their token
pieces and each piece's place in a sequence.  Every stage's result is stored in
the shared checkpoint folder, so a failed run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, quality, simhash
from tillroll.llm.jobs import new_digest_index, tokenizer_file
from tillroll.llm.packing import pack
from tillroll.llm.tables import let_workers_import, read, store


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents whose most similar labelled documents are of poor quality."""
    let_workers_import(spark)
    return quality.keep_good(docs, quality.fit(docs, read(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document of each distinct text."""
    return new_digest_index(spark).deduplicate(docs, batch=uuid.uuid4().hex)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are linked."""
    let_workers_import(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, edited or not."""
    return decontamination.drop_leaks(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    let_workers_import(spark)
    return pack(docs, tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_filter", drop_poor_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
