"""Corpus jobs over a folder of source tables.

The folder holds ``documents`` (doc_id, text and further columns), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``embeddings``
(vec_id, embedding, label) as Parquet.  Each function takes a session and the
folder, applies one operator to the whole table and returns its rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import quality, setsketch, toxicity
from tillroll.llm.decontamination import find_benchmark_items
from tillroll.llm.exact_dedup import DigestIndex
from tillroll.llm.language_model import score_texts
from tillroll.llm.packing import pack
from tillroll.llm.repeats import drop_repeats
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.tables import fold_of, read
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.whitening import whiten
from tillroll.session import new_work_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """An empty digest index of its own for one run."""
    return DigestIndex(spark, f"digest_index_{uuid.uuid4().hex[:12]}", new_work_dir(spark, "digest-index"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays: of equal texts, the largest doc_id."""
    found = new_digest_index(spark).add(read(spark, tables_dir, "documents"), batch="documents")
    return found.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, token_limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and byte-level BPE tokens of every document, and whether it exceeds ``token_limit``."""
    counts = count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                          new_work_dir(spark, "token-count-cache"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > token_limit).alias("over_limit"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 2048 tokens."""
    packed = pack(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    groups = near_duplicates(read(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def classified(scores: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = quality.fit(documents, labels.where(fold_of("doc_id", 5) != 0), "quality")
    return classified(quality.score_quality(documents, model), fold_of("id", 5) == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds of the labels."""
    documents, labels = read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels")
    model = toxicity.fit(documents, labels.where(fold_of("doc_id", 4) != 2), "toxic")
    return classified(toxicity.find_toxic_passages(documents, model), fold_of("id", 4) == 2)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the number of edits."""
    found = find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a language model of six of seven folds."""
    documents, held_out = read(spark, tables_dir, "documents"), fold_of("doc_id", 7) == 2
    scores = score_texts(documents, ~held_out).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and how many are left without passages of 35 words that occur elsewhere."""
    kept = drop_repeats(read(spark, tables_dir, "documents"), window=35)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on the eight leading principal components, with variance 1."""
    return whiten(read(spark, tables_dir, "embeddings"), components=8, id_col="vec_id").withColumnRenamed("id", "vec_id")


def shared_shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their distinct four-word shingles."""
    groups = setsketch.near_duplicates(read(spark, tables_dir, "documents"), shingle_words=4, hundredths=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.col("id").eqNullSafe(F.col("component")).alias("kept"))
