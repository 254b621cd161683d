"""Token counts of documents through a persistent cache keyed by digests.

The cache holds one row per distinct text and tokenizer version.  A run looks
up every document's digest, encodes each missing text once, whatever the
number of its copies, appends the new counts and joins them back.

Defined results for odd input: null text counts as the empty text (0 bytes, 0
tokens); repeated rows and null ids are counted like any others; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import store, text_of
from tillroll.llm.word_tokens import BLANK_BEFORE_WORD, count_cache, load_tokenizer
from tillroll.sources.fs import path_exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """SHA-256 of the tokenizer's file."""
    return hashlib.sha256(Path(path).read_bytes()).hexdigest()


def byte_level_counts(path: str):
    """A function over Arrow batches (digest, text) that adds the texts' token counts.

    The tokenizer must be a byte-level BPE whose split pattern keeps the blank
    before a word with that word.
    """

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tokenizer, cache = load_tokenizer(path), count_cache(path)
        for batch in batches:
            counts = []
            for start in range(0, batch.num_rows, 256):
                texts = [BLANK_BEFORE_WORD.split(t) for t in batch["text"].slice(start, 256).to_pylist()]
                firsts = tokenizer.encode_batch_fast([t[0] for t in texts], add_special_tokens=False)
                known = cache.known(t[1:] for t in texts)
                counts += [len(f) + sum(map(known.__getitem__, t[1:])) for f, t in zip(firsts, texts)]
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    ``cache_path`` names the cache's Parquet folder, created when missing and
    shared by all tokenizers.
    """
    spark, version = documents.sparkSession, tokenizer_version(tokenizer_path)
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    keys = store(texts.select("id", "digest", F.octet_length("text").cast("bigint").alias("n_bytes")), "text-digests")
    if not path_exists(spark, cache_path):
        spark.createDataFrame([], CACHE_SCHEMA).write.parquet(cache_path)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        # Two runs at once may append the same text.
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One document stands for each missing text.
    misses = keys.groupBy("digest").agg(F.min("id").alias("first_id")).join(cached(), "digest", "left_anti")
    missing = texts.alias("t").join(misses.alias("m"), (F.col("t.digest") == F.col("m.digest"))
                                    & F.col("t.id").eqNullSafe(F.col("m.first_id")))
    counted = missing.select("t.digest", "t.text").mapInArrow(
        byte_level_counts(tokenizer_path), "digest binary, n_tokens bigint")
    (counted.select("digest", F.lit(version).alias("tokenizer"), "n_tokens")
     .write.mode("append").parquet(cache_path))
    # Stored, so that Spark can split the join's partition of a text with very many copies.
    counts = store(cached().join(keys.select("digest").distinct(), "digest", "left_semi"), "token-counts")
    return keys.join(counts.hint("merge"), "digest").select("id", "digest", "n_bytes", "n_tokens")
