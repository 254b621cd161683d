"""Packing tokenized documents into as few fixed-length sequences as possible.

Only the histogram of piece lengths matters for the number of sequences, and it
has at most ``capacity`` rows however large the corpus is.  The configuration
linear program over that histogram (how often to use each way of filling a
sequence) is solved by multiplicative weights: lengths that are still
under-served gain value, and a knapsack dynamic program finds the fillings of
highest value.  The solution is rounded down, and the few pieces left over are
placed by best fit.  The result is a short plan; every piece finds its place in
it from its number among the pieces of its length, so the corpus itself is only
counted, numbered and joined by Spark.

Defined results for odd input: null and empty texts hold just the end token;
repeated rows are packed once each; an empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import store, text_of

PIECE_SCHEMA = "id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"

Plan = list[tuple[tuple[tuple[int, int], ...], int]]  # ((length, pieces), ...), number of sequences


def cut_into_pieces(tokenizer_path: str, capacity: int, end_id: int):
    """A function over Arrow batches (id, text) that returns the documents' token pieces."""

    def run(batches: Iterator) -> Iterator:
        import zlib

        import pyarrow as pa

        from tillroll.llm.word_tokens import id_cache

        cache, end = id_cache(tokenizer_path), np.array([end_id], "<u4").tobytes()
        schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                            ("length", pa.int64()), ("ids", pa.binary()), ("ids_crc32", pa.int64())])
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows = batch.slice(first, 256), []
                texts = [t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
                         for t in part["text"].to_pylist()]
                known = cache.known(texts)
                for doc, words in zip(part["id"].to_pylist(), texts):
                    ids = b"".join(map(known.__getitem__, words)) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        rows.append((doc, piece, at // 4, len(cut) // 4, cut, zlib.crc32(cut)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's tokens and end token, cut every ``capacity`` tokens.

    ``ids`` holds little-endian unsigned 32-bit token ids.  The tokenizer must
    drop white space.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))
    return texts.mapInArrow(cut_into_pieces(tokenizer_path, capacity, end_id), PIECE_SCHEMA)


def best_fillings(value: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: the highest value within each size, and the piece length to take next."""
    best, take = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        total = best[size - 1 :: -1] + value[1 : size + 1] if size > 1 else best[:1] + value[1:2]
        length = int(total.argmax())
        if total[length] > best[size - 1]:
            best[size], take[size] = total[length], length + 1
        else:
            best[size] = best[size - 1]
    return best, take


def fractional_plan(counts: np.ndarray, capacity: int, rounds: int, rate: float) -> tuple[Counter, np.ndarray]:
    """Multiplicative weights: how often each filling is used, and how far each length is served."""
    lengths = np.flatnonzero(counts)
    value, served, used = np.full(capacity + 1, -np.inf), np.zeros(capacity + 1), Counter()
    value[lengths] = lengths / capacity
    for _ in range(rounds):
        best, take = best_fillings(value, capacity)
        worth = value[lengths] + best[capacity - lengths]
        given = np.zeros(capacity + 1)
        # Every length's best filling that is about as good as the best of all.
        for length in lengths[worth >= (1 - rate / 10) * worth.max()][::-1].tolist():
            filling, left = Counter([length]), capacity - length
            while left > 0:
                if take[left]:
                    filling[int(take[left])] += 1
                    left -= int(take[left])
                else:
                    left -= 1
            amount = min((counts[k] - given[k]) / n for k, n in filling.items())
            if amount > 0:
                used[tuple(sorted(filling.items(), reverse=True))] += amount
                for k, n in filling.items():
                    given[k] += n * amount
        served[lengths] += given[lengths] / counts[lengths]
        value[lengths] *= np.exp(rate * (np.mean(given[lengths] / counts[lengths]) - given[lengths] / counts[lengths]))
    return used, served


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing over a histogram; sequences with equal content are one entry."""
    by_room: dict[int, list[list]] = defaultdict(list)  # free tokens: [filling, sequences]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in by_room if r >= length), default=0)
            if room:
                filling, many = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            else:
                filling, many, room = (), -(-left // (capacity // length)), capacity
            each = min(room // length, left)
            full = min(many, left // each)
            if filling and many > full:
                by_room[room].append([filling, many - full])
            by_room[room - each * length].append([(*filling, (length, each)), full])
            left -= each * full
    return [(tuple(filling), many) for groups in by_room.values() for filling, many in groups]


def plan_sequences(counts: dict[int, int], capacity: int = 2048, rounds: int = 40, rate: float = 0.5) -> Plan:
    """Fillings and how many sequences use each; together they hold exactly ``counts`` pieces."""
    left = np.zeros(capacity + 1, np.int64)
    for length, many in counts.items():
        left[length] = many
    plan: Plan = []
    if left.any():
        used, served = fractional_plan(left.astype(float), capacity, rounds, rate)
        scale = np.median(served[left > 0])
        for filling, amount in used.most_common():
            many = min(int(amount / scale), *(int(left[k]) // n for k, n in filling))
            if many:
                plan.append((filling, many))
                for k, n in filling:
                    left[k] -= n * many
    return plan + best_fit({int(k): int(left[k]) for k in np.flatnonzero(left)}, capacity)


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``row``, ``sequence_id`` and ``offset`` of every piece (``row``, ``length``).

    ``pieces`` must be stored, for it is read several times; ``row`` tells its
    rows apart.  Pieces of one length are numbered in groups by a hash, so a
    frequent length is spread over many tasks.
    """
    spark = pieces.sparkSession
    groups = max(64, 4 * pieces.rdd.getNumPartitions())
    keyed = pieces.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("g"))
    sizes = store(keyed.groupBy("length", "g").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    first, step, position, sequence = [], [], [], []
    taken, sequences = Counter(), 0
    for filling, many in plan_sequences(counts, capacity):
        at = 0
        for length, each in filling:
            first.append(length << 40 | taken[length])
            step.append((length, each))
            position.append(at)
            sequence.append(sequences)
            taken[length] += each * many
            at += length * each
        sequences += many
    order = np.argsort(np.array(first, np.int64))
    # At most a few entries for each possible length, whatever the corpus's size.
    plan = spark.sparkContext.broadcast([np.array(x, np.int64)[order] if len(order) else np.zeros((0, 2), np.int64)
                                         for x in (first, step, position, sequence)])

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, steps, positions, sequences = plan.value
        key = length.to_numpy() << 40 | number.to_numpy()
        at = np.searchsorted(starts, key, side="right") - 1
        within = key - starts[at]
        size, each = steps[at].T
        return pd.DataFrame({"sequence_id": sequences[at] + within // each, "offset": positions[at] + within % each * size})

    before = Window.partitionBy("length").orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "g", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "g").orderBy("row")) - 1
    numbered = keyed.withColumn("number", number).join(starts, ["length", "g"])
    placed = numbered.withColumn("at", place("length", F.col("before") + F.col("number")))
    return placed.select("row", "at.sequence_id", "at.offset")


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's token pieces with their place: ``id``, ``piece``, ``start``,
    ``length``, ``ids``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    The pieces of a sequence leave no gap and never exceed ``capacity``.
    """
    pieces = token_pieces(documents, tokenizer_path, capacity, end_id, id_col, text_col)
    pieces = store(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(place_pieces(pieces, capacity), "row").drop("row")
