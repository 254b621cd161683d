"""Near-duplicate detection with SetSketch registers.

A document is the set of its word shingles.  Each of its registers holds the
smallest of its shingles' exponentially distributed values, on an exponential
scale cut off at both ends.  Similar sets agree in most registers, so documents
meet where a band of registers is alike.  Members of a band are compared by the
likelihood of their registers: if it still rises at a similarity far below the
threshold, the two are candidates.  Candidates form groups, and within each
group shared shingles are counted exactly on the full sets.

Equal sets are compared once.  The members of a band or group are dealt into
blocks, and every pair of blocks meets in a task of its own, so no task holds a
large group.  A task returns which of its rows hang together, not their pairs.
With the default bands a pair at the threshold is missed about once in a million.

Defined results for odd input: null texts and texts without words have an empty
set, which is linked with nothing; texts with fewer words than a shingle are one
shingle; repeated rows are copies of each other; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.repeats import word_hashes
from tillroll.llm.tables import store, text_of

BASE, RATE = 1.1, 20.0  # of the registers' scale and of the exponential values
BAND, BANDS = 4, 24
REGISTERS = BAND * BANDS
FACTORS = np.random.default_rng(7).integers(1, 1 << 63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words (of the whole, if there are fewer), from the words' hashes."""
    size = min(size, len(words))
    if not size:
        return words
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of hashes; the larger of two sets' registers are those of their union."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[start : start + 1024] * FACTORS[:, None]).min(1))
    values = -np.log1p(-(least + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(np.maximum(values, 1e-300)) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch_texts(shingle_words: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cache = word_hashes()
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part, rows = batch.slice(first, 128), []
                texts = [t.encode("utf-8", "surrogatepass").lower().split() for t in part["text"].to_pylist()]
                known = cache.known(texts)
                for words in texts:
                    shingles = shingle_set(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), shingle_words)
                    sketch = registers(shingles)
                    bands = sketch.view("<u4").astype(np.int64) * BANDS + np.arange(BANDS)
                    rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                                 sketch.tobytes(), bands))
                columns = zip(*rows) if rows else [()] * 4
                types = pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["id"], *(pa.array(list(c), t) for c, t in zip(columns, types))],
                    ["row", "id", "n", "digest", "sketch", "bands"])

    return run


def may_be_similar(a: list, b: list, threshold: float, margin: float = 0.25) -> np.ndarray:
    """Which sketches (size, registers) of ``a`` and ``b`` could reach the threshold.

    The likelihood of the registers that are larger, smaller and equal has one
    maximum over the similarity, so the estimate is higher than a given value
    if the likelihood rises there.
    """
    (n, x), (m, y) = ((np.array([r[0] for r in rows], float), np.stack([np.frombuffer(r[1], np.uint8) for r in rows]))
                      for rows in (a, b))
    larger, smaller = np.zeros((len(n), len(m))), np.zeros((len(n), len(m)))
    for k in range(REGISTERS):
        larger += x[:, k, None] > y[None, :, k]
        smaller += x[:, k, None] < y[None, :, k]
    u = n[:, None] / (n[:, None] + m)
    v, at, slope = 1 - u, threshold - margin, (BASE - 1) / BASE

    def chance(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        z = np.clip(z, 1e-9, 1)
        return -np.log1p(-z * slope) / np.log(BASE), slope / (1 - z * slope) / np.log(BASE)

    (p, dp), (q, dq) = chance(u - v * at), chance(v - u * at)
    rise = -larger * v * dp / p - smaller * u * dq / q + (REGISTERS - larger - smaller) * (v * dp + u * dq) / (1 - p - q)
    sizes = np.minimum(n[:, None], m) >= threshold * np.maximum(n[:, None], m) - 1e-9
    return (rise >= 0) & sizes


def are_similar(shingle_words: int, hundredths: int):
    """Compare texts exactly: 100 * shared shingles >= ``hundredths`` * all shingles of both."""
    cache = []

    def sets(rows: list) -> list[np.ndarray]:
        cache[:] = cache or [word_hashes()]
        texts = [r[0].encode("utf-8", "surrogatepass").lower().split() for r in rows]
        known = cache[0].known(texts)
        return [shingle_set(np.fromiter(map(known.__getitem__, t), np.uint64, len(t)), shingle_words) for t in texts]

    def compare(a: list, b: list) -> np.ndarray:
        both = sets(a), sets(b)
        sizes = [np.array([len(s) for s in x]) for x in both]
        owners = [np.repeat(np.arange(len(x)), n) for x, n in zip(both, sizes)]
        # Only shingles on both sides can be shared; they become the columns of two matrices.
        shared, columns = np.intersect1d(*(np.concatenate(x) for x in both)), 4096
        found = np.zeros((len(a), len(b)), np.int64)
        places = [np.searchsorted(shared, all_ := np.concatenate(x)) for x in both]
        inside = [(p < len(shared)) & (shared[np.minimum(p, len(shared) - 1)] == np.concatenate(x)) if len(shared) else p < 0
                  for p, x in zip(places, both)]
        for start in range(0, len(shared), columns):
            parts = []
            for place, there, owner, rows in zip(places, inside, owners, both):
                at = there & (place >= start) & (place < start + columns)
                part = np.zeros((len(rows), columns), np.float32)
                part[owner[at], place[at] - start] = 1
                parts.append(part)
            found += (parts[0] @ parts[1].T).astype(np.int64)
        return 100 * found >= hundredths * (sizes[0][:, None] + sizes[1] - found)

    return compare


def hanging_together(links: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a symmetric matrix reaches."""
    label = np.arange(len(links))
    while True:
        least = np.minimum(label, np.where(links, label, len(links)).min(1, initial=len(links)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def compare_groups(members: DataFrame, payload: list[str], compare: Callable[[list, list], np.ndarray],
                   block_rows: int = 1024) -> DataFrame:
    """Pairs ``a``, ``b`` of rows that connect all similar members (``group``, ``row`` and payload) of each group.

    ``members`` must be stored, for it is read twice.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    sizes = store(sizes.select("group", F.ceil(F.col("size") / block_rows).cast("int").alias("blocks")), "group-blocks")
    dealt = members.join(sizes.hint("merge"), "group").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "block", "row", *payload)
    meeting = ["group", "first", "second"]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def links() -> pa.RecordBatch:
            rows = np.array([r[0] for r in held[0] + held[1]], np.int64)
            mine, many = [r[1:] for r in held[0]], len(held[0])
            found = np.zeros((len(rows), len(rows)), bool)
            if held[1]:
                found[:many, many:] = compare(mine, [r[1:] for r in held[1]]) if mine else False
                found |= found.T
            elif many > 1:
                found = compare(mine, mine)
            label = hanging_together(found)
            at = np.flatnonzero(label != np.arange(len(rows)))
            return pa.RecordBatch.from_arrays([pa.array(rows[at]), pa.array(rows[label[at]])], ["a", "b"])

        now, held = None, ([], [])
        for batch in batches:
            columns = [batch[c].to_pylist() for c in (*meeting, "block", "row", *payload)]
            for group, first, second, block, *row in zip(*columns):
                if (group, first, second) != now:
                    if now:
                        yield links()
                    now, held = (group, first, second), ([], [])
                held[block != first].append(row)
        if now:
            yield links()

    return (dealt.repartition(*meeting).sortWithinPartitions(*meeting)
            .mapInArrow(run, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, hundredths: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id that its links reach) of every document.

    Documents are linked if they share at least ``hundredths`` of a hundred of
    both documents' distinct shingles.
    """
    texts = store(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"),
                                   text_of(text_col).alias("text")), "numbered-texts")
    sketches = store(texts.mapInArrow(sketch_texts(shingle_words), "row bigint, id bigint, n bigint, digest binary, "
                                                                   "sketch binary, bands array<bigint>"), "sketches")
    sets = store(sketches.where("n > 0").groupBy("digest").agg(
        F.min("id").alias("first_id"), F.min("row").alias("row")), "distinct-sets")
    single = store(sketches.join(sets.select("row").hint("merge"), "row", "left_semi"), "distinct-sketches")

    # Bands with the same members are compared once.
    bands = store(single.select("row", F.explode("bands").alias("band")), "bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("size"), F.sum(F.xxhash64("row").cast("decimal(38,0)")).alias("members"))
    shared = store(shared.where("size > 1").groupBy("size", "members").agg(F.min("band").alias("band")), "shared-bands")
    members = store(bands.join(shared.select("band").hint("merge"), "band").withColumnRenamed("band", "group")
                    .join(single.select("row", "n", "sketch").hint("merge"), "row"), "band-members")
    candidates = connected_components(store(compare_groups(
        members, ["n", "sketch"], lambda a, b: may_be_similar(a, b, hundredths / 100)), "candidates"))

    grouped = store(candidates.select(F.col("node").alias("row"), F.col("component").alias("group"))
                    .join(texts.select("row", "text").hint("merge"), "row"), "candidate-groups")
    links = store(compare_groups(grouped, ["text"], are_similar(shingle_words, hundredths), 512), "similar-texts")
    named = sets.join(connected_components(links).withColumnRenamed("node", "row").hint("merge"), "row", "left").select(
        "digest", "first_id", F.coalesce("component", "row").alias("group"))
    named = store(named, "named-sets")
    firsts = named.groupBy("group").agg(F.min("first_id").alias("component"))
    named = store(named.join(firsts.hint("merge"), "group").select("digest", "component"), "set-components")
    return sketches.select("id", "n", "digest").join(named.hint("merge"), "digest", "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
