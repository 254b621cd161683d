"""Hard negatives: rows of another label that come close to an anchor's positives.

An anchor's positives are the rows of its own label with the highest inner
products; its hard negatives for a positive are the best rows of other labels
whose product lies within given shares of the positive's.  Entries are rounded
down to whole steps of 1 / ``scale``, so all products are exact.

The search prunes by coordinates, as LEMP does.  Rows are dealt into buckets of
similar length, each with a sorted list of every coordinate of its directions.
The lowest product that still counts limits the angle to the anchor, which
leaves a feasible range for each of the anchor's largest coordinates, its focus.
Where the ranges are narrow, only the rows found in all of them are verified;
anchors whose ranges hold much of a bucket are multiplied with it as a block.

Anchors are broadcast in groups of ``anchors_at_once``, each compared with all
rows in one pass, so the broadcast has a fixed size.  Tasks return at most the
wanted rows of each anchor, and Spark merges them.

Defined results for odd input: rows without an id, label or vector and vectors
with null, non-finite or huge entries (from 2**20 steps) take no part; of rows that share an id, the one
with the smallest label and vector stays; ties go to smaller ids; vectors of
different lengths are filled up with zeros; positives with a product below zero
have no negatives; empty tables give an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import store
from tillroll.llm.whitening import usable_vectors

FOCUS = 3  # coordinates looked up for each anchor
NARROW = 0.02  # share of a bucket up to which single rows are verified
LOWEST = -(1 << 62)


class Bucket:
    """Rows of similar length, and the sorted coordinates of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.longest = float(lengths.max(initial=0))
        directions = vectors / np.maximum(lengths, 1e-9)[:, None]
        self.order = directions.argsort(0)
        self.sorted = np.take_along_axis(directions, self.order, 0)

    def products(self, anchors: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, rows and their products; all pairs with a product of at least ``least`` are among them."""
        lengths = np.linalg.norm(anchors, axis=1)
        # The smallest cosine that counts, a little lower because of rounding.
        cosine = least / np.maximum(lengths * self.longest, 1e-9) - 1e-6
        open_ = np.flatnonzero(cosine <= 1)
        angle = np.arccos(np.clip(cosine[open_], -1, 1))
        focus = np.argsort(-np.abs(anchors[open_]), axis=1)[:, :FOCUS]
        place = np.arccos(np.clip(np.take_along_axis(anchors[open_], focus, 1) / np.maximum(lengths[open_], 1e-9)[:, None], -1, 1))
        low = np.cos(np.minimum(np.pi, place + angle[:, None])) - 1e-6
        high = np.cos(np.maximum(0, place - angle[:, None])) + 1e-6
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for k in np.unique(focus):
            at = focus == k
            first[at] = np.searchsorted(self.sorted[:, k], low[at])
            last[at] = np.searchsorted(self.sorted[:, k], high[at], side="right")
        narrow = (last - first).min(1, initial=len(self.ids)) <= NARROW * len(self.ids)
        for k in np.flatnonzero(narrow).tolist():
            ranges = [self.order[a:b, f] for a, b, f in zip(first[k], last[k], focus[k])]
            rows = reduce(lambda x, y: np.intersect1d(x, y, assume_unique=True), sorted(ranges, key=len))
            yield np.full(len(rows), open_[k]), rows, self.vectors[rows] @ anchors[open_[k]]
        wide = open_[~narrow]
        for start in range(0, len(wide), 1024):
            part = wide[start : start + 1024]
            found = anchors[part] @ self.vectors.T
            a, rows = np.nonzero(found >= least[part, None])
            yield part[a], rows, found[a, rows]


class BestRows:
    """The best rows found so far for each of several searches, higher products and then smaller ids first."""

    def __init__(self, searches: int, wanted: int):
        self.wanted, self.least = wanted, np.full(searches, LOWEST, float)
        self.search, self.product, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, search: np.ndarray, product: np.ndarray, ids: np.ndarray) -> None:
        search, product, ids = (np.concatenate(x) for x in ((self.search, search), (self.product, product), (self.id, ids)))
        order = np.lexsort((ids, -product, search))
        search, product, ids = search[order], product[order], ids[order]
        rank = np.arange(len(search)) - np.searchsorted(search, search)
        full = rank == self.wanted - 1
        self.least[search[full]] = np.maximum(self.least[search[full]], product[full])
        stays = rank < self.wanted
        self.search, self.product, self.id = search[stays], product[stays], ids[stays]


def search_buckets(anchors: Broadcast, wanted: int, same_label: bool):
    """For each search (an anchor with a lowest and highest product), the best rows in a task's buckets."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        ids, labels, vectors, low, high = anchors.value
        searches = low.shape[1]
        best = BestRows(len(ids) * searches, wanted)
        for batch in batches:
            for row in batch.to_pylist():
                found = np.frombuffer(row["vectors"], np.float64).reshape(len(row["ids"]), -1)
                width = max(found.shape[1], vectors.shape[1])
                mine, found = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, found))
                bucket = Bucket(np.array(row["ids"], np.int64), np.array(row["labels"], np.int64), found)
                ours = np.flatnonzero(np.isin(labels, bucket.labels)) if same_label else np.arange(len(ids))
                least = np.maximum(low, best.least.reshape(-1, searches)).min(1)
                for a, rows, product in bucket.products(mine[ours], least[ours]):
                    a = ours[a]
                    fits = ((labels[a] == bucket.labels[rows]) == same_label) & (ids[a] != bucket.ids[rows])
                    a, rows, product = a[fits], rows[fits], product[fits]
                    for k in range(searches):
                        inside = (product >= np.maximum(low[a, k], best.least[a * searches + k])) & (product <= high[a, k])
                        if inside.any():
                            best.add(a[inside] * searches + k, product[inside].astype(np.int64), bucket.ids[rows[inside]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[best.search // searches]), pa.array((best.search % searches).astype(np.int32)),
             pa.array(best.id), pa.array(best.product)], ["anchor_id", "search", "id", "product"])

    return run


def into_buckets(rows_each: int):
    """Neighbouring rows packed together."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def packed() -> pa.RecordBatch:
            width = max(map(len, vectors))
            block = np.zeros((len(vectors), width))
            for k, v in enumerate(vectors):
                block[k, : len(v)] = v
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([labels], pa.list_(pa.int64())),
                 pa.array([block.tobytes()], pa.binary())], ["ids", "labels", "vectors"])

        ids, labels, vectors = [], [], []
        for batch in batches:
            ids += batch["id"].to_pylist()
            labels += batch["label"].to_pylist()
            vectors += [np.asarray(v.values) for v in batch["vector"]]
            while len(ids) >= rows_each:
                rest = ids[rows_each:], labels[rows_each:], vectors[rows_each:]
                del ids[rows_each:], labels[rows_each:], vectors[rows_each:]
                yield packed()
                ids, labels, vectors = rest
        if ids:
            yield packed()

    return run


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        lowest_share: int = 50, highest_share: int = 95, anchors_at_once: int = 20_000,
                        bucket_rows: int = 4096, scale: int = 256, id_col: str = "doc_id", label_col: str = "label",
                        vector_col: str = "embedding") -> DataFrame:
    """Each anchor's positives with their hard negatives.

    ``is_anchor`` is a condition on ``id``.
    A negative's product lies between ``lowest_share`` and ``highest_share``
    hundredths of the positive's.  Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    context = rows.sparkSession.sparkContext
    steps = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    usable = usable_vectors(rows, vector_col).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"), steps.alias("vector"))
    usable = usable.dropna().where(F.forall("vector", lambda x: F.abs(x) < 1 << 20))
    usable = usable.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.*")
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = store(usable.withColumn("length", length), "labelled-vectors")
    # Ranges of label, length and id give each label buckets of similar length, and split a frequent one.
    order = ["label", F.desc("length"), "id"]
    buckets = store(usable.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "vector")
                    .mapInArrow(into_buckets(bucket_rows), "ids array<bigint>, labels array<bigint>, vectors binary"), "buckets")

    anchors = store(usable.where(is_anchor), "anchors")
    groups = -(-anchors.count() // anchors_at_once)

    def best_of(found: DataFrame, wanted: int) -> DataFrame:
        # A search has at most the wanted rows of each task.
        rank = F.row_number().over(Window.partitionBy("anchor_id", "search").orderBy(F.desc("product"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= wanted)

    results = []
    for group in range(groups):
        mine = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == group).toPandas()
        width = max(map(len, mine["vector"]), default=0)
        vectors = np.array([np.pad(v, (0, width - len(v))) for v in mine["vector"]]).reshape(len(mine), width)
        ids, labels = mine["id"].to_numpy(np.int64), mine["label"].to_numpy(np.int64)
        everything = np.full((len(mine), 1), float(LOWEST)), np.full((len(mine), 1), np.inf)
        shared = context.broadcast((ids, labels, vectors, *everything))
        found = buckets.mapInArrow(search_buckets(shared, positives, True), "anchor_id bigint, search int, id bigint, product bigint")
        near = store(best_of(found, positives).select(
            "anchor_id", (F.col("rank") - 1).alias("search"), F.col("id").alias("positive_id"),
            F.col("product").alias("positive_score")), "positives")

        scores = near.toPandas()
        low, high = np.full((len(mine), positives), np.inf), np.full((len(mine), positives), float(LOWEST))
        order_of = np.argsort(ids)
        at = order_of[np.searchsorted(ids, scores["anchor_id"], sorter=order_of)] if len(scores) else np.zeros(0, np.int64)
        low[at, scores["search"]] = -(-lowest_share * scores["positive_score"] // 100)
        high[at, scores["search"]] = highest_share * scores["positive_score"] // 100
        shared = context.broadcast((ids, labels, vectors, low, high))
        found = buckets.mapInArrow(search_buckets(shared, negatives, False), "anchor_id bigint, search int, id bigint, product bigint")
        results.append(store(best_of(found, negatives).join(near, ["anchor_id", "search"]).select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("product").alias("negative_score")), "hard-negatives"))
    if not results:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                     "positive_score bigint, negative_score bigint")
    return reduce(DataFrame.union, results)
