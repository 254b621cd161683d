"""Document quality by a vote of the most similar labelled documents.

Texts are described by how often pairs of neighbouring characters occur, with
letters kept and rarer characters in classes, and by how often a word repeats
the one before it.  A singular value decomposition of the labelled sample turns
these counts into short latent-semantic vectors.  Every document is compared
with every labelled vector by blocked matrix products, and the labels of its
nearest neighbours are weighted by their cosine similarity.

The sample's size is a parameter, so the model that is broadcast (a few MB) does
not grow with the corpus; all documents are scored over their whole texts.

Defined results for odd input: null counts as the empty text, which is scored
like any other; labels other than 0 and 1 and labels without a document are not
used; without any usable label all scores are 0.5; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keep_rows, labelled_sample, text_of

# One class for each small letter, most punctuation marks, white space, digits,
# capitals, and eight groups of the bytes outside ASCII.
CLASSES = 72
PAIRS = CLASSES * CLASSES
TERMS = PAIRS + 3


def byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.int32)
    classes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    classes[ord("A") : ord("Z") + 1] = 27
    classes[ord("0") : ord("9") + 1] = 28
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[marks] = 29 + np.arange(len(marks))
    classes[10] = 62
    classes[128:] = 63 + np.arange(128) // 16
    return classes


BYTE_CLASSES = byte_classes()


def term_counts(text: str) -> np.ndarray:
    """Damped counts of a text's terms, scaled to length 1."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(TERMS, np.float32)
    for start in range(0, len(data), 1 << 20):
        part = BYTE_CLASSES[np.frombuffer(data, np.uint8, count=min(len(data) - start, (1 << 20) + 1), offset=start)]
        counts[:PAIRS] += np.bincount(part[:-1] * CLASSES + part[1:], minlength=PAIRS)
    words = data.split()
    repeated = sum(map(eq, words, words[1:]))
    counts /= max(1, len(data))
    counts[PAIRS:] = 1e-3, repeated / max(1, len(words)), 1e-1 / (1 + len(words))
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


@dataclass
class NeighbourVote:
    """Labelled latent vectors, and how to place a text among them."""

    weights: np.ndarray  # of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray
    neighbours: int

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        near = self.place(counts) @ self.vectors.T
        k = min(self.neighbours, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        # A high power lets close neighbours count for more than distant ones.
        votes = np.maximum(np.take_along_axis(near, top, 1), 1e-3) ** 16
        return np.clip((votes * self.labels[top]).sum(1) / votes.sum(1), 0, 1)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000,
        dimensions: int = 64, neighbours: int = 15, id_col: str = "doc_id", text_col: str = "text") -> NeighbourVote:
    """Learn from at most ``sample_rows`` labelled documents."""

    def counted(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            counts = [term_counts(t.as_py()).astype(np.float16).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(counts, pa.binary())], ["label", "counts"])

    sample = labelled_sample(documents, labels, label, sample_rows, id_col, text_col)
    rows = sample.select("label", "text").mapInArrow(counted, "label int, counts binary").toPandas()
    if rows.empty:
        return NeighbourVote(*(np.zeros((0, 0), np.float32),) * 3, np.zeros(0), neighbours)
    rows = rows.sort_values("counts", ignore_index=True)
    counts = np.empty((len(rows), TERMS), np.float32)
    for k, row in enumerate(rows["counts"]):
        counts[k] = np.frombuffer(row, np.float16)
    known = rows["label"].to_numpy(float)
    del rows
    weights = np.log1p(len(counts) / (1 + (counts > 0).sum(0))).astype(np.float32)
    counts *= weights
    # Subspace iteration finds the leading singular vectors without a square matrix.
    axes = np.random.default_rng(0).standard_normal((TERMS, dimensions)).astype(np.float32)
    for _ in range(12):
        axes = np.linalg.qr(counts.T @ (counts @ axes))[0]
    vectors = counts @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return NeighbourVote(weights, axes, vectors, known, neighbours)


def score_quality(documents: DataFrame, model: NeighbourVote, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher is better) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            scores = [np.zeros(0)]
            for start in range(0, batch.num_rows, 256):
                counts = np.stack([term_counts(t.as_py()) for t in batch["text"].slice(start, 256)])
                scores.append(shared.value.score(counts))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.concatenate(scores), pa.float64())], ["id", "score"])

    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))
    return texts.mapInArrow(run, "id bigint, score double")


def keep_good(documents: DataFrame, model: NeighbourVote, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def good(texts: list[str]) -> np.ndarray:
        return shared.value.score(np.stack([term_counts(t) for t in texts])) >= threshold

    return keep_rows(documents, good, text_col)
