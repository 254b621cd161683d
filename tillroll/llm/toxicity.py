"""Toxic passages by maximum-scoring segments.

Each word has a log-odds of occurring in toxic rather than other documents,
with a Dirichlet prior in proportion to its overall frequency.  Rare and
inflected words take the log-odds of their most telling beginning.  Words
without significant log-odds count slightly against toxicity, so that only
passages where toxic words gather have a positive sum.  One linear scan finds
all maximal segments of a text.  Extreme-value statistics say how often a text
of its length would reach a segment's sum by chance; the evidence of all
significant segments is added up and calibrated on labelled documents that the
word scores have not seen.

Defined results for odd input: null counts as the empty text, which has no
segment; labels other than 0 and 1 and labels without a document are not used;
without any usable label no word is toxic; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import labelled_sample, store, text_of
from tillroll.llm.word_tokens import WordCache

PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
BEGINNINGS = (3, 4, 5, 6, 7, 8)


def forms(word: str) -> list[str]:
    """A word without case and outer punctuation, after its beginnings."""
    word = word.lower().strip(PUNCTUATION)
    return [f"{word[:n]}-" for n in BEGINNINGS if len(word) > n] + ([word] if word else [])


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, sum), in one pass (Ruzzo and Tompa)."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, sum before it, sum at its end, and the place of the nearest earlier segment that starts lower.
    found: list[tuple] = []
    for k in np.flatnonzero(scores > 0).tolist():
        start, low, high, j = k, sums[k], sums[k + 1], len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((start, k + 1, low, high, j))
                break
            start, _, low, _, lower = found[j]
            del found[j:]
            j = lower
    return [(a, b, float(high - low)) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Log-odds of the significant word forms, and the calibration."""

    log_odds: dict[str, tuple[float, float]] = field(default_factory=dict)  # form: log-odds, z-score
    other: float = -0.25  # score of all other words
    scale: float = 1.0  # of the extreme-value distribution
    factor: float = 1.0
    slope: float = 1.0
    start: float = -5.0

    def word_scores(self, words: list[str]) -> list[float]:
        found = ([self.log_odds[f] for f in forms(w) if f in self.log_odds] for w in words)
        return [max(f, key=lambda x: x[1])[0] if f else self.other for f in found]

    def passages(self, words: list[str], known: dict) -> list[tuple[int, int, float]]:
        """Significant segments as (first word, end, evidence): minus the log of the number expected by chance."""
        scores = np.fromiter(map(known.__getitem__, words), float, len(words))
        chance = math.log(self.factor * max(1, len(words)))
        return [(a, b, e) for a, b, s in segments(scores) if (e := self.scale * s - chance) > 0]

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.start + self.slope * evidence))))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 12_000,
        least_z: float = 3.6, prior: float = 20.0, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents: two thirds for the words, the rest for calibration."""

    def count_forms(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cache = WordCache(lambda words: [forms(w) for w in words], most_words=100_000)
        for batch in batches:
            both = Counter(), Counter()
            texts = [set(t.split()) for t in batch["text"].to_pylist()]
            for toxic, words in zip(batch["label"].to_pylist(), texts):
                known = cache.known([words])
                both[toxic].update(set().union(*map(known.__getitem__, words)))
                both[toxic][""] += 1
            names = list(both[0].keys() | both[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), *(pa.array([c[n] for n in names], pa.int64()) for c in both)], ["form", "other", "toxic"])

    sample = store(labelled_sample(documents, labels, label, sample_rows, id_col, text_col), "labelled-texts")
    counts = store(sample.where("pick < 0.67").select("label", "text").mapInArrow(
        count_forms, "form string, other bigint, toxic bigint").groupBy("form").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")), "word-counts")
    texts = counts.where("form = ''").first()
    if not texts or not texts["toxic"] or not texts["other"]:
        return ToxicityModel()
    n1, n0 = texts["toxic"], texts["other"]
    prior_share = prior / (n0 + n1)
    y1, y0 = (F.col(c) + prior_share * (F.col("toxic") + F.col("other")) for c in ("toxic", "other"))
    odds = F.log(y1 / (n1 + prior)) - F.log(y0 / (n0 + prior))
    significant = counts.where("form != '' and toxic >= 4").select(
        "form", odds.alias("odds"), (odds / F.sqrt(1 / y1 + 1 / y0)).alias("z")).where(F.col("z") >= least_z)
    model = ToxicityModel({r["form"]: (r["odds"], r["z"]) for r in significant.collect()})
    calibrate(model, sample.where("pick >= 0.67"))
    return model


def calibrate(model: ToxicityModel, sample: DataFrame) -> None:
    """Fit the extreme-value distribution and the logistic curve on ``text`` and ``label``."""

    def scan(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                words = text.split()
                known = dict(zip(words, model.word_scores(words)))
                found = segments(np.array([known[w] for w in words], float))
                rows.append((toxic, len(words), [s for _, _, s in found]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.list_(pa.float64())))],
                ["label", "words", "sums"])

    rows = sample.select("text", "label").mapInArrow(scan, "label int, words bigint, sums array<double>").toPandas()
    clean = rows[rows["label"] == 0]
    best = np.array([max(s, default=0.0) for s in clean["sums"]])
    if not len(clean):
        return
    # Of segments in clean texts, sums above the threshold fall off exponentially.
    sums = np.concatenate([np.asarray(s, float) for s in clean["sums"]] or [np.zeros(0)])
    model.scale = 1 / max(0.25, float(sums.mean())) if len(sums) else 1.0
    words = max(1.0, float(clean["words"].sum()))
    model.factor = max(1.0, float((np.exp(model.scale * np.minimum(best, 50)) > math.e).sum())) * math.e / words
    evidence = np.array([sum(max(0.0, model.scale * s - math.log(model.factor * max(1, n))) for s in found)
                         for found, n in zip(rows["sums"], rows["words"])])
    x, y = np.stack([np.ones(len(rows)), evidence], 1), rows["label"].to_numpy(float)
    w = np.zeros(2)
    for _ in range(50):  # Newton's method with a weak prior that keeps separable samples finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2), x.T @ (y - p) - 0.01 * w)
    model.start, model.slope = float(w[0]), max(0.0, float(w[1]))


def find_toxic_passages(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``id``, ``score`` (0 to 1) and ``passages`` (first word, end, evidence) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        model = shared.value
        cache = WordCache(model.word_scores)
        passage = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
        for batch in batches:
            scores, found = [], []
            for start in range(0, batch.num_rows, 256):
                texts = [t.split() for t in batch["text"].slice(start, 256).to_pylist()]
                known = cache.known(texts)
                for words in texts:
                    parts = model.passages(words, known)
                    scores.append(model.probability(sum(e for _, _, e in parts)))
                    found.append([{"start": a, "end": b, "evidence": e} for a, b, e in parts])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(scores, pa.float64()), pa.array(found, passage)], ["id", "score", "passages"])

    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))
    return texts.mapInArrow(
        run, "id bigint, score double, passages array<struct<start: bigint, end: bigint, evidence: double>>")
