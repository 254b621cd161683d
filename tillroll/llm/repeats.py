"""Removing long passages that occur more than once in a corpus.

Every window of ``window`` words whose words also start anywhere else is a
repeat, and all words that repeats cover are removed.

Each window is represented by an anchor, its eight-word phrase with the smallest
hash, so equal windows have equal anchors and about one word in fifteen is an
anchor.  Neighbouring windows with the same anchor form a stretch.  Anchors are
counted over the whole corpus; one that occurs once confirms that none of its
windows repeats, and one whose stretches are all alike confirms that all do.
Where the stretches of an anchor differ, at the edges of copied passages, their
distinct versions are split into single windows, which are counted by anchor and
hash.  Counts are summed before they are dealt out, so no task has to hold all
stretches of an anchor, however many documents share it.

Defined results for odd input: null and empty texts have no words; texts shorter
than a window keep all words; repeated rows are copies of each other; an empty
table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import store, text_of
from tillroll.llm.word_tokens import WordCache

PHRASE = 8
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(FACTOR, -1, 1 << 64)


def span_hashes(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hash of the ``lengths`` words from each start on, from the words' hashes."""
    powers = np.cumprod(np.full(len(words), FACTOR, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(len(words), INVERSE, np.uint64))
    return (sums[starts + lengths] - sums[starts]) * back[starts]


def word_hashes(most_words: int = 400_000) -> WordCache:
    import xxhash

    return WordCache(lambda words: [xxhash.xxh64_intdigest(w, 7) for w in words], most_words)


def stretches(words: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and content hash of each stretch, from the words' hashes."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    span = min(PHRASE, window)
    phrases = np.zeros(len(words) - span + 1, np.uint64)
    for k in range(span):
        phrases = phrases * np.uint64(FACTOR) + words[k : k + len(phrases)]
    phrases ^= phrases >> np.uint64(32)
    phrases *= np.uint64(0xD6E8FEB86659FD93)
    phrases ^= phrases >> np.uint64(32)
    choices = np.lib.stride_tricks.sliding_window_view(phrases, window - span + 1)
    anchors = choices.argmin(1) + np.arange(len(choices))
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    many = np.diff(starts, append=len(anchors))
    content = span_hashes(words, starts, many + window - 1) + many.astype(np.uint64)
    return starts, many, phrases[anchors[starts]].view(np.int64), content.view(np.int64)


def find_stretches(window: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cache = word_hashes()
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = [t.encode("utf-8", "surrogatepass").split() for t in part["text"].to_pylist()]
                known, found = cache.known(texts), []
                for words in texts:
                    found.append(stretches(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), window))
                keys = np.repeat(part["key"].to_numpy(), [len(f[0]) for f in found])
                columns = [np.concatenate(c) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), *(pa.array(c.astype(t)) for c, t in zip(columns, (np.int32, np.int32, np.int64, np.int64)))],
                    ["key", "start", "many", "anchor", "content"])

    return run


def split_stretches(window: int):
    """Every window of the wanted stretches of each document, with its place in the stretch and its hash."""
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        cache = word_hashes()
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                texts = [t.encode("utf-8", "surrogatepass").split() for t in part["text"].to_pylist()]
                known, hashes = cache.known(texts), []
                anchor, content, copies, start, many = (c.to_numpy() for c in part["wanted"].flatten().flatten())
                place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                starts = np.repeat(start, many) + place
                wanted = np.concatenate([[0], np.cumsum(part["wanted"].value_lengths().to_numpy())])
                ends = np.concatenate([[0], np.cumsum(many)])[wanted]
                for words, a, b in zip(texts, ends, ends[1:]):
                    found = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                    hashes.append(span_hashes(found, starts[a:b], window).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(np.repeat(c, many)) for c in (anchor, content, copies)), pa.array(place.astype(np.int32)),
                     pa.array(np.concatenate(hashes))], ["anchor", "content", "copies", "place", "hash"])

    return run


def drop_words(window: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["found"]):
                words = text.as_py().encode("utf-8", "surrogatepass").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for f in found.as_py() or ():
                    starts = f["start"] + np.flatnonzero([f["repeats"] >> k & 1 for k in range(f["many"])])
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                stays = np.cumsum(edges[:-1]) == 0
                kept = [words[k] for k in np.flatnonzero(stays).tolist()]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept)))
            columns = zip(*rows) if rows else [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary())))],
                ["id", "n_words", "n_removed", "kept"])

    return run


def drop_repeats(documents: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept`` (UTF-8, the words that stay joined by blanks) of every document.

    ``window`` is at most 70 words, so that a stretch's windows fit in a 64-bit mask.
    """
    if not 1 <= window <= 70:
        raise ValueError("window must be from 1 to 70 words")
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))
    # Rows that share id and text have the same repeats.
    texts = texts.select(F.xxhash64("id", "text").alias("key"), "id", "text")
    found = store(texts.select("key", "text").mapInArrow(
        find_stretches(window), "key bigint, start int, many int, anchor bigint, content bigint"), "stretches")
    # Stored, so that Spark can split the join's partition of an anchor with very many stretches.
    recurring = store(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                      "recurring-anchors")
    found = store(found.join(recurring.hint("merge"), "anchor", "left_semi"), "recurring-stretches")

    kinds = store(found.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "many")).alias("first")), "distinct-stretches")
    mixed = store(kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "mixed-anchors")
    wanted = kinds.join(mixed, "anchor").select("first.*", "anchor", "content", "copies")
    wanted = wanted.groupBy("key").agg(F.collect_list(F.struct("anchor", "content", "copies", "start", "many")).alias("wanted"))
    windows = store(texts.join(wanted.hint("merge"), "key").select("text", "wanted").mapInArrow(
        split_stretches(window), "anchor bigint, content bigint, copies bigint, place int, hash bigint"), "windows")
    # Both sides of the joins are stored, so that Spark can split the partition of a window or stretch with very many rows.
    again = store(windows.groupBy("anchor", "hash").agg(F.sum("copies").alias("n")).where("n > 1"), "recurring-windows")
    repeats = store(windows.join(again.hint("merge"), ["anchor", "hash"], "left").groupBy("anchor", "content").agg(
        F.bit_or(F.expr("if(n is null, 0L, shiftleft(1L, place))")).alias("repeats")), "repeats")

    whole = F.expr("shiftleft(1L, many) - 1")
    located = found.join(repeats.hint("merge"), ["anchor", "content"], "left").select(
        "key", "start", "many", F.coalesce("repeats", whole).alias("repeats")).where("repeats != 0")
    by_text = located.groupBy("key").agg(F.collect_set(F.struct("start", "many", "repeats")).alias("found"))
    return texts.join(by_text.hint("merge"), "key", "left").select("id", "text", "found").mapInArrow(
        drop_words(window), "id bigint, n_words bigint, n_removed bigint, kept binary")
