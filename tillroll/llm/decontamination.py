"""Finding benchmark items inside documents, allowing for edits.

An item of n words may differ from a passage by an error budget of a fifth of
its words (substituted, missing or additional ones).  Cut into one piece more
than the budget, at least one piece of every such passage is unchanged.  An
Aho-Corasick automaton finds all pieces in one pass over a text, and Myers'
bit-parallel algorithm measures the edit distance around each hit, so every
passage within the budget is found and no other.  Words are compared without
case and ASCII punctuation.

Items are broadcast in blocks of a fixed number of words, one pass over the
documents per block, so any number of items can be checked.

Defined results for odd input: null and empty texts match nothing; items with
fewer than ``least_words`` words are too short to tell a leak from chance and
match nothing; repeated documents each have their rows, repeated items too;
empty tables give an empty result; further columns are ignored.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import keep_rows, text_of

MATCHES = "id bigint, item_id bigint, edits int, item_words int, first_word bigint, last_word bigint"
PUNCTUATION = string.punctuation.encode()


def plain_words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()


def edit_distance(masks: dict[bytes, int], length: int, words: list[bytes]) -> tuple[int, int]:
    """The smallest edit distance between a pattern and any stretch of ``words``, and the index where it ends.

    ``masks`` has a bit for each position of a word in the pattern.
    """
    last, every = 1 << (length - 1), (1 << length) - 1
    plus, minus, score = every, 0, length
    best, end = length, -1
    for k, word in enumerate(words):
        match = masks.get(word, 0)
        vertical = match | minus
        diagonal = (((match & plus) + plus) ^ plus) | match
        up, down = (minus | ~(diagonal | plus)) & every, plus & diagonal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & every, down << 1 & every
        plus, minus = (down | ~(vertical | up)) & every, up & vertical
        if score < best:
            best, end = score, k
    return best, end


class Items:
    """Benchmark items ready for matching; built once per Python process."""

    def __init__(self, rows: list[tuple[int, str]], error_share: float, least_words: int):
        self.rows, self.error_share, self.least_words = rows, error_share, least_words
        self.automaton = None

    def prepare(self) -> None:
        import ahocorasick

        self.items, pieces = [], defaultdict(list)
        for item, text in self.rows:
            words = plain_words(text)
            if len(words) < self.least_words:
                continue
            budget = int(self.error_share * len(words))
            masks: dict[bytes, int] = defaultdict(int)
            for k, word in enumerate(words):
                masks[word] |= 1 << k
            cuts = [len(words) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[b" " + b" ".join(words[a:b]) + b" "].append((len(self.items), a, b))
            self.items.append((item, len(words), budget, dict(masks)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            # Latin-1 turns each byte into one character.
            self.automaton.add_word(piece.decode("latin-1"), (len(piece), places))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int, int]]:
        """The best match of each item: (item, edits, item words, first word, last word)."""
        if self.automaton is None:
            self.prepare()
        if not self.items:
            return []
        words = plain_words(text)
        line = b" " + b" ".join(words) + b" "
        starts = defaultdict(set)  # where each item would begin without edits before the piece
        blanks = None
        for end, (size, places) in self.automaton.iter(line.decode("latin-1")):
            if blanks is None:
                blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
            at = int(np.searchsorted(blanks, end - size + 1))
            for item, a, _ in places:
                starts[item].add(at - a)
        found = []
        for k, begins in starts.items():
            item, length, budget, masks = self.items[k]
            best = (budget + 1, 0)
            begins = sorted(begins)
            while begins:
                # Windows that overlap are measured together.
                first = last = begins[0]
                n = 0
                while n < len(begins) and begins[n] <= last + length:
                    last = begins[n]
                    n += 1
                del begins[:n]
                low = max(0, first - budget)
                edits, end = edit_distance(masks, length, words[low : last + length + budget])
                best = min(best, (edits, low + end))
            if best[0] <= budget:
                found.append((item, best[0], length, max(0, best[1] - length + 1), best[1]))
        return found


def item_blocks(benchmark: DataFrame, error_share: float, least_words: int, block_words: int,
                item_col: str, item_text_col: str) -> Iterator[Broadcast]:
    """All items in broadcasts of about ``block_words`` words."""
    items = benchmark.select(F.col(item_col).cast("bigint").alias("item_id"), text_of(item_text_col).alias("text"))
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Items([tuple(r) for r in rows], error_share, least_words))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, error_share: float = 0.2, least_words: int = 5,
                         block_words: int = 500_000, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it, with the best passage.

    Columns: ``id``, ``item_id``, ``edits``, ``item_words``, ``first_word`` and
    ``last_word`` (positions in the document, approximate if words are missing).
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))

    def matches(items: Broadcast) -> DataFrame:
        def run(batches: Iterator) -> Iterator:
            import pyarrow as pa

            schema = pa.schema([("id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()),
                                ("item_words", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64())])
            for batch in batches:
                found = [(doc.as_py(), *match) for doc, text in zip(batch["id"], batch["text"])
                         for match in items.value.find(text.as_py())]
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema=schema)

        return texts.mapInArrow(run, MATCHES)

    blocks = item_blocks(benchmark, error_share, least_words, block_words, item_col, item_text_col)
    return reduce(DataFrame.union, map(matches, blocks))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, error_share: float = 0.2, least_words: int = 5,
               block_words: int = 500_000, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in item_blocks(benchmark, error_share, least_words, block_words, item_col, item_text_col):
        documents = keep_rows(documents, lambda texts, items=items: [not items.value.find(t) for t in texts], text_col)
    return documents
