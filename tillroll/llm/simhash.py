"""Near-duplicate detection by SimHash fingerprints, compared exactly in tiles.

A document's 64-bit fingerprint takes the majority of each bit over the hashes
of its word shingles.  Distinct fingerprints are laid out in tiles by the
numbers of set bits in each of their quarters.  Two fingerprints within the
radius have tiles whose counts differ by no more than the radius in total, so
each fingerprint is sent to its own tile and to the neighbours within that
distance, and all other pairs of tiles are skipped.  Within a tile, numpy
compares whole blocks by exclusive-or and bit counts.  No link is missed.

A tile's work grows with the square of its fingerprints.  Rare tiles cost
nothing; a busy tile's rows are split by hash into blocks that are compared
pair by pair in different tasks.

Defined results for odd input: null and empty texts have fingerprint zero, which
is linked like any other; texts shorter than a shingle are hashed whole; copies
share a fingerprint and are compared once; an empty table gives an empty
result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.tables import store, text_of

QUARTERS = 4


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed number."""
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    hashed, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    # Blocks keep the memory of very long texts bounded.
    for start in range(0, max(1, len(words) - shingle_words + 1), 65_536):
        part = words[start : start + 65_536 + shingle_words - 1]
        if len(part) < shingle_words:
            part = [b" ".join(part)]
            shingles = part
        else:
            shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle_words))))
        hashes = np.array([hashed(s, 42) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(shingle_words: int):
    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return run


def neighbour_tiles(radius: int) -> np.ndarray:
    """Differences between the quarters' bit counts within the radius, one of each opposite pair."""
    steps = [d for d in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, d)) <= radius]
    return np.array([d for d in steps if d >= (0,) * QUARTERS], np.int64)


def into_tiles(radius: int, blocks: int):
    """Send each fingerprint to its tile and to half of the neighbouring ones.

    ``home`` marks its own tile.  With several blocks, a fingerprint is at home
    in its own block and a guest in all blocks of the other tiles.
    """
    places = (17 + 2 * radius) ** np.arange(QUARTERS)
    steps = neighbour_tiles(radius) @ places

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            counts = np.bitwise_count(prints.view(np.uint64)[:, None] >> np.arange(0, 64, 16, dtype=np.uint64) & np.uint64(0xFFFF))
            own = (counts.astype(np.int64) + radius) @ places
            block = (prints.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks
            for k, step in enumerate(steps.tolist()):
                for b in range(blocks):
                    tile = (own + step) * blocks + b
                    at_home = (block == b) & (k == 0)
                    # Within one tile, a block meets itself and the blocks before it.
                    stays = block >= b if k == 0 else np.ones(len(own), bool)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tile[stays]), pa.array(prints[stays]), pa.array(at_home[stays])],
                        ["tile", "fingerprint", "home"])

    return run


def compare_tiles(radius: int, rows_at_once: int = 4_000_000):
    """Links within each tile, from batches sorted by tile with home rows first."""

    def links(home: np.ndarray, others: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        step = max(1, rows_at_once // max(1, len(home)))
        for start in range(0, len(others), step):
            part = others[start : start + step]
            # Unsigned, because numpy counts the bits of a signed number's absolute value.
            near = np.bitwise_count((home[:, None] ^ part[None, :]).view(np.uint64)) <= radius
            i, j = np.nonzero(near)
            keep = home[i] < part[j] if same else slice(None)
            yield home[i[keep]], part[j[keep]]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        tile, home = None, []
        for batch in batches:
            tiles = batch["tile"].to_numpy()
            prints = batch["fingerprint"].to_numpy()
            at_home = batch["home"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(tiles)) + 1
            found = []
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(tiles)]):
                if end <= start:
                    continue
                if tiles[start] != tile:
                    tile, home = tiles[start], []
                part, mine = prints[start:end], at_home[start:end]
                new, guests = part[mine], part[~mine]
                # Home rows come first, so guests meet all of them.
                for other in home:
                    found += links(other, new, False)
                if len(new):
                    found += links(new, new, True)
                    home.append(new)
                for other in home if len(guests) else []:
                    found += links(other, guests, False)
            a, b = (np.concatenate(x) if found else np.empty(0, np.int64) for x in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_fingerprints(prints: DataFrame, radius: int, block_rows: int = 35_000_000) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Every tile gets another block for
    each ``block_rows`` of them; the busiest tile of evenly spread fingerprints
    holds a seven-hundredth, so its blocks stay at about 50,000 rows.
    """
    blocks = max(1, -(-prints.count() // block_rows))
    tiles = prints.mapInArrow(into_tiles(radius, blocks), "tile bigint, fingerprint bigint, home boolean")
    together = tiles.repartition("tile").sortWithinPartitions("tile", F.desc("home"))
    return together.mapInArrow(compare_tiles(radius), "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (signed 64-bit) and ``component`` of every document.

    Documents whose fingerprints are linked directly or through others share a
    component, named by its smallest id.
    """
    texts = documents.select(F.col(id_col).cast("bigint").alias("id"), text_of(text_col).alias("text"))
    prints = store(texts.mapInArrow(with_fingerprints(shingle_words), "id bigint, fingerprint bigint"), "fingerprints")
    distinct = store(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    pairs = store(near_fingerprints(distinct.select("fingerprint"), radius), "near-fingerprints")
    groups = connected_components(pairs)
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    firsts = named.groupBy("group").agg(F.min("first_id").alias("component"))
    named = store(named.join(firsts, "group").select("fingerprint", "component"), "fingerprint-components")
    return prints.join(named.hint("merge"), "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 2,
                         text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Rows are numbered first, so null and repeated ids do no harm.
    """
    rows = store(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")),
                 "numbered-documents")
    groups = near_duplicates(rows.select("row", F.col(f"document.{text_col}").alias("text")),
                             shingle_words, radius, "row", "text")
    staying = groups.where("id = component").select(F.col("id").alias("row"))
    return rows.join(staying.hint("merge"), "row", "left_semi").select("document.*")
