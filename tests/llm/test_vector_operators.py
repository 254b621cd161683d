"""Embedding operators and shingle-set groups against brute-force versions, on made-up rows with
nulls, non-finite entries, ties, repeated rows and columns with clashing names."""

from __future__ import annotations

import random
from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.test_text_operators import documents
from tillroll.llm import setsketch
from tillroll.llm.hard_negatives import Bucket, mine_hard_negatives
from tillroll.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "doc_id long, embedding array<float>, label int, id long, n string, vector int"


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x", 2) for i, v, label in rows], SCHEMA)


def made_up_vectors(many, size, seed=0):
    values = np.random.default_rng(seed).standard_normal((many, size)).astype(np.float32).round(2)
    return [(i, v.tolist(), i % 3) for i, v in enumerate(values)]


ODD = [(900, None, 1), (901, [], 1), (902, [nan] * 6, 1), (903, [inf] * 6, 2), (904, [1.0, None] * 3, 2), (905, [1e30] * 6, 0)]


@pytest.mark.parametrize("size", [3, 150])
def test_leading_eigenvectors(size):
    rows = np.random.default_rng(1).standard_normal((400, size)) * np.linspace(1, 3, size)
    square = rows.T @ rows / 400
    values, vectors = leading_eigenvectors(lambda v: square @ v, size, 8, 1e-13)
    assert np.allclose(values, np.linalg.eigvalsh(square)[::-1][:8], rtol=1e-12)
    assert np.abs(square @ vectors - vectors * values).max() < 1e-11


def test_whitened_vectors_are_exact(spark):
    rows = [*made_up_vectors(200, 6), (3, [0.5] * 6, 0), (3, [0.5] * 6, 0), (None, [0.25] * 6, None)]
    got = whiten(embeddings(spark, rows + ODD), components=4).toPandas()
    steps = np.floor(1024 * np.array([np.float32(v) for _, v, _ in rows], float)).astype(np.int64)
    n, sums = len(steps), steps.sum(0)
    assert len(got) == 4 * n and set(got["n"]) == {n}
    assert Counter(got["deviation"]) == Counter(np.repeat(((n * steps - sums) ** 2).sum(1), 4).tolist())
    values, vectors = np.linalg.eigh(np.cov(steps.T, bias=True))
    want = np.abs((steps - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    for k in range(4):
        mine = got[got["component"] == k + 1]
        assert np.allclose(np.sort(mine["whitened"].abs()), np.sort(want[:, k]), atol=1e-9)
        assert np.allclose(mine["explained"], values[::-1][k] / values.sum())
    assert got["identity_error"].max() < 1e-10


def test_nothing_to_whiten(spark):
    for rows in ([], ODD, [(1, [1.0, 2.0], 0)], [(1, [1.0, 2.0], 0)] * 3):
        assert whiten(embeddings(spark, rows)).count() == 0


def test_bucket_finds_all_large_products():
    vectors = np.random.default_rng(2).integers(-50, 50, (600, 4)).astype(float)
    bucket, anchors = Bucket(np.arange(600), np.zeros(600), vectors), vectors[:40]
    products = anchors @ vectors.T
    for share in (0.5, 0.9, 0.999):
        least = products.max(1) * share
        found = {(a, r, p) for part in bucket.products(anchors, least) for a, r, p in zip(*(x.tolist() for x in part))}
        assert {(a, r, products[a, r]) for a, r in np.argwhere(products >= least[:, None]).tolist()} <= found


@pytest.mark.parametrize("at_once", [1000, 7])
def test_hard_negatives(spark, at_once):
    rows = made_up_vectors(300, 6)
    rows += [(300 + k, rows[k][1], (k + 1) % 3) for k in range(20)]  # ties
    got = mine_hard_negatives(embeddings(spark, [*rows, rows[5], *ODD, (None, [1.0] * 6, 1), (907, [1.0] * 6, None)]),
                              F.col("id") % 10 == 0, anchors_at_once=at_once, bucket_rows=64)
    steps = np.floor(256 * np.array([np.float32(v) for _, v, _ in rows], float)).astype(int)
    labels, want = [label for _, _, label in rows], set()
    for a in range(0, len(rows), 10):
        scores = (steps @ steps[a]).tolist()
        order = sorted(range(len(rows)), key=lambda r: (-scores[r], r))
        for p in [r for r in order if labels[r] == labels[a] and r != a][:5]:
            fits = [r for r in order if labels[r] != labels[a] and 50 * scores[p] <= 100 * scores[r] <= 95 * scores[p]]
            want |= {(a, p, k, r, scores[p], scores[r]) for k, r in enumerate(fits[:3], 1)}
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_hard_negatives(spark):
    for rows in ([], ODD, [(0, [1.0], 1)], [(0, [1.0], 1), (10, [1.0], 1)]):
        assert mine_hard_negatives(embeddings(spark, rows), F.col("id") % 10 == 0).count() == 0


def similar_groups(texts, size, hundredths):
    """Each row's set size and the smallest id it reaches, by comparing all pairs."""
    words = [(i, (t or "").lower().split()) for i, t in texts]
    sets = [(i, {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()) for i, w in words]
    links = [(a, b) for a, (_, x) in enumerate(sets) for b, (_, y) in enumerate(sets)
             if x and 100 * len(x & y) >= hundredths * len(x | y)]
    reach, before = [i for i, _ in sets], None
    while reach != before:
        before = list(reach)
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    return Counter((i, len(s), r) for (i, s), r in zip(sets, reach))


def test_groups_of_similar_texts(spark):
    pick, texts = random.Random(8), []
    for k in range(12):
        words = [f"w{pick.randrange(300)}" for _ in range(pick.choice([3, 30, 120]))]
        for copy in range(pick.randint(1, 6)):
            changed = [w if pick.random() > 0.012 else "Changed" for w in words]
            texts.append((100 - 7 * k + copy * 200, " ".join(changed)))
    texts += [(901, None), (902, ""), (903, "one"), (904, "ONE"), (5, texts[0][1].upper()), (5, texts[0][1])]
    got = setsketch.near_duplicates(documents(spark, texts), shingle_words=4)
    assert Counter(map(tuple, got.collect())) == similar_groups(texts, 4, 80)
    assert setsketch.near_duplicates(documents(spark, [])).count() == 0


def test_groups_are_compared_in_blocks(spark):
    members = spark.range(60).selectExpr("id % 2 as `group`", "id as row", "id as value")

    def next_but_one(a, b):
        return np.abs(np.array(a)[:, :1] - np.array(b)[:, 0]) == 2

    links = setsketch.compare_groups(members, ["value"], next_but_one, block_rows=7).collect()
    reach = list(range(60))
    for _ in range(60):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert reach == [0, 1] * 30


def test_registers_of_a_union_are_the_larger_ones():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 3000, np.uint64)
    parts = setsketch.registers(hashes[:1800]), setsketch.registers(hashes[1200:])
    assert (np.maximum(*parts) == setsketch.registers(hashes)).all()
