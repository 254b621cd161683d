"""The corpus operators against brute-force versions, on made-up rows with
nulls, empty texts, repeated rows, ties and columns with clashing names."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import decontamination, packing, quality, repeats, simhash, toxicity, warc
from tillroll.llm.components import connected_components
from tillroll.llm.exact_dedup import DigestIndex
from tillroll.llm.tables import labelled_sample
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.word_tokens import id_cache, plain_letters

SCHEMA = "doc_id long, text string, id long, digest string, row string, label int"


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns named like the operators' own."""
    return spark.createDataFrame([(i, t, 7, "x", None, 1) for i, t in rows], SCHEMA)


def made_up_texts(seed, many=60, words="ab cd Ef gh, ijé <|endoftext|>", longest=40):
    pick = random.Random(seed)
    texts = [" ".join(pick.choice(words.split()) for _ in range(pick.randint(1, longest))) for _ in range(many)]
    return [*texts, *texts[:5], None, "", "  \n\t", "one", "two  spaces \n and lines\n", "x" * 5000]


@pytest.fixture(scope="module")
def tokenizers():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    return {n: (f"{folder}/{n}.json", Tokenizer.from_file(f"{folder}/{n}.json")) for n in ("byte_bpe_50k", "word_bpe_49k")}


def new_index(spark, scratch):
    name = f"index_{uuid.uuid4().hex[:8]}"
    return DigestIndex(spark, name, str(scratch / name), buckets=4)


def test_exact_dedup_over_batches(spark, scratch):
    index = new_index(spark, scratch)
    first = documents(spark, [(1, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (5, "b"), (None, "c")])
    got = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in index.add(first, "first").collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (4, 4, 2, True), (5, 5, 2, True), (None, None, 1, True)}
    kept = index.deduplicate(documents(spark, [(9, "a"), (8, "new"), (7, "new"), (8, "new")]), "second")
    assert [(r["doc_id"], r["text"], r["digest"]) for r in kept.collect()] == [(8, "new", "x")]
    # A repeated batch gives the same result and adds nothing.
    before = index.read().count()
    assert index.add(first, "first").filter("kept").count() == 5
    assert index.read().count() == before == 5
    assert index.add(documents(spark, []), "third").count() == 0


def test_token_counts_and_their_cache(spark, scratch, tokenizers):
    path, tokenizer = tokenizers["byte_bpe_50k"]
    cache = str(scratch / f"counts-{uuid.uuid4().hex[:8]}")
    rows = list(enumerate(made_up_texts(1)))
    for _ in range(2):
        got = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(documents(spark, rows), path, cache).collect()}
        assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
                       for i, t in rows}
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})
    assert count_tokens(documents(spark, []), path, cache).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_sequence_plan_holds_every_piece(seed):
    pick = random.Random(seed)
    counts = Counter(min(100, int(pick.paretovariate(0.8)) + pick.randint(0, 60)) for _ in range(3000))
    plan, held = packing.plan_sequences(dict(counts), 100), Counter()
    for filling, many in plan:
        assert sum(length * n for length, n in filling) <= 100
        for length, n in filling:
            held[length] += n * many
    least = max(-(-sum(k * n for k, n in counts.items()) // 100), sum(n for k, n in counts.items() if k > 50))
    assert held == counts and sum(many for _, many in plan) <= 1.03 * least
    assert packing.plan_sequences({}, 100) == []


def test_packing_round_trip(spark, tokenizers):
    path, tokenizer = tokenizers["word_bpe_49k"]
    rows = [*enumerate(made_up_texts(2)), (0, made_up_texts(2)[0])]
    packed = packing.pack(documents(spark, rows), path, capacity=64).collect()
    texts = Counter()
    by_copy = sorted(packed, key=lambda r: (r["id"], r["piece"]))
    for r in by_copy:
        texts[r["id"], r["piece"], r["start"], bytes(r["ids"])] += 1
    want = Counter()
    for i, t in rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 64):
            want[i, k // 64, k, np.array(ids[k : k + 64], "<u4").tobytes()] += 1
    assert texts == want
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
    assert packing.pack(documents(spark, []), path).count() == 0


def test_word_parts_give_the_tokens_of_whole_texts(tokenizers):
    path, tokenizer = tokenizers["word_bpe_49k"]
    pick, cache = random.Random(9), id_cache(path)
    letters = ["a", "B", "s", "t", "re", "'", "\u2019", ",", ".", "(", '"', "-", "1", "\u00e9", "e\u0301", "\u0301", "\u03a3", "\u0130",
               "\u212b", "\u4e2d", "\u00a0", "\u0000", "<|endoftext|>", "<|", "|>", "endoftext", "_", "\u01c5", "\u00df"]
    for _ in range(3000):
        words = ["".join(pick.choices(letters, k=pick.randint(1, 6))) for _ in range(8)]
        known = cache.known([words])
        ids = np.frombuffer(b"".join(known[w] for w in words), "<u4").tolist()
        assert ids == tokenizer.encode(" ".join(words), add_special_tokens=False).ids, words


def test_words_of_plain_letters_go_straight_to_the_model(tokenizers):
    path, tokenizer = tokenizers["word_bpe_49k"]
    letters = plain_letters(tokenizer)
    # Capital letters change, and so does the last one, whose small form has a mark of its own.
    assert {"a", "\u00e9", "\u00df"} <= set(map(chr, letters)) and not {"A", "\u00c9", "\u0130"} & set(map(chr, letters))
    pick = random.Random(4)
    for _ in range(2000):
        word = "".join(map(chr, pick.choices(list(letters), k=pick.randint(1, 12))))
        ids = [t.id for t in tokenizer.model.tokenize(word.translate(letters))]
        assert ids == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_components_match_union_find(spark):
    pick = random.Random(3)
    edges = [(pick.randint(0, 80), pick.randint(0, 80)) for _ in range(60)] + [(k, k + 1) for k in range(100, 140)]
    root = {k: k for e in edges for k in e}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: find(k) for k in got} and {k for a, b in edges if a != b for k in (a, b)} == set(got)


@pytest.mark.parametrize("block_rows", [50_000, 200])
def test_near_fingerprints_miss_no_pair(spark, block_rows):
    pick = random.Random(4)
    bases = [pick.getrandbits(64) for _ in range(150)] + [0, (1 << 64) - 1]
    prints = {b for x in bases for b in (x, x ^ 1 << pick.randrange(64), x ^ 3 << pick.randrange(63), x ^ 7 << 5)}
    values = np.array(sorted(prints), np.uint64).view(np.int64)
    df = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    got = {frozenset((r["a"], r["b"])) for r in simhash.near_fingerprints(df, 2, block_rows).collect()}
    near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= 2
    assert got == {frozenset((int(values[i]), int(values[j]))) for i, j in np.argwhere(near) if i < j}


def test_near_duplicates_of_odd_rows(spark):
    rows = [(5, "same words in here"), (3, "Same  words in\nhere"), (9, None), (4, ""), (8, "something else altogether now")]
    got = {r["id"]: r["component"] for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    assert got == {5: 3, 3: 3, 9: 4, 4: 4, 8: 8}
    assert simhash.drop_near_duplicates(documents(spark, rows)).count() == 3
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def least_edits(pattern, words):
    row = [0] * (len(words) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, w in enumerate(words, 1):
            new.append(min(row[j] + 1, new[j - 1] + 1, row[j - 1] + (p != w)))
        row = new
    return min(row)


def test_benchmark_items_within_the_error_budget(spark):
    pick = random.Random(5)
    items = [(i, " ".join(pick.choice("abcdefg") for _ in range(pick.randint(5, 14)))) for i in range(30)]
    texts = [(i, " ".join(pick.choice("abcdefg") for _ in range(pick.randint(0, 40)))) for i in range(80)]
    benchmark = spark.createDataFrame([*items, (90, "a b"), (91, None)], "item_id long, text string")
    want = {(d, i, e) for d, t in texts for i, x in items
            if (e := least_edits(x.split(), t.split())) <= len(x.split()) // 5}
    for block_words in (500_000, 100):
        found = decontamination.find_benchmark_items(documents(spark, [*texts, (None, None)]), benchmark, block_words=block_words)
        assert {(r["id"], r["item_id"], r["edits"]) for r in found.collect()} == want
    assert decontamination.find_benchmark_items(documents(spark, []), benchmark).count() == 0
    assert decontamination.find_benchmark_items(documents(spark, texts), benchmark.limit(0)).count() == 0
    clean = decontamination.drop_leaks(documents(spark, texts), benchmark)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _ in texts} - {d for d, _, _ in want}


@pytest.mark.parametrize("window", [3, 12])
def test_repeated_passages(spark, window):
    pick = random.Random(6)
    passages = [[pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(30)] for _ in range(4)]
    rows = [(i, " ".join(pick.choice(passages)[pick.randint(0, 9):pick.randint(10, 30)]
                         + [pick.choice("stuvwxyz") * pick.randint(1, 4) for _ in range(pick.randint(0, 20))])) for i in range(40)]
    rows += [(50, "r " * 40), (51, None), (52, ""), (53, rows[0][1]), (53, rows[0][1])]
    split = [(i, (t or "").split()) for i, t in rows]
    counts = Counter(tuple(w[k : k + window]) for _, w in split for k in range(len(w) - window + 1))
    want = Counter()
    for i, w in split:
        gone = {j for k in range(len(w) - window + 1) if counts[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        want[i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)] += 1
    got = repeats.drop_repeats(documents(spark, rows), window)
    assert Counter((r["id"], r["n_words"], r["n_removed"], bytes(r["kept"]).decode()) for r in got.collect()) == want
    assert repeats.drop_repeats(documents(spark, []), window).count() == 0


@pytest.mark.parametrize("copies", [2, 3, 5])
def test_repeated_rows_lose_every_shared_word(spark, copies):
    shared = [f"shared{k}" for k in range(25)]
    rows = [(i, " ".join([f"before{i}", *shared[i:], f"after{i}"])) for i in range(4) for _ in range(copies)]
    got = repeats.drop_repeats(documents(spark, rows), 12).collect()
    assert len(got) == len(rows)
    assert all(r["n_removed"] == r["n_words"] and not r["kept"] for r in got)


def test_a_notice_in_every_document(spark):
    # A made-up notice; the hash of its eight middle words is so small that they represent all windows around them.
    around = " ".join(f"line{k}" for k in range(31))
    notice = f"{around} notice 18530 all rights reserved by the owner {around}"
    own = "concat_ws(' ', transform(sequence(1, 31), k -> concat('{0}', doc_id, '_', k)))"
    docs = spark.range(18_000).withColumnRenamed("id", "doc_id").selectExpr(
        "doc_id", f"concat_ws(' ', {own.format('a')}, '{notice}', {own.format('b')}) as text")
    got = repeats.drop_repeats(docs, 70).groupBy("n_words", "n_removed").count().collect()
    assert [tuple(r) for r in got] == [(132, 70, 18_000)]


def test_segments_of_a_long_text_with_few_toxic_words():
    # Each segment starts lower than all before it; searching through them all would take many minutes.
    found = toxicity.segments(np.tile([1.0, -2.0], 200_000))
    assert found == [(k, k + 1, 1.0) for k in range(0, 400_000, 2)]


def test_warc_derivatives_refer_to_their_source():
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Cache: hit\r\n\r\n<p>One &amp; two<script>x</script><p>three"
    record = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n"
              b"WARC-Payload-Digest: sha1:ABC\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body))
    metadata, conversion = warc.derivatives(record)
    assert metadata[1:4] == ("metadata", "<urn:uuid:1>", "http://a.example/") and conversion[2] == "<urn:uuid:1>"
    assert conversion[6].endswith(b"\r\n\r\nOne & two\nthree\r\n\r\n")
    assert all(x in metadata[6] for x in (b"source-WARC-Payload-Digest: sha1:ABC", b"http-X-Cache: hit", conversion[0].encode()))
    assert warc.digest(b"One & two\nthree") == conversion[5]
    assert [warc.derivatives(x) for x in (None, b"", record[:150], record.replace(b"response", b"request"))] == [[]] * 4



@pytest.mark.parametrize("separator", ["\u0085", "\u2028", "\f", "\v"])
def test_header_values_keep_their_characters(separator):
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a/{separator}b\r\nContent-Length: 1"
    made = warc.derivatives(head.encode() + b"\r\n\r\nx")
    assert [m[3] for m in made] == [f"http://a/{separator}b"] * 2


def test_repeated_documents_are_one_labelled_row(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 7), (4, 1), (None, 1)], "doc_id long, label int")
    rows = labelled_sample(docs, labels, "label", 100).collect()
    assert sorted((r["text"], r["label"]) for r in rows) == [("", 0), ("a", 1)]


@pytest.mark.parametrize("fit,score", [(quality.fit, quality.score_quality), (toxicity.fit, toxicity.find_toxic_passages)])
def test_classifiers_score_odd_rows(spark, fit, score):
    # Made-up texts; those that say "awful" are labelled 1.
    texts = [f"this is {'awful awful' if k % 2 else 'a pleasant'} day number {k}" for k in range(60)]
    rows = [*enumerate(texts), (3, texts[3]), (100, None), (101, ""), (102, "  "), (None, texts[1]), (103, "x" * 200_000)]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(100, None), (500, 1), (3, 5)], "doc_id long, label int")
    model = fit(docs, labels, "label")
    got = [(r["id"], r["score"]) for r in score(docs, model).collect()]
    assert Counter(i for i, _ in got) == Counter(i for i, _ in rows) and all(0 <= x <= 1 for _, x in got)
    assert score(documents(spark, []), model).count() == 0
    for unusable in (labels.where("label > 5"), labels.where("doc_id = 500")):
        assert score(docs, fit(docs, unusable, "label")).count() == len(rows)


def test_segments_match_brute_force():
    """The best segment, then the best ones left and right of it, and so on."""
    def split(scores, start, end):
        best = max(((sum(scores[a:b]), -(b - a), -a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return [*split(scores, start, a), (a, b, best[0]), *split(scores, b, end)]

    pick = random.Random(11)
    for _ in range(300):
        scores = [pick.choice([-3, -2, -1, 1, 2, 4]) + pick.random() / 64 for _ in range(pick.randint(0, 14))]
        got = toxicity.segments(np.array(scores, float))
        assert [x[:2] for x in got] == [x[:2] for x in split(scores, 0, len(scores))]


def test_fingerprints_take_the_majority_of_each_bit():
    import xxhash

    for text in [t or "" for t in made_up_texts(12)]:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) & (1 << 64) - 1 == want


@pytest.mark.parametrize("unclosed", ["<!-- a ", "<p ", "<b ", "<script "])
def test_unclosed_markup_ends_with_the_page(unclosed):
    # Made-up broken pages; quadratic matching would take minutes on them.
    assert warc.plain_text("<p>before</p>" + unclosed * 100_000) == "before"


@pytest.mark.parametrize("charset", [b"idna", b"no-such-set", b"base64"])
def test_unusable_character_sets_are_read_as_utf8(charset):
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain; charset=" + charset + "\r\n\r\né".encode()
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: "
    made = warc.derivatives(head + str(len(block)).encode() + b"\r\n\r\n" + block)
    assert made[1][5] == warc.digest("é".encode())
    assert warc.derivatives(head + b"9" * 5000 + b"\r\n\r\n" + block) == []
