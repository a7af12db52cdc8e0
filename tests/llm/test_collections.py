"""Near duplicates, mixing, packing and vector search against brute force and round trips."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seismolake.llm.jobs import ranks_file, special_ids
from seismolake.llm.metric_tree import scaled_vector, top_inner_products
from seismolake.llm.mixing import mix_sources, mixed_documents
from seismolake.llm.near_duplicates import (
    BANDS,
    SLOTS,
    first_of_each_group,
    linked_roots,
    near_duplicate_groups,
    samples,
    shingle_weights,
    shingles,
)
from seismolake.llm.arrays import BATCH_BYTES
from seismolake.llm.packing import SHARD_BYTES, SHARD_ROWS, count_words, loads, near_together, pack_documents


def edited(words, places, draw):
    out = list(words)
    for place in places:
        out[place] = f"new{draw.randint(0, 10**6)}"
    return " ".join(out)


@pytest.fixture(scope="module")
def copies(spark):
    """Invented documents: a large group of near copies, pairs, exact copies and odd rows."""
    draw = random.Random(2)
    prose = lambda n: [f"w{draw.randint(0, 5000)}" for _ in range(n)]
    rows, base = [], prose(300)
    rows += [(edited(base, [draw.randrange(300)], draw)) for _ in range(60)]            # 0-59
    for _ in range(10):                                                                # 60-79
        text = prose(200)
        rows += [" ".join(text), edited(text, [50, 150], draw)]
    shared = prose(60)
    rows += [" ".join(prose(80) + shared + prose(80)) for _ in range(40)]               # 80-119, a common passage
    rows += ["same words here", "Same  words\nhere", "", None, "one", "two"]           # 120-125
    schema = "doc_id long, text string, source string, class_id string"
    return spark.createDataFrame([(i, t, f"s{i % 3}", "x") for i, t in enumerate(rows)]
                                 + [(None, "one", "s0", "x")], schema)


def test_groups_hold_copies_and_nothing_else(copies):
    groups = defaultdict(set)
    for row in near_duplicate_groups(copies).collect():
        groups[row.class_id].add(row.doc_id)
    expected = {frozenset(range(60)), *(frozenset([i, i + 1]) for i in range(60, 80, 2)),
                *(frozenset([i]) for i in range(80, 120)), frozenset([120, 121]), frozenset([122, 123]),
                frozenset([124]), frozenset([125]), frozenset([None])}
    assert {frozenset(g) for g in groups.values()} == expected
    assert all(k == min(g) for k, g in groups.items() if k is not None)


def test_one_document_of_each_group_stays(copies):
    kept = first_of_each_group(copies.union(copies.filter("doc_id in (0, 85)")))
    assert kept.columns == copies.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=lambda x: -1 if x is None else x)
    assert ids == [None, 0, *range(60, 80, 2), *range(80, 121), 122, 124, 125]


def test_a_wide_bucket_loses_no_link(spark):
    """Invented texts that all share every band key: 300 pairs of near copies, far apart in any order of the bucket."""
    draw = random.Random(5)
    texts = [[f"w{draw.randint(0, 5000)}" for _ in range(120)] for _ in range(300)]
    texts = [" ".join(t) for t in texts] + [edited(t, [60], draw) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    bucket = docs.select("id", F.lit(116).alias("size"), F.lit(1.0).alias("weight"), *[F.lit(0).cast("long").alias(f"b{b}") for b in range(BANDS)])
    roots = {r.id: r.root for r in linked_roots(bucket, docs, shingle_weights(docs, "text"), 0.8).collect()}
    assert roots == {i: i % 300 for i in range(600)}


@pytest.mark.parametrize("size", [300, 200_000])
def test_samples_agree_as_often_as_texts_are_similar(size):
    rng = np.random.default_rng(3)
    code = np.unique(rng.integers(0, 1 << 40, 40 * size // 10, dtype=np.uint64))
    rng.shuffle(code)
    # The second text shares 8 of 10 shingles of both with the first, the third none.
    parts = [np.sort(code[:9 * size // 10]), np.sort(code[size // 10:size]), np.sort(code[2 * size:3 * size])]
    row = np.repeat(np.arange(3), [len(p) for p in parts])
    weight = 1 + (np.concatenate(parts) % np.uint64(7)).astype(np.float32)
    first, near, far = samples(row, np.concatenate(parts), weight, 3)
    assert (first == near).mean() > 0.6
    assert (first == far).sum() == 0


def test_mix_meets_budgets_and_repeats(spark):
    draw = random.Random(7)
    rows = [(i, " ".join("w" * draw.randint(1, 9) for _ in range(draw.randint(0, 80))),
             draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "d")], "doc_id long, text string, source string").cache()
    first = mix_sources(docs).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    source = dict((i, s) for i, _, s in rows) | {900: "d"}
    for row in first:
        sizes[source[row.doc_id]] += row.size
        targets[source[row.doc_id]] = row.target
        taken[source[row.doc_id]] += row.taken
        assert 0 <= row.taken <= 2 * row.size
    # Reshare by weight until no target is above its cap.
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    open_to, left, expected = set(order), 1.5 * sum(sizes.values()), {}
    while open_to:
        level = left / sum(weight[s] for s in open_to)
        full = {s for s in open_to if level * weight[s] > 2 * sizes[s]}
        expected |= {s: 2 * sizes[s] if full else level * weight[s] for s in full or open_to}
        left -= sum(expected[s] for s in full)
        open_to = open_to - full if full else set()
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))
    mixed = mixed_documents(docs).select(F.sum(F.size(F.split(F.trim("text"), " +"))).alias("n"))
    assert mixed.first().n == sum(taken.values())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packing_gives_every_id_back_once(spark):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    texts = ["", None, "é\n\n  x\t'll 12345 <end of text> a<|endoftext|>b <|endoftext|>\n ", "a" * 3000, " ".join(f"word{draw.randint(0, 99)}" for _ in range(5000))]
    texts += [" ".join(f"t{draw.randint(0, 300)}" for _ in range(draw.randint(1, 400))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, ranks_file(), special=special_ids()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    joined, used = defaultdict(list), Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(joined[p.doc_id]) and p.length == len(p.ids) // 4
        joined[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert joined[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert max(used.values()) == 2048 and sum(n < 2048 for n in used.values()) <= 1


def test_related_documents_share_a_shard_in_a_large_collection(spark):
    """Invented documents on 12 subjects, dealt in turn: those of one subject must be in reach of each other."""
    draw = random.Random(8)
    rows = [(i, " ".join([f"subject{i % 12}"] * 4 + [f"w{draw.randint(0, 900)}" for _ in range(30)])) for i in range(4 * SHARD_ROWS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    places = defaultdict(Counter)
    for r in near_together(docs, count_words(docs), 4).select("doc_id", "shard").collect():
        places[r.doc_id % 12][r.shard] += 1
    assert sum(map(Counter.total, places.values())) == len(rows)
    together = sum(n * n for p in places.values() for n in p.values()) / sum(p.total() ** 2 for p in places.values())
    assert together > 0.7       # a quarter if dealt at random


def test_vector_search_equals_all_products(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.standard_normal((2500, 12)) * rng.choice([0.1, 0.5], (2500, 1))).round(2)
    vectors[40:80] = vectors[40]                                        # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3020, [float("nan")] * 12), (3040, [None] * 12), (None, [0.1] * 12), (3060, [1.0, 2.0])]
    data = spark.createDataFrame(rows, "id long, v array<double>").select("id", scaled_vector(F.col("v")).alias("vector"))
    found = defaultdict(list)
    for r in top_inner_products(data, data.filter("id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * np.vstack([vectors, [0.1] * 12])).astype(int)
    ids = np.array([*range(2500), -1])
    assert set(found) == set(range(0, 2500, 20))
    for query, best in found.items():
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((ids, -scores)) if k != query][:7]
        assert best == [(ids[k] if ids[k] >= 0 else None, scores[k]) for k in order]


def test_long_and_repeated_texts_are_packed_in_parts(spark):
    """Copies of one invented row and long texts: several indexes in one task, every id still in one piece."""
    batches = pa.RecordBatch.from_pydict({"doc_id": [1] * 400, "text": ["same words " * 9000] * 400})
    loaded = [t.num_rows for t in loads(iter([batches]))]
    assert sum(loaded) == 400 and max(loaded) * 99_000 <= SHARD_BYTES + BATCH_BYTES
    docs = spark.createDataFrame([(7, "one two three")] * (2 * SHARD_ROWS + 1), "doc_id long, text string")
    packed = pack_documents(docs, ranks_file())
    assert packed.agg(F.sum("length")).first()[0] == 4 * (2 * SHARD_ROWS + 1)
    rows = near_together(docs, count_words(docs), 3).groupBy("shard").count().collect()
    assert len(rows) == 3 and max(r["count"] for r in rows) < 1.3 * SHARD_ROWS


def test_repeated_rows_get_their_own_share_of_the_mix(spark):
    """100 equal invented rows and one other source: the mix takes what its plan says, whatever columns there are."""
    rows = [(1, "one two three four", "a", 0, 0)] * 100 + [(2, "x " * 50, "b", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, taken int")
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = lambda frame: {r[0]: r[1] for r in frame.collect()}
    assert words(mixed.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim("text"), " "))))) == words(
        mix_sources(docs).groupBy("doc_id").agg(F.sum("taken")))


def test_groups_equal_comparing_all_pairs(spark):
    """Invented texts edited to every degree: all pairs compared by their shingles give the same groups."""
    draw = random.Random(9)
    texts = []
    for _ in range(30):
        base = [f"w{draw.randint(0, 800)}" for _ in range(draw.randint(60, 200))]
        texts += [edited(base, draw.sample(range(60), n), draw) for n in (0, 1, 2, 4, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    idf = shingle_weights(docs, "text")
    row, code, times, _ = shingles(pa.array(texts))
    weighed = [{} for _ in texts]
    for r, c, n in zip(row.tolist(), code.tolist(), times.tolist()):
        weighed[r][c] = n * float(idf[c % SLOTS])
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a + 1, len(texts)):
            x, y = weighed[a], weighed[b]
            both = sum(min(x[c], y[c]) for c in x.keys() & y.keys())
            if both >= 0.8 * (sum(x.values()) + sum(y.values()) - both) or len(x.keys() & y.keys()) >= 0.8 * len(x.keys() | y.keys()):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.class_id for r in near_duplicate_groups(docs).collect()}
    assert len(set(root)) < 140 and sum(got[i] != r for i, r in enumerate(root)) <= 1
