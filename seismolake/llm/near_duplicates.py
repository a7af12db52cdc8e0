"""Near-duplicate groups by consistent weighted sampling of TF-IDF shingles.

1. Document frequencies of hashed shingles are summed over the whole collection into a table of
   fixed size, as feature hashing does.
2. Improved consistent weighted sampling draws ``HASHES`` samples from each document's weighted
   shingles.  Two documents agree on a sample with the probability of their weighted Jaccard
   similarity.
3. Samples are banded.  Each band's documents are sorted by that band's key and then by the next
   bands' keys, over the whole cluster, and neighbours under one key become candidate pairs.  So
   a bucket of any size gives as many pairs as it has members, and members that also share
   further bands stand next to each other.
4. The exact weighted Jaccard similarity of each pair decides, and groups are the connected
   components of the pairs that pass.
5. Members of one bucket that are still apart meet more of each other in a second pass.
6. What is then still apart in a bucket is joined on its rarest shingles.  Two similar texts always
   share one of these, so no similar pair of a bucket is left uncompared, however wide it is.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.arrays import Texts, by_size, counted, fresh_name, mix, summed_tables, written

SHINGLE = 5
BANDS, ROWS = 12, 4
HASHES = BANDS * ROWS
SLOTS = 1 << 19            # hashed document frequencies
DRAWS = 1 << 16            # values that each random draw can take
REACH = 16                 # neighbours that a document still apart meets on each side in the second pass


def _folded_spaces() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[0] = 1
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    return table


_TABLE = _folded_spaces()


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: row, hash and count, and a digest of each text's words.

    Words are parted by white space, A-Z lower-cased.  A text of fewer than five words has one
    shingle, all its words; one without words has the shingle of nothing.
    """
    t = Texts(texts, _TABLE)
    row, start, end = t.words()
    word = t.hashes(start, end)
    n = len(word)
    counts = np.bincount(row, minlength=t.rows)
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(n) - first[row]
    size = np.minimum(np.maximum(counts[row], 1), SHINGLE)
    whole = place + size <= counts[row]
    code = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        ahead = np.minimum(np.arange(n) + k, max(n - 1, 0))
        code = np.where(k < size, mix(code * np.uint64(31) + word[ahead] + np.uint64(k + 1)), code)
    rows = np.concatenate([row[whole], np.flatnonzero(counts == 0)])
    codes = np.concatenate([code[whole], np.zeros((counts == 0).sum(), np.uint64)])
    digest = np.zeros(t.rows, np.uint64)
    np.add.at(digest, row, mix(word + mix(place.astype(np.uint64) + np.uint64(7))))
    # One sort by (row, code): codes are kept to 40 bits for it, rows of a batch to 24.
    key = (rows.astype(np.uint64) << np.uint64(40)) | (codes >> np.uint64(24))
    key, times = counted(key)
    return (key >> np.uint64(40)).astype(np.int64), key & np.uint64((1 << 40) - 1), times, digest


def shingle_weights(docs: DataFrame, text_col: str) -> np.ndarray:
    """The inverse document frequency of every hash slot over all of ``docs``."""
    def tally(texts: pa.Array) -> np.ndarray:
        return np.bincount((shingles(texts)[1] % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)

    df, n = summed_tables(docs, text_col, tally, SLOTS)
    return (np.log((n + 1.0) / (df + 1.0)) + 1.0).astype(np.float32)


@functools.cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of the draws r and log c of the sampling scheme, and a multiplier per sample."""
    rng = np.random.default_rng(20)
    r = rng.gamma(2.0, 1.0, DRAWS).astype(np.float32)
    log_c = np.log(rng.gamma(2.0, 1.0, DRAWS)).astype(np.float32)
    return r, log_c, rng.integers(1, 1 << 62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def samples(row: np.ndarray, code: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """``HASHES`` consistent weighted samples of each row, as 64-bit values.

    A hash of the shingle and the sample gives r, log c and beta, each from 16 bits of its own, so
    shingles hardly ever share all three.  The smallest value of ``log c - r (t - beta + 1)`` wins,
    and the sample names the shingle that has it.  So long texts agree only where their shingles do.
    """
    r, log_c, factors = _draws()
    log_w = np.log(weight).astype(np.float32)
    firsts = np.searchsorted(row, np.arange(rows))
    out = np.empty((rows, HASHES), np.uint64)
    for k, factor in enumerate(factors):
        drawn = code * factor
        drawn ^= drawn >> np.uint64(32)
        rk = r[drawn >> np.uint64(48)]
        beta = ((drawn >> np.uint64(16)) & np.uint64(DRAWS - 1)).astype(np.float32) / np.float32(DRAWS)
        step = np.floor(log_w / rk + beta)
        value = log_c[(drawn >> np.uint64(32)) & np.uint64(DRAWS - 1)] - rk * (step - beta + np.float32(1))
        least = np.minimum.reduceat(value, firsts)
        at = np.flatnonzero(value == least[row])
        won = np.zeros(rows, np.int64)
        won[row[at]] = at
        out[:, k] = mix((code[won] << np.uint64(24))
                        + step[won].astype(np.int64).astype(np.uint64))
    return out


def sketches(docs: DataFrame, idf: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``digest`` of the words, number and weight of the shingles and the band keys ``b0`` to ``b11`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col):
            row, code, times, digest = shingles(batch.column(text_col))
            weight = times * shared.value[(code % np.uint64(SLOTS)).astype(np.int64)]
            drawn = samples(row, code, weight, batch.num_rows)
            keys = np.zeros((batch.num_rows, BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix(keys * np.uint64(31) + drawn[:, k::ROWS] + np.uint64(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(digest.view(np.int64)), pa.array(np.bincount(row, minlength=batch.num_rows)),
                 pa.array(np.bincount(row, weight, batch.num_rows)),
                 *(pa.array(np.ascontiguousarray(keys[:, b]).view(np.int64)) for b in range(BANDS))],
                names=["id", "digest", "size", "weight", *(f"b{b}" for b in range(BANDS))])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"id {kind}, digest long, size long, weight double, " + ", ".join(f"b{b} long" for b in range(BANDS)))


def banded(distinct: DataFrame) -> DataFrame:
    """A row for each band of every document: ``band``, its key ``k0``, the next three bands' keys, ``id``, ``root``."""
    turned = [F.struct(F.lit(b).alias("band"), *[F.col(f"b{(b + k) % BANDS}").alias(f"k{k}") for k in range(4)])
              for b in range(BANDS)]
    return distinct.select("id", F.explode(F.array(*turned)).alias("x")).select("x.*", "id", F.col("id").alias("root"))


def neighbour_pairs(rows: DataFrame, *order: str, reach: int = 1) -> DataFrame:
    """Rows under one band key, at most ``reach`` apart, with different roots: ``band``, ``k0`` and ``a`` < ``b``.

    The sort is over the cluster and includes ``order`` and the id, so a bucket of any size is
    spread over tasks.  Each task also hands on its first and last row, and the last of one task
    is paired with the first of the next.
    """
    order = ("band", "k0", *order, "id")
    columns = ["edge", "band", "k0", "a", "b", "root"]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            band, key, ids, root = (batch.column(c).to_numpy() for c in ("band", "k0", "id", "root"))
            if last is None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([1], pa.int32()), band[:1], key[:1], ids[:1], ids[:1], root[:1]], names=columns)
            else:
                band, key, ids, root = (np.concatenate([x, y])
                                        for x, y in zip(last, (band, key, ids, root), strict=True))
            for k in range(1, min(reach, len(ids) - 1) + 1):
                near = np.flatnonzero((band[k:] == band[:-k]) & (key[k:] == key[:-k]) & (root[k:] != root[:-k]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.zeros(len(near), np.int32)), band[near], key[near], np.minimum(ids[near], ids[near + k]),
                     np.maximum(ids[near], ids[near + k]), root[near]], names=columns)
            last = band[-reach:], key[-reach:], ids[-reach:], root[-reach:]
        if last is not None:
            band, key, ids, root = (x[-1:] for x in last)
            yield pa.RecordBatch.from_arrays([pa.array([2], pa.int32()), band, key, ids, ids, root], names=columns)

    found = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .select("band", "k0", "id", "root")
                    .mapInArrow(pair, "edge int, band int, k0 long, a long, b long, root long")
                    .withColumn("part", F.spark_partition_id()), "near-pairs")
    # Two rows for each task: the last of one meets the first of the next.
    follow = Window.orderBy("part", "edge")
    across = (found.filter("edge > 0").withColumn("then", F.lead(F.struct("band", "k0", "a", "root")).over(follow))
              .filter("edge = 2 and then.band = band and then.k0 = k0 and then.root != root")
              .select("band", "k0", F.least("a", "then.a").alias("a"), F.greatest("a", "then.a").alias("b")))
    return found.filter("edge = 0").select("band", "k0", "a", "b").union(across)


def of_like_size(pairs: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """The pairs that can be similar by the sizes or weights of their texts alone.

    Two texts never have more in common than the smaller one has, so this leaves out no similar
    pair, and the texts of the others need not be moved.  ``sizes`` has ``id``, ``size`` and ``weight``.
    """
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("weight").alias(f"weight_{side}")), side)
    near = [F.least(f"{x}_a", f"{x}_b") >= threshold * (1 - 1e-5) * F.greatest(f"{x}_a", f"{x}_b") for x in ("size", "weight")]
    return pairs.filter(near[0] | near[1]).select("a", "b")


def similar_pairs(pairs: DataFrame, docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The pairs whose texts have a weighted Jaccard similarity of ``threshold`` or more.

    Weights of shingles that a large group of copies shares are low, which lets its members'
    differences weigh more.  A pair whose plain Jaccard similarity reaches ``threshold`` passes too.
    ``docs`` has ``id`` and ``text``, one row for each id in the pairs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    joined = (pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
              .select("a", "b", "text_a", "text_b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text_a"):
            sides = []
            for column in ("text_a", "text_b"):
                row, code, times, _ = shingles(batch.column(column))
                weight = times * shared.value[(code % np.uint64(SLOTS)).astype(np.int64)].astype(np.float64)
                sides.append(((row.astype(np.uint64) << np.uint64(40)) | code, row, weight))
            (key_a, row_a, w_a), (key_b, row_b, w_b) = sides
            _, in_a, in_b = np.intersect1d(key_a, key_b, assume_unique=True, return_indices=True)
            n = batch.num_rows
            common = np.bincount(row_a[in_a], np.minimum(w_a[in_a], w_b[in_b]), n)
            total = np.bincount(row_a, w_a, n) + np.bincount(row_b, w_b, n) - common
            shared_n = np.bincount(row_a[in_a], minlength=n)
            all_n = np.bincount(row_a, minlength=n) + np.bincount(row_b, minlength=n) - shared_n
            kept = (common >= threshold * total * (1 - 1e-9)) | (shared_n >= threshold * all_n)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(
                pa.array(kept))

    return joined.mapInArrow(check, "a long, b long")


def rarest_shingles(docs: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """The rarest shingles of every text: ``code``, ``id``, ``root``, the text's ``size`` and ``weight``.

    ``left`` and ``rest`` are what size and weight are from that shingle on.

    All texts order their shingles alike, rarest first, and give those from which on the rest is
    still ``threshold`` of the text, by weight or by number.  Two texts that share none of them
    have less than ``threshold`` in common.  ``docs`` has ``id``, ``root`` and ``text``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(idf)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            row, code, times, _ = shingles(batch.column("text"))
            rarity = shared.value[(code % np.uint64(SLOTS)).astype(np.int64)].astype(np.float64)
            order = np.lexsort((code, -rarity, row))
            code, weight = code[order], (times * rarity)[order]
            size, total = np.bincount(row), np.bincount(row, weight)
            first = np.cumsum(size) - size
            before = np.cumsum(weight) - weight
            rest = total[row] - (before - before[first][row])
            left = size[row] - (np.arange(len(row)) - first[row])
            kept = (rest >= threshold * total[row] * (1 - 1e-6)) | (left >= threshold * size[row])
            at = row[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(code[kept].astype(np.int64)), batch.column("id").take(pa.array(at)),
                 batch.column("root").take(pa.array(at)), pa.array(size[at]), pa.array(total[at]),
                 pa.array(left[kept]), pa.array(rest[kept])],
                names=["code", "id", "root", "size", "weight", "left", "rest"])

    return docs.select("id", "root", "text").mapInArrow(
        run, "code long, id long, root long, size long, weight double, left long, rest double")


def sharing_pairs(rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a`` < ``b`` with different roots that share a shingle of ``rare`` and could be similar.

    The first shingle that two texts share has all they have in common at or after it, so what is
    left of each text there must be enough for ``threshold``.
    Shingles that only one group has are left out first.  The engine's skew handling of joins
    splits those that many texts share.
    """
    mixed = rare.groupBy("code").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    rare = written(rare.join(mixed.select("code"), "code", "left_semi"), "near-rare")
    other = rare.toDF("code", "id_b", "root_b", "size_b", "weight_b", "left_b", "rest_b")
    least = threshold / (1 + threshold) * (1 - 1e-6)
    near = [F.least(part, f"{part}_b") >= least * (F.col(whole) + F.col(f"{whole}_b"))
            for part, whole in (("left", "size"), ("rest", "weight"))]
    return (rare.join(other, "code").filter((F.col("root") < F.col("root_b")) & (near[0] | near[1]))
            .select(F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links lead to, for every id in ``links``.

    Each pass takes the smallest root among a node's neighbours, then that root's own root, so
    paths shorten by more than half.  Passes end when no root changes.
    """
    both = written(links.union(links.select("b", "a")).toDF("id", "other"), "near-links")
    roots = both.groupBy("id").agg(F.min("other").alias("other")).select("id", F.least("id", "other").alias("root"))
    roots = written(roots, "near-roots")
    while True:
        near = (both.join(roots.withColumnRenamed("id", "other"), "other")
                .groupBy("id").agg(F.min("root").alias("near")))
        moved = roots.join(near, "id").select("id", "root", F.least("root", "near").alias("near"))
        jump = moved.select(F.col("id").alias("near"), F.col("near").alias("far"))
        step = written(moved.join(jump, "near").select("id", F.least("near", "far").alias("new"),
                                                       (F.least("near", "far") != F.col("root")).alias("changed"))
                       , "near-roots")
        roots = step.select("id", F.col("new").alias("root"))
        if step.filter("changed").isEmpty():
            return roots


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with the ``root`` of each id, the id itself where it has no link."""
    return members.join(roots, "id", "left").select("band", "k0", "id", F.coalesce("root", "id").alias("root"))


def still_apart(members: DataFrame) -> DataFrame:
    """``id`` and ``root`` of the members of buckets of more than two that hold more than one root."""
    mixed = (members.groupBy("band", "k0").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .filter("n > 2 and low < high").select("band", "k0"))
    return members.join(mixed, ["band", "k0"], "left_semi").select("id", "root").distinct()


def linked_roots(distinct: DataFrame, texts: DataFrame, idf: np.ndarray, threshold: float) -> DataFrame:
    """``id`` and ``root`` of every document that is similar to another.

    The first pass pairs neighbours in the order of the further bands.  In the second, members of
    a bucket that are still in different groups meet up to ``REACH`` others on each side in a
    random order, so an outlier of a large group meets many of its members.  Last, members of
    buckets that still hold several groups are joined on their rarest shingles, which finds every
    link that is left among them.
    """
    first = neighbour_pairs(banded(distinct), "k1", "k2", "k3")
    members = written(first.select("band", "k0", F.explode(F.array("a", "b")).alias("id")).distinct(), "near-members")
    # Ids are hashed, so that texts need not be sorted.
    texts = written(texts.join(members.select("id").distinct().hint("shuffle_hash"), "id", "left_semi"), "near-texts")
    sizes = distinct.select("id", "size", "weight")
    tested = written(of_like_size(first.select("a", "b").distinct(), sizes, threshold), "near-first")
    links = written(similar_pairs(tested, texts, idf, threshold), "near-links")
    apart = with_roots(members, components(links)).withColumn("place", F.xxhash64("id"))
    second = written(of_like_size(neighbour_pairs(apart, "place", reach=REACH).select("a", "b").distinct(), sizes, threshold)
                     .join(tested, ["a", "b"], "left_anti"), "near-second")
    links = written(links.union(similar_pairs(second, texts, idf, threshold)), "near-links")
    roots = components(links)
    left = still_apart(with_roots(members, roots))
    rare = written(rarest_shingles(texts.join(left, "id"), idf, threshold), "near-rare")
    third = sharing_pairs(rare, threshold).join(tested.union(second), ["a", "b"], "left_anti")
    found = written(similar_pairs(third, texts, idf, threshold), "near-links")
    return roots if found.isEmpty() else components(links.union(found))


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id_col`` and ``class_id``, the smallest id of its group, for every row of ``docs``.

    Texts with the same words are copies and are compared once.  Null texts count as empty, and
    texts without words are copies of one another.  A document like no other is its own class.
    Rows without an id are their own class, null.  Repeated rows share their class.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    idf = shingle_weights(rows, "text")
    drawn = written(sketches(rows, idf, "doc", "text"), "near-sketches")
    keys = [f"b{b}" for b in range(BANDS)]
    distinct = written(drawn.filter("id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), *[F.min(k).alias(k) for k in ["size", "weight", *keys]]), "near-distinct")
    roots = linked_roots(distinct, rows.filter("doc is not null").select(F.col("doc").alias("id"), "text"),
                         idf, threshold)
    classes = (distinct.select("digest", "id").join(roots, "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id")))
    # Hot digests (many copies of one text) are split by the engine's skew handling of joins.
    return (drawn.select("id", "digest").join(classes, "digest", "left")
            .select(F.col("id").alias(id_col), F.when(F.col("id").isNotNull(), F.col("class_id")).alias("class_id")))


def first_of_each_group(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows without an id are kept.  Of rows that repeat an id, one stays.
    """
    chosen = near_duplicate_groups(docs, threshold).filter("doc_id = class_id").select("doc_id").distinct()
    place = fresh_name(docs, "place")
    one = (docs.join(chosen, "doc_id")
           .withColumn(place, F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id")))
           .filter(F.col(place) == 1).select(*docs.columns))
    return one.unionByName(docs.filter("doc_id is null"))
