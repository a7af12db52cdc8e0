"""Packing documents into training sequences, filled with lexically related documents.

Words are counted over all documents.  Documents are sorted by their strongest words and cut into
shards of bounded size, so related ones lie in one shard however many there are.  Each shard has a
BM25 inverted index over its documents.  A sequence starts with a seed, and the index returns the seed's closest unused
neighbours, which fill the sequence one after another.  A document that does not fit is cut, and
its rest seeds the next sequence, so only a shard's last sequence can have room left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.arrays import Texts, by_size, counted, distinct, hashed_words, plain_words, summed_tables, with_columns, written
from seismolake.llm.byte_pairs import encode_texts

SHARD_ROWS = 2000
SHARD_BYTES = 1 << 25       # texts that one index holds at most, or a single longer text
SLOTS = 1 << 20             # hashed document frequencies
PIECE_ROWS = 4096           # pieces handed on at once
FIRST = 24                  # neighbours of a seed that are ordered at once
K1, B = 1.2, 0.75

_TABLE = plain_words()


class WordCounts(NamedTuple):
    """How many documents hold the words of each hash slot, the number of documents and of all words."""

    slots: np.ndarray
    docs: int
    words: int

    def frequency(self, word: np.ndarray) -> np.ndarray:
        return self.slots[(word % np.uint64(SLOTS)).astype(np.int64)]

    def weights(self, df: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """BM25 weights of words that occur ``times`` in documents of ``size`` words."""
        norm = K1 * (1 - B + B * size * self.docs / max(self.words, 1))
        return np.log1p(np.maximum(self.docs - df + 0.5, 0.5) / (df + 0.5)) * times * (K1 + 1) / (times + norm)


def count_words(docs: DataFrame) -> WordCounts:
    """Word counts over all of ``docs``."""
    def tally(texts: pa.Array) -> np.ndarray:
        t = Texts(texts, _TABLE)
        row, start, end = t.words()
        slot = (t.hashes(start, end) % np.uint64(SLOTS)).astype(np.int64)
        # One number more than there are slots: all words.
        return np.append(np.bincount(distinct(row * SLOTS + slot) % SLOTS, minlength=SLOTS), len(row))

    sums, rows = summed_tables(docs, "text", tally, SLOTS + 1)
    return WordCounts(sums[:-1], rows, int(sums[-1]))


def near_together(docs: DataFrame, counts: WordCounts, shards: int) -> DataFrame:
    """``doc_id``, ``text`` and ``shard``: documents in as many partitions, related ones together.

    The order is that of a document's two strongest words among those that fill a good part of a
    shard, then of its strongest rarer word that others have too.
    """
    if shards == 1:
        return docs.select("doc_id", "text").repartition(1).withColumn("shard", F.lit(0).cast("long"))
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def strongest(batch: pa.RecordBatch) -> list:
        t = Texts(batch.column("text"), _TABLE)
        row, start, end = t.words()
        word = t.hashes(start, end)
        # By text, then by 44 bits of the word's hash.
        order = np.argsort((row.astype(np.uint64) << np.uint64(44)) | (word >> np.uint64(20)))
        row, word = row[order], word[order]
        new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])])[:len(row)])
        times, size = np.diff(np.append(new, len(row))), np.bincount(row, minlength=t.rows)
        row, word = row[new], word[new]
        df = shared.value.frequency(word)
        weight = shared.value.weights(df, times, size[row])
        keys = np.zeros((3, t.rows), np.int64)
        for common, first in ((True, 0), (False, 2)):
            at = np.flatnonzero(df >= SHARD_ROWS // 4 if common else (df > 1) & (df < SHARD_ROWS // 4))
            for k in range(2 if common else 1):
                starts = np.flatnonzero(np.concatenate([[True], row[at][1:] != row[at][:-1]])[:len(at)])
                if not len(starts):
                    break
                top = np.repeat(np.maximum.reduceat(weight[at], starts), np.diff(np.append(starts, len(at))))
                # The first of equals: a later assignment to the same text wins, so they go backwards.
                best = at[weight[at] == top][::-1]
                chosen = np.full(t.rows, -1)
                chosen[row[best]] = best
                found = chosen[chosen >= 0]
                keys[first + k, row[found]] = word[found].view(np.int64)
                at = at[chosen[row[at]] != at]
        return list(keys)

    # Written once: the range sort reads its input twice.
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("place"))
    keyed = written(with_columns(rows, "text", {f"key{k}": "long" for k in range(3)}, strongest),
                    "packing-keys")
    return (keyed.repartitionByRange(shards, "key0", "key1", "key2", F.xxhash64("doc_id", "place"))
            .select("doc_id", "text", F.spark_partition_id().cast("long").alias("shard")))


class Index:
    """BM25 over a few thousand texts: postings sorted by term, weights computed once."""

    def __init__(self, texts: pa.Array, counts: WordCounts):
        row, word = hashed_words(texts, _TABLE)
        self.docs = len(texts)
        # Terms are numbered by hash; only the distinct ones are sorted.
        found = pa.array(word).dictionary_encode()
        words = found.dictionary.to_numpy()
        order = np.argsort(words)
        words, number = words[order], np.empty(len(words), np.int64)
        number[order] = np.arange(len(words))
        pair, times = counted(number[found.indices.to_numpy()] * self.docs + row)
        term, doc = np.divmod(pair, max(self.docs, 1))
        df = np.bincount(term)
        size = np.bincount(row, minlength=self.docs)
        # Words of one document alone find no neighbour.
        shared = df[term] > 1
        self.term, self.doc = term[shared], doc[shared]
        self.weight = counts.weights(counts.frequency(words)[term], times, size[doc])[shared]
        self.first = np.searchsorted(self.term, np.arange(len(df) + 1))
        # Positions of 16 bits, enough for most shards, are sorted many times faster.
        self.by_doc = np.argsort(self.doc.astype(np.min_scalar_type(self.docs)), kind="stable")
        self.doc_first = np.searchsorted(self.doc[self.by_doc], np.arange(self.docs + 1))
        # Words that many documents hold have a row of weights each, which is faster to add up.
        common = np.flatnonzero(df > max(self.docs // 8, 1))
        self.row_of = np.full(len(df), -1)
        self.row_of[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.docs), np.float32)
        at = self.row_of[self.term]
        self.rows[at[at >= 0], self.doc[at >= 0]] = self.weight[at >= 0]

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """The ``unused`` documents that share words with ``seed``, best first; ties in order of position."""
        own = self.by_doc[self.doc_first[seed]:self.doc_first[seed + 1]]
        terms = self.term[own]
        at = self.row_of[terms]
        scores = self.rows[at[at >= 0]].sum(0, dtype=np.float32)
        terms = terms[at < 0]
        sizes = self.first[terms + 1] - self.first[terms]
        places = np.repeat(self.first[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = scores + np.bincount(self.doc[places], self.weight[places], self.docs)
        found = np.flatnonzero((scores > 0) & unused)
        worst = -scores[found]
        # A window takes few documents: the rest are put in order only once the first are used up.
        last = np.partition(worst, FIRST)[FIRST] if len(worst) > FIRST else np.inf
        for part in (worst <= last, worst > last):
            yield from found[part][np.argsort(worst[part], kind="stable")].tolist()


def fill_sequences(sizes: list[int], window: int, neighbours: Callable[[int, np.ndarray], Iterator[int]]
                   ) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    unused = np.ones(len(sizes), bool)
    following = iter(range(len(sizes)))
    sequence, offset = 0, 0
    ranked: Iterator[int] | None = None
    seed = current = next(following, None)
    while current is not None:
        unused[current] = False
        start = 0
        while start < sizes[current]:
            length = min(window - offset, sizes[current] - start)
            yield current, start, length, sequence, offset
            start, offset = start + length, offset + length
            if offset == window:
                # What is left of this document, or else the next one, seeds the next sequence.
                sequence, offset, ranked = sequence + 1, 0, None
                seed = current if start < sizes[current] else None
        if ranked is None and seed is not None:
            ranked = neighbours(seed, unused)
        current = next((d for d in ranked or () if unused[d]), None)
        if current is None:
            current = next((d for d in following if unused[d]), None)
        if seed is None:
            seed = current


def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """All rows of ``batches`` in tables of about ``SHARD_BYTES`` of text, or of one longer text."""
    held, size = [], 0
    for batch in by_size(batches, "text"):
        if size and size + batch.column("text").nbytes > SHARD_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        held.append(batch)
        size += batch.column("text").nbytes
    if held:
        yield pa.Table.from_batches(held)


def pack_documents(docs: DataFrame, ranks: bytes, window: int = 2048, end_id: int = 1,
                   special: dict[str, int] | None = None) -> DataFrame:
    """Pieces of token sequences of at most ``window`` ids that hold all of ``docs``.

    ``ranks`` is the content of a byte-pair rank file, and ``special`` gives the strings that are
    one id of their own wherever they stand in a text.  Each document's ids are followed by
    ``end_id``, so null and empty texts have one id.  A row holds ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.  Repeated rows are packed as often as they occur.
    """
    counts = count_words(docs)
    shards = max(1, -(-counts.docs // SHARD_ROWS))
    shared = docs.sparkSession.sparkContext.broadcast((ranks, tuple((special or {}).items()), counts))
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, special, counts = shared.value
        begun = 0
        for table in loads(batches):
            table = table.sort_by("doc_id").combine_chunks()
            texts = table.column("text").cast(pa.large_string()).combine_chunks()
            ids = encode_texts(texts, ranks, special, end_id)
            pieces = list(fill_sequences([len(x) for x in ids], window, Index(texts, counts).neighbours))
            first = (table.column("shard")[0].as_py() << 32) + begun
            begun += pieces[-1][3] + 1
            yield from piece_rows(table.column("doc_id"), ids, pieces, first)

    def piece_rows(docs: pa.ChunkedArray, ids: list[np.ndarray], pieces: list[tuple], first: int
                   ) -> Iterator[pa.RecordBatch]:
        for low in range(0, len(pieces), PIECE_ROWS):
            part = pieces[low:low + PIECE_ROWS]
            doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*part, strict=True))
            yield pa.RecordBatch.from_arrays([
                docs.take(pa.array(doc)).combine_chunks(), pa.array(start), pa.array(length),
                pa.array([ids[d][s:s + n].tobytes() for d, s, n, _, _ in part], pa.binary()),
                pa.array([len(ids[d]) for d in doc], pa.int64()), pa.array(sequence + first), pa.array(offset)],
                names=names)

    return near_together(docs, counts, shards).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
