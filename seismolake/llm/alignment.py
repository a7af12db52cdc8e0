"""Aligning the tokens of two tokenizers over the same text.

Both token lists of a text are followed by the bytes they cover.  Wherever a token of each ends at
the same byte, the text is cut, and the tokens between two cuts form a group: they cover the same
bytes.  Every pair of tokens in a group is linked.  How many documents hold a pair tells which
links are typical of the whole collection.
"""

from __future__ import annotations

import functools
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.arrays import counted, with_columns, written
from seismolake.llm.byte_pairs import encoding
from seismolake.llm.pieces import MARKER, processor, text_ids

ID_BITS = 20                # a pair holds the first tokenizer's id above these bits, the other's below
BLOCK_LINKS = 1 << 18       # links of small groups expanded at once
BATCH_BYTES = 1 << 17       # text aligned at once; a text can have a hundred times as many links as bytes
SMALL_GROUP = 1024          # links of larger groups are counted by distinct ids instead of expanded


def groups_of(a_ends: list[int], b_ends: list[int]) -> tuple[list[int], list[int]]:
    """Up to which token of either list each group goes, from the bytes at which the tokens end."""
    a_at, b_at = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    shared = sorted(a_at.keys() & b_at.keys())
    return [a_at[end] for end in shared], [b_at[end] for end in shared]


def batch_groups(a_size: np.ndarray, b_size: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``groups_of`` each text, as places among the tokens of all texts, and the groups up to each text's end."""
    a_ends, b_ends = np.cumsum(a_size).tolist(), np.cumsum(b_size).tolist()
    found = [groups_of(a_ends[a:a_next], b_ends[b:b_next]) for a, a_next, b, b_next in
             zip(a_bounds, a_bounds[1:], b_bounds, b_bounds[1:], strict=False)]
    sizes = np.array([len(x) for x, _ in found], np.int64)
    a_to, b_to = (np.fromiter(chain.from_iterable(x[side] for x in found), np.int64, sizes.sum()) for side in (0, 1))
    return a_to + np.repeat(a_bounds[:-1], sizes), b_to + np.repeat(b_bounds[:-1], sizes), np.cumsum(sizes)


def linked_pairs(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray, text: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of ids that a text links, under the text's number in the bits above it, and how often it does.

    ``a_to`` and ``b_to`` say where each group ends, and ``text`` whose it is.  Keys are sorted.
    """
    a_from, b_from = (np.concatenate([[0], x[:-1]]) for x in (a_to, b_to))
    a_size, b_size = a_to - a_from, b_to - b_from
    keys, times = [], []
    small = np.where(a_size * b_size <= SMALL_GROUP, a_size * b_size, 0)
    links = np.cumsum(small)
    cuts = np.searchsorted(links, np.arange(0, links[-1] if len(links) else 0, BLOCK_LINKS), "right")
    for low, high in zip(cuts, [*cuts[1:], len(small)], strict=False):
        size = small[low:high]
        group = np.repeat(np.arange(low, high), size)
        left, right = np.divmod(np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size), b_size[group])
        key, n = counted(text[group] << 2 * ID_BITS | a[a_from[group] + left] << ID_BITS | b[b_from[group] + right])
        keys.append(key)
        times.append(n)
    for g in np.flatnonzero(a_size * b_size > SMALL_GROUP):
        (x, n), (y, m) = counted(a[a_from[g]:a_to[g]]), counted(b[b_from[g]:b_to[g]])
        keys.append(((text[g] << 2 * ID_BITS | x << ID_BITS)[:, None] | y).ravel())
        times.append(np.outer(n, m).ravel())
    if len(keys) < 2:
        return (keys[0], times[0]) if keys else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    key, n = np.concatenate(keys), np.concatenate(times)
    keys.clear()
    times.clear()
    order = np.argsort(key)
    key, n = key[order], n[order]
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[new], np.add.reduceat(n, new)


def groups_text(a: np.ndarray, b: np.ndarray, a_to: np.ndarray, b_to: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``; ``ends`` counts the groups up to each text's end."""
    order = np.argsort(np.concatenate([np.searchsorted(a_to, np.arange(len(a)), "right") * 2,
                                       np.searchsorted(b_to, np.arange(len(b)), "right") * 2 + 1]), kind="stable")
    after = np.zeros(len(a) + len(b), np.int64)
    after[a_to + np.concatenate([[0], b_to[:-1]]) - 1], after[a_to + b_to - 1] = 1, 2
    after[(a_to + b_to)[ends[ends > 0] - 1] - 1] = 3
    marks = pa.array([",", "|", ";", ""], pa.large_string()).take(pa.array(after))
    ids = pa.array(np.concatenate([a, b])[order]).cast(pa.large_string())
    tokens = pc.binary_join_element_wise(ids, marks, pa.scalar("", pa.large_string()))
    starts = np.frombuffer(tokens.buffers()[1], np.int64)
    tokens_to = np.concatenate([[0], a_to + b_to])[np.concatenate([[0], ends])]
    return pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(starts[tokens_to]), tokens.buffers()[2]])


@functools.cache
def _sizes(ranks: bytes, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that each id of either tokenizer stands for; a marker is a space."""
    first, second = encoding(ranks), processor(model)
    return (np.array([len(first.decode_single_token_bytes(i)) for i in range(first.n_vocab - 1)]),
            np.array([1 if second.is_byte(i) else len(second.id_to_piece(i).replace(MARKER, " ").encode())
                      for i in range(second.vocab_size())]))


FIELDS = {"a_ids": "array<int>", "b_ids": "array<int>", "groups": "string", "n_groups": "long",
          "pairs": "array<long>", "times": "array<long>"}


def align_texts(texts: pa.Array, ranks: bytes, model: bytes) -> list[pa.Array]:
    """The columns ``FIELDS`` of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    # The second tokenizer gives back a marker in a text as a space; all other bytes come back as they are.
    texts = pc.if_else(pc.match_substring(texts, MARKER), pa.scalar("", pa.large_string()), texts)
    encode = encoding(ranks).encode_ordinary
    a_lists = [encode(f" {text}") if text else [] for text in texts.to_pylist()]
    a_bounds = np.concatenate([[0], np.cumsum([len(x) for x in a_lists], dtype=np.int64)])
    a = np.fromiter(chain.from_iterable(a_lists), np.int64, a_bounds[-1])
    b, b_bounds = text_ids(texts, model)
    b = b.astype(np.int64)
    a_size, b_size = _sizes(ranks, model)
    a_to, b_to, ends = batch_groups(a_size[a], b_size[b], a_bounds, b_bounds)
    pair, times = linked_pairs(a, b, a_to, b_to, np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)))
    lists = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) << 2 * ID_BITS), pa.int32())
    pair &= (1 << 2 * ID_BITS) - 1
    return [pa.ListArray.from_arrays(pa.array(a_bounds, pa.int32()), pa.array(a, pa.int32())),
            pa.ListArray.from_arrays(pa.array(b_bounds, pa.int32()), pa.array(b, pa.int32())),
            groups_text(a, b, a_to, b_to, ends).cast(pa.string()), pa.array(np.diff(ends, prepend=0)),
            pa.ListArray.from_arrays(lists, pa.array(pair)), pa.ListArray.from_arrays(lists, pa.array(times))]


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with both id lists of each whole text, their groups, and the linked id pairs.

    A text is read with a space before it, by the byte-pair file ``ranks`` (the first tokenizer)
    and the SentencePiece model ``model``, which puts that space itself.  ``groups`` lists ids as
    ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has each linked pair of ids once, ``times`` how often it is
    linked in the text.  Null and empty texts have no tokens, nor has a text whose bytes one of
    the tokenizers does not give back.  Rows stay where they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))
    return with_columns(docs, text_col, FIELDS, lambda batch: align_texts(batch.column(text_col), *shared.value),
                        BATCH_BYTES)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, the number of ``docs`` that link it, and whether that is the ``best`` of its first id."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    first = Window.partitionBy(F.shiftright("pair", ID_BITS))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(first))


def score_links(aligned: DataFrame, row: str) -> DataFrame:
    """``aligned`` with the number of its links, of those that are the best of their first id, and the sum of all counts.

    ``aligned`` must be stored, since it is read three times, and ``row`` must tell its rows apart.
    The table of pairs is stored too, so that the engine knows its size and broadcasts it only
    while it is small.  Beyond that, links are shuffled on their pair.
    """
    table = written(pair_counts(aligned), "token-pairs")
    links = aligned.select(row, F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = links.join(table, "pair").groupBy(row).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return aligned.join(sums, row, "left").fillna(0, ["n_links", "n_best", "count_sum"])
