"""Vectorised access to the words of an Arrow text column, and small DataFrame helpers.

Texts are read as the UTF-8 bytes that Arrow already holds.  Word bounds and word hashes of a
whole batch come from a few numpy passes over those bytes, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from seismolake.session import run_dir

# Bytes of text handled at once inside a task; a longer single text is handled alone.  Arrays of
# this many 64-bit values stay near the processor's caches.
BATCH_BYTES = 1 << 19
BLOCK = 1 << 13            # numbers of a table summed in one group

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def spaced_words() -> np.ndarray:
    """Byte table of words ``[^\\x20\\x09-\\x0D]+``: 0 separates, other bytes stand for themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    table[0] = 1    # a zero byte belongs to a word
    return table


def plain_words() -> np.ndarray:
    """Byte table of lower-cased words of ASCII letters, digits and all non-ASCII characters."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[:128][[not chr(c).isalnum() for c in range(128)]] = 0
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; by sorting, which is several times faster than hashing here."""
    values = np.sort(values, axis=None)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[:len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** k`` modulo 2**64 for k below ``n``, kept and grown between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(2 * n, BATCH_BYTES), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


class Texts:
    """The bytes of a text array, with hashes of any byte range of any row."""

    def __init__(self, texts: pa.Array, table: np.ndarray):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        self.raw = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data
                    else np.empty(0, np.uint8))
        self.bounds = offsets - offsets[0]
        self.rows = len(texts)
        self.bytes = table[self.raw]
        self._sums: np.ndarray | None = None

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each row has."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, start and end byte of every word, in order."""
        inside = self.bytes != 0
        first = np.zeros(len(inside) + 1, bool)
        first[self.bounds] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:-1]
        start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return np.searchsorted(self.bounds, start, side="right") - 1, start, end

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal ranges have equal hashes wherever they lie."""
        if self._sums is None:
            self._sums = np.zeros(len(self.bytes) + 1, np.uint64)
            terms = self._sums[1:]
            np.add(self.bytes, np.uint64(1), out=terms)
            terms *= powers(_BASE, len(self.bytes))
            np.cumsum(terms, out=terms)
        inverse = powers(_INVERSE, len(self.bytes) + 1)
        return mix((self._sums[end] - self._sums[start]) * inverse[start]
                   + (end - start).astype(np.uint64))

    def forget_hashes(self) -> None:
        """Free the sums that ``hashes`` keeps, eight bytes for each byte of text."""
        self._sums = None


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes in each; no row is left out."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(low, high - low)


def hashed_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word of many texts, read in parts of ``BATCH_BYTES``."""
    rows, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for batch in by_size(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
        t = Texts(batch.column("text"), table)
        row, start, end = t.words()
        rows.append(row + at)
        hashes.append(t.hashes(start, end))
        at += t.rows
    return np.concatenate(rows), np.concatenate(hashes)


def with_columns(docs: DataFrame, text_col: str, fields: dict[str, str],
                 compute: Callable[[pa.RecordBatch], list], batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """``docs`` with the columns ``fields`` (name to SQL type) that ``compute`` makes per batch of about ``batch_bytes``.

    Rows stay where they are: nothing is shuffled.  A column of ``docs`` that has one of the
    new names is replaced.
    """
    kept = docs.drop(*fields)
    schema = T.StructType(kept.schema.fields
                          + T.StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in fields.items())).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, text_col, batch_bytes):
            made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=names)

    return kept.mapInArrow(run, schema)


def summed_tables(docs: DataFrame, text_col: str, tally: Callable[[pa.Array], np.ndarray], size: int
                  ) -> tuple[np.ndarray, int]:
    """The sum of the ``size`` numbers that ``tally`` gives for every batch of texts, and the number of rows.

    Each task sums its own documents and sends one table in blocks, so both the shuffle and the
    result are bounded, whatever the collection holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, rows = np.zeros(-(-size // BLOCK) * BLOCK, np.int64), 0
        for batch in by_size(batches, text_col):
            sums[:size] += tally(batch.column(text_col))
            rows += batch.num_rows
        if rows:
            blocks = sums.reshape(-1, BLOCK)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(blocks)), pa.int32()), pa.array([rows] * len(blocks), pa.int64()),
                 pa.array([b.tobytes() for b in blocks], pa.binary())], names=["block", "docs", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_py(), np.int64)
        return pa.table({"block": table.column("block")[:1],
                         "docs": pa.array([sum(table.column("docs").to_pylist())], pa.int64()),
                         "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, docs long, counts binary"
    found = docs.select(text_col).mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect()
    sums, rows = np.zeros((-(-size // BLOCK), BLOCK), np.int64), 0
    for row in found:
        sums[row["block"]] = np.frombuffer(row["counts"], np.int64)
        rows = row["docs"]
    return sums.ravel()[:size], rows


def fresh_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read back.

    Cuts the lineage: a lost executor re-reads files instead of repeating the work.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
