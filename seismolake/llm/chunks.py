"""Texts cut into words with their leading spaces, each distinct one segmented once.

No token of the byte-pair vocabularies used here holds a space after another character, and none
of their split patterns looks past one.  So a text can be cut before every space that follows a
character other than white space, and the ids of the parts, joined in order, are those of the
whole text.  Words repeat, so a task keeps a table of the distinct parts it has met and segments
each of them once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
# Bytes that can end a character that is surely not white space.  Bytes above 127 that also end a
# white-space character are left out: the text is then cut in fewer places, with equal results.
_INK = np.zeros(256, bool)
_INK[0x21:0x7F] = True
_INK[0x80:] = True
_INK[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False

# A table is started anew beyond these numbers of distinct parts and of bytes in them.
TABLE_PARTS = 1 << 16
TABLE_BYTES = 1 << 23


def parts_of(texts: pa.Array, lead: bool) -> tuple[pa.Array, np.ndarray]:
    """All parts of ``texts`` in order, and where each text's parts begin and end among them.

    ``lead`` puts a space before every text that is not empty.  Null texts count as empty, and
    empty texts have no parts.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if lead:
        none, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.empty(0, np.uint8)
    bounds = bounds - bounds[0]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:-1] = (raw[1:] == SPACE) & _INK[raw[:-1]] if len(raw) else False
    cut[bounds] = True
    cuts = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1,
                                  [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)])
    return parts, np.searchsorted(cuts, bounds)


class Ragged:
    """Arrays of different lengths, stored end to end.  Bytes are handed in as ``bytes``, numbers as lists."""

    def __init__(self, dtype: type):
        self.flat = np.empty(1 << 16, dtype)
        self.first = np.zeros(1 << 12, np.int64)
        self.rows = 0

    def extend(self, arrays: Sequence) -> None:
        sizes = np.fromiter(map(len, arrays), np.int64, len(arrays))
        end = self.first[self.rows]
        self.flat = _room(self.flat, end + sizes.sum())
        self.first = _room(self.first, self.rows + len(arrays) + 1)
        self.first[self.rows + 1:self.rows + len(arrays) + 1] = end + np.cumsum(sizes)
        self.flat[end:end + sizes.sum()] = (
            np.frombuffer(b"".join(arrays), np.uint8) if self.flat.dtype == np.uint8
            else np.fromiter(chain.from_iterable(arrays), self.flat.dtype, sizes.sum()))
        self.rows += len(arrays)

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays at ``places`` end to end, and the bounds of each among them."""
        sizes = self.first[places + 1] - self.first[places]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        return self.flat[np.repeat(self.first[places] - bounds[:-1], sizes) + np.arange(bounds[-1])], bounds


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """``array``, made longer if it has fewer than ``size`` places."""
    return array if size <= len(array) else np.concatenate([array, np.empty(max(size, 2 * len(array)) - len(array),
                                                                              array.dtype)])


class PartTable:
    """What ``segment`` gives for each distinct part, one ragged column for each type in ``dtypes``.

    ``segment`` takes a list of parts that are new and returns a list of arrays for each column.
    """

    def __init__(self, segment: Callable[[list[str]], Sequence[list]], dtypes: Sequence[type]):
        self._segment, self._dtypes = segment, dtypes
        self._clear()

    def _clear(self) -> None:
        self._places: dict[str, int] = {}
        self._bytes = 0
        self.columns = [Ragged(dtype) for dtype in self._dtypes]

    def places(self, parts: pa.Array) -> np.ndarray:
        """Where in ``columns`` each of ``parts`` stands.  Places hold until the next call."""
        if len(self._places) > TABLE_PARTS or self._bytes > TABLE_BYTES:
            self._clear()
        coded = parts.dictionary_encode()
        known = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter((self._places.get(x, -1) for x in known), np.int64, len(known))
        fresh = np.flatnonzero(at < 0)
        if len(fresh):
            new = [known[i] for i in fresh]
            for column, arrays in zip(self.columns, self._segment(new), strict=True):
                column.extend(arrays)
            at[fresh] = np.arange(len(self._places), len(self._places) + len(new))
            self._places.update(zip(new, at[fresh].tolist(), strict=True))
            self._bytes += sum(map(len, new))
        return at[coded.indices.to_numpy(zero_copy_only=False)]
