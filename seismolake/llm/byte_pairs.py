"""Byte-pair encoding from a rank file."""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from seismolake.llm.arrays import Texts, by_size

# Splits a text into the pieces within which byte pairs are merged.
PIECES = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
PART_BYTES = 1 << 23        # texts whose words are looked up together; a longer single text is alone

# White space, and bytes that never begin a white-space character.
_SPACE, _OTHER = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = _SPACE
_KINDS[0x21:0x7F] = _KINDS[0xC3:0xF5] = _OTHER
_KINDS[0xE1:0xE4] = 0       # they begin some white space, such as the wide spaces, too


@functools.cache
def _pairs(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}


@functools.cache
def _lengths(ranks: bytes) -> np.ndarray:
    """How many bytes each id stands for."""
    pairs = _pairs(ranks)
    lengths = np.zeros(max(pairs.values()) + 1, np.int64)
    lengths[list(pairs.values())] = [len(piece) for piece in pairs]
    return lengths


@functools.cache
def encoding(ranks: bytes, special: tuple[tuple[str, int], ...] = ()) -> tiktoken.Encoding:
    """The encoder of a rank file's content; ``special`` has strings that can be one id of their own."""
    pairs = _pairs(ranks)
    # With no special token at all, the search for one stops at every character.  This one is never
    # allowed, so a text that holds it is read like any other.
    known = dict(special) or {"<end of text>": max(pairs.values()) + 1}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=pairs, special_tokens=known)


def encode_texts(texts: pa.Array, ranks: bytes, special: tuple[tuple[str, int], ...], end_id: int) -> list[np.ndarray]:
    """The ids of every text, followed by ``end_id``; a null text has that one alone.

    Words that the texts share are encoded once.  Texts that hold a special string or do not begin
    with a letter or a visible ASCII character are encoded one by one.
    """
    encode, allowed = encoding(ranks, special).encode_to_numpy, {token for token, _ in special}
    found = []
    for batch in by_size(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text", PART_BYTES):
        part = batch.column("text").cast(pa.large_string()).fill_null("")
        alone = pc.invert(pc.match_substring_regex(part, r"^[!-~\pL]"))
        for token in allowed:
            alone = pc.or_(alone, pc.match_substring(part, token))
        others = iter(part.filter(alone).to_pylist())
        together = iter(_encode_words(part.filter(pc.invert(alone)), ranks, special, end_id))
        found += [np.append(encode(next(others), allowed_special=allowed, disallowed_special=()), end_id).astype("<u4")
                  if a else next(together) for a in alone.to_pylist()]
    return found


def _encode_words(texts: pa.Array, ranks: bytes, special: tuple[tuple[str, int], ...], end_id: int) -> list[np.ndarray]:
    """``encode_texts`` for texts without special strings that begin with no white space.

    The last white space before a word always begins a new piece, so ids on both sides of that place
    do not depend on each other.  Texts are cut there, and the distinct parts are encoded as one text.
    """
    if not len(texts):
        return []
    # A line feed before each text is a piece of its own, and its id gives way to the end of the text before.
    line_feed, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    t = Texts(pc.binary_join_element_wise(line_feed, texts, nothing), _KINDS)
    cut = np.append((t.bytes[:-1] == _SPACE) & (t.bytes[1:] == _OTHER), [False, True])
    cut[t.bounds] = True
    cuts = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(t.raw)]
                                  ).dictionary_encode()
    words = Texts(parts.dictionary, _KINDS)
    ids = encoding(ranks, special).encode_to_numpy(words.raw.tobytes().decode(), allowed_special=set(),
                                                   disallowed_special=())
    first = np.searchsorted(np.cumsum(_lengths(ranks)[ids]), words.bounds, side="right")
    part = parts.indices.to_numpy()
    sizes = np.diff(first)[part]
    at = np.cumsum(sizes) - sizes
    joined = np.append(ids[np.repeat(first[part] - at, sizes) + np.arange(sizes.sum())], end_id).astype("<u4")
    starts = at[np.searchsorted(cuts, t.bounds[:-1])]
    joined[starts] = end_id
    return [joined[low + 1:high + 1] for low, high in zip(starts, [*starts[1:], len(joined) - 1], strict=True)]
