"""SentencePiece encoding and decoding from a table of distinct marked words.

A piece of the vocabulary never goes on past a white-space marker that follows another character.
So each distinct word, with the markers before it, is segmented once, and the ids of a text are
those of its words joined in order.  Each task keeps its own table: one for the whole collection
would grow with it.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from seismolake.llm.arrays import with_columns
from seismolake.llm.chunks import PartTable, parts_of

MARKER = "▁"


@functools.cache
def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    """The tokenizer of a model file's content, checked for what the table relies on."""
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [found.id_to_piece(i) for i in range(found.vocab_size())]
    if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        raise ValueError("this vocabulary has pieces that go on past a white-space marker")
    if found.normalize(" a  Ａ\n") != f"{MARKER}{MARKER}a{MARKER}{MARKER}Ａ\n":
        raise ValueError("this model changes texts in other ways than by marking their spaces")
    return found


def word_ids(known: sentencepiece.SentencePieceProcessor, words: list[str]) -> list[list[int]]:
    """Ids of words that begin with a space; the library puts that first marker back itself."""
    alone = [known.piece_to_id(MARKER)]
    return [ids or alone for ids in known.encode([word[1:] for word in words], num_threads=1)]


@functools.cache
def _table(model: bytes, decoded: bool = True) -> PartTable:
    """The ids of each distinct word and, if ``decoded``, the text that they decode to."""
    known = processor(model)

    def segment(words: list[str]) -> list[list]:
        ids = word_ids(known, words)
        return [ids, [f" {text}".encode() for text in known.decode(ids)]] if decoded else [ids]

    return PartTable(segment, (np.int32, np.uint8)[:1 + decoded])


def text_ids(texts: pa.Array, model: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the bounds of each text's among them."""
    table = _table(model, decoded=False)
    parts, first = parts_of(texts, lead=True)
    places = table.places(parts)        # this can start new columns
    ids, bounds = table.columns[0].take(places)
    return ids, bounds[first]


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids",
                  decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each whole text and the text that these ids decode to.

    ``model`` is the content of a SentencePiece model file.  Ids are those of the library without
    begin or end ids.  Null and empty texts have no ids and decode to an empty text.  Rows stay
    where they are, so repeated rows get equal results; columns with the new names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        table = _table(shared.value)
        # A marker in a text is read as a space.
        texts = pc.replace_substring(batch.column(text_col).cast(pa.large_string()), MARKER, " ")
        parts, first = parts_of(texts, lead=True)
        places = table.places(parts)
        ids, bounds = table.columns[0].take(places)
        decoded, ends = table.columns[1].take(places)
        decoded = pa.Array.from_buffers(pa.large_string(), len(texts), [
            None, pa.py_buffer(ends[first].astype(np.int64)), pa.py_buffer(decoded)])
        return [pa.ListArray.from_arrays(pa.array(bounds[first], pa.int32()), pa.array(ids)),
                # The first marker stands for no space of the text.
                pc.utf8_slice_codeunits(decoded, 1).cast(pa.string())]

    return with_columns(docs, text_col, {ids_col: "array<int>", decoded_col: "string"}, compute)
