"""Repetition rules from a suffix array over each document's words.

The suffix array of a text orders all its word suffixes, so repeated passages stand side by side.
The longest common prefix of neighbours gives, for every word, the longest passage that starts
there and occurs again: the value of the deepest common-prefix interval that holds the suffix.
The union of those passages is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.arrays import Texts, mix, spaced_words, with_columns

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "covered_words": "long", "longest_repeat": "long"}


def longest_repeats(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word, the length in words of the longest passage from there that its row repeats.

    ``row`` is the row of each word, ascending.  Suffixes are ranked by prefix doubling, and
    only groups that are still tied are sorted again.  The common prefix of neighbours is found
    from the ranks of each doubling, longest step first.
    """
    n = len(word)
    if n == 0:
        return np.zeros(0, np.int64)
    key = mix(word ^ mix(row.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    rank = np.zeros(n + 1, np.int64)       # the last entry is the empty suffix
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    row_end = np.searchsorted(row, row, side="right")
    tied = np.flatnonzero(~new)            # places in the order that tie with the place before
    levels = []
    while len(tied):
        levels.append((rank.copy(), tied))
        ahead_by = 1 << (len(levels) - 1)
        in_group = np.zeros(n, bool)
        in_group[tied] = True
        in_group[tied - 1] = True
        places = np.flatnonzero(in_group)
        index = order[places]
        ahead = index + ahead_by
        pair = rank[index] * (n + 1) + rank[np.where(ahead < row_end[index], ahead, n)]
        again = np.argsort(pair)
        index, pair = index[again], pair[again]
        order[places] = index
        new = np.concatenate([[True], np.diff(pair) != 0])
        rank[index] = np.maximum.accumulate(np.where(new, places + 1, 0))
        tied = places[~new]
    common = np.zeros(n, np.int64)         # of each place with the place before
    begun = np.zeros(0, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks, tied = levels[level]
        a, b = order[begun - 1] + common[begun], order[begun] + common[begun]
        a, b = np.minimum(a, n), np.minimum(b, n)
        further = begun[(ranks[a] == ranks[b]) & (a < row_end[order[begun - 1]])
                        & (b < row_end[order[begun]])]
        fresh = tied[common[tied] == 0]
        common[further] += 1 << level
        common[fresh] = 1 << level
        begun = np.concatenate([begun, fresh])
    longest = np.zeros(n, np.int64)
    longest[order] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common[1:])
    return longest


def covered(length: np.ndarray) -> np.ndarray:
    """Which places lie in the union of the spans ``[i, i + length[i])``."""
    reach = np.maximum.accumulate(np.where(length > 0, np.arange(len(length)) + length, 0))
    return reach > np.arange(len(length))


def repeated_lines(texts: Texts, word_row: np.ndarray, word_start: np.ndarray) -> np.ndarray:
    """Per row, the lines with a word that equal an earlier line."""
    after_break = np.concatenate([[False], texts.raw == 0x0A])     # also has the place past the last byte
    start = np.sort(np.concatenate([texts.bounds[:-1], np.flatnonzero(after_break)]), kind="stable")
    row = np.searchsorted(texts.bounds, start, side="right") - 1
    # A break at a row's last byte starts an empty line that sorts into the next row: harmless,
    # since lines without a word are left out.
    end = np.concatenate([start[1:], texts.bounds[-1:]])
    end = np.where((end > start) & after_break[end], end - 1, end)
    worded = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
    start, end, row = start[worded], end[worded], row[worded]
    key = mix(texts.hashes(start, end) ^ mix(row.astype(np.uint64)))
    _, first = np.unique(key, return_index=True)
    return np.bincount(row, minlength=texts.rows) - np.bincount(row[first], minlength=texts.rows)


def repetition_counts(texts: pa.Array, min_repeat: int) -> list[np.ndarray]:
    """The columns ``FIELDS`` of each text."""
    # Words are found by their white space, but words and lines are compared by all their bytes.
    t, exact = Texts(texts, _TABLE), Texts(texts, _BYTES)
    row, start, end = t.words()
    n_words = np.bincount(row, minlength=t.rows)
    longest = longest_repeats(row, exact.hashes(start, end))
    per_row = lambda flags: np.bincount(row[flags], minlength=t.rows)
    most = np.zeros(t.rows, np.int64)
    np.maximum.at(most, row, longest)
    return [n_words, t.count((t.bytes != 0) & ((t.raw & 0xC0) != 0x80)),
            t.count(_IS_SYMBOL[t.raw]), repeated_lines(exact, row, start),
            per_row(covered(np.where(longest >= WINDOW, WINDOW, 0))),
            per_row(covered(np.where(longest >= min_repeat, longest, 0))), most]


_TABLE = spaced_words()
_BYTES = np.arange(256, dtype=np.uint8)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def repetition_rules(docs: DataFrame, text_col: str = "text", min_repeat: int = 10,
                     max_covered: float = 0.2, max_longest: int = 50) -> DataFrame:
    """``docs`` with counts of repetition and the verdict ``kept``.

    Words are ``[^\\x20\\x09-\\x0D]+`` over the whole text; a null text has none.  ``base_failed``
    marks texts of under ten words, or with over a fifth of the words in repeated five-word
    windows.  The suffix array adds ``covered_words`` (words in repeats of ``min_repeat`` words
    or more) and ``longest_repeat``.  A text is kept unless it fails the base rules, more than
    ``max_covered`` of its words are covered, or its longest repeat is over ``max_longest``
    words.  Rows stay in place, each judged on its own, so repeated rows get equal verdicts.
    """
    counted = with_columns(docs, text_col, FIELDS,
                           lambda batch: repetition_counts(batch.column(text_col), min_repeat))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    fine = ((F.col("covered_words") <= max_covered * F.col("n_words"))
            & (F.col("longest_repeat") <= max_longest))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & fine)
