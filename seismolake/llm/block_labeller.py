"""Main-text extraction by a recurrent labeller that reads a whole page.

A bidirectional LSTM reads one vector per leaf block, made of the hashed tag path and the hashed
words, and decides for every block whether it belongs to the main text.  So a paragraph among
comments can be told from the same paragraph inside the article.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seismolake.llm.arrays import Texts, plain_words, with_columns
from seismolake.llm.html_blocks import Block, leaf_blocks
from seismolake.llm.logistic import sigmoid
from seismolake.llm.page_layouts import MARK, training_page

PATH_SLOTS, WORD_SLOTS, HIDDEN = 192, 64, 24
INPUTS = PATH_SLOTS + WORD_SLOTS + 4

_TABLE = plain_words()


class Direction(NamedTuple):
    """Weights of one reading direction; gates stand in the order input, forget, output, new."""

    inputs: np.ndarray
    state: np.ndarray
    bias: np.ndarray


class Labeller(NamedTuple):
    ahead: Direction
    back: Direction
    output: np.ndarray


def _slot(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "replace")) % PATH_SLOTS


def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    """Hashed elements of the path; the innermost element also counts by itself."""
    found = np.zeros(PATH_SLOTS, np.float32)
    for element in path:
        for k, name in enumerate(element):
            found[_slot(f"{'#' if k else '<'}{name}")] = 1
    if path:
        found[_slot(f"last {path[-1][0]}")] = 1
    return found


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, words, and the length and linked share of the text."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if not blocks:
        return x
    kinds = {path: k for k, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    x[:, :PATH_SLOTS] = np.stack([_path_vector(path) for path in kinds])[[kinds[b.path] for b in blocks]]
    t = Texts(pa.array([b.text for b in blocks], pa.large_string()), _TABLE)
    row, start, end = t.words()
    counts = np.maximum(np.bincount(row, minlength=len(blocks)), 1)
    place = row * WORD_SLOTS + (t.hashes(start, end) % np.uint64(WORD_SLOTS)).astype(np.int64)
    x[:, PATH_SLOTS:-4] = (np.bincount(place, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
                           / np.sqrt(counts)[:, None])
    size = np.array([len(b.text) for b in blocks], np.float32)
    x[:, -4] = np.log(size) / 4
    x[:, -3] = np.array([b.linked for b in blocks]) / size
    x[:, -2] = np.log(counts) / 3
    x[:, -1] = [b.text[-1] in ".!?:\"" for b in blocks]
    return x


def _read(x: np.ndarray, w: Direction) -> tuple[np.ndarray, list]:
    """States of one direction over ``x`` (steps x pages x inputs), and what training needs."""
    steps, pages, _ = x.shape
    given = x @ w.inputs + w.bias
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    states, kept = np.empty((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        gates = given[t] + h @ w.state
        i, f, o = np.split(1 / (1 + np.exp(-np.clip(gates[:, :3 * HIDDEN], -30, 30))), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, g, squashed))
        h = o * squashed
        states[t] = h
    return states, kept


def _slopes(x: np.ndarray, w: Direction, kept: list, dh_out: np.ndarray) -> Direction:
    """Gradients of one direction's weights from those of its states."""
    d_given = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_state = np.zeros_like(w.state)
    dh, dc = np.zeros_like(dh_out[0]), np.zeros_like(dh_out[0])
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, g, squashed = kept[t]
        dh = dh + dh_out[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        d = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                            dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        d_given[t] = d
        d_state += h.T @ d
        dh, dc = d @ w.state.T, dc * f
    flat = d_given.reshape(-1, 4 * HIDDEN)
    return Direction(x.reshape(-1, x.shape[2]).T @ flat, d_state, flat.sum(0))


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers (steps x pages) to read pages ahead and back, and which steps are real."""
    first = np.cumsum(lengths) - lengths
    step = np.arange(lengths.max())[:, None]
    live = step < lengths
    return np.where(live, first + step, 0), np.where(live, first + lengths - 1 - step, 0), live


def probabilities(x: np.ndarray, lengths: np.ndarray, model: Labeller) -> np.ndarray:
    """For every block, how likely it is main text.  ``lengths`` are the blocks of each page."""
    out = np.zeros(len(x), np.float32)
    first = np.cumsum(lengths) - lengths
    order = np.argsort(lengths, kind="stable")
    order = order[lengths[order] > 0]
    for part in _alike(lengths[order]):
        pages = order[part]
        rows = np.concatenate([np.arange(first[p], first[p] + lengths[p]) for p in pages])
        ahead, back, live = _side_by_side(lengths[pages])
        inner = x[rows]
        a, _ = _read(inner[ahead], model.ahead)
        b, _ = _read(inner[back], model.back)
        score = np.zeros(len(rows), np.float32)
        score[ahead[live]] = (a @ model.output[:HIDDEN])[live]
        score[back[live]] += (b @ model.output[HIDDEN:-1])[live]
        out[rows] = sigmoid(score + model.output[-1])
    return out


def _alike(lengths: np.ndarray, most: int = 20_000) -> Iterator[slice]:
    """Slices of ascending lengths that fill at most ``most`` steps, one page at least."""
    at = 0
    while at < len(lengths):
        end = at + 1
        while end < len(lengths) and lengths[end] * (end + 1 - at) <= most and lengths[end] <= 2 * lengths[at] + 8:
            end += 1
        yield slice(at, end)
        at = end


def train_labeller(pages: int = 2400, epochs: int = 3, seed: int = 11) -> Labeller:
    """Train on generated layouts with known main text; takes seconds and needs no data."""
    rng = np.random.default_rng(seed)
    examples = []
    for _ in range(pages):
        blocks = leaf_blocks(training_page(rng))
        main = np.array([MARK in b.text for b in blocks], np.float32)
        blocks = [b._replace(text=b.text.replace(MARK, "") or ".") for b in blocks]
        examples.append((block_vectors(blocks), main))
    scale = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    bias = np.zeros(4 * HIDDEN, np.float32)
    bias[HIDDEN:2 * HIDDEN] = 1
    parts = [scale(INPUTS, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), bias,
             scale(INPUTS, 4 * HIDDEN), scale(HIDDEN, 4 * HIDDEN), bias.copy(), scale(2 * HIDDEN + 1)]
    momentum, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(examples))
        for at in range(0, len(order), 32):
            chosen = [examples[k] for k in order[at:at + 32]]
            x, y = np.concatenate([c[0] for c in chosen]), np.concatenate([c[1] for c in chosen])
            ahead, back, live = _side_by_side(np.array([len(c[1]) for c in chosen]))
            one, two, output = Direction(*parts[:3]), Direction(*parts[3:6]), parts[6]
            a, kept_a = _read(x[ahead], one)
            b, kept_b = _read(x[back], two)
            score = np.full(len(x), output[-1])
            score[ahead[live]] += (a @ output[:HIDDEN])[live]
            score[back[live]] += (b @ output[HIDDEN:-1])[live]
            error = ((sigmoid(score) - y) / len(x)).astype(np.float32)
            e_ahead, e_back = np.where(live, error[ahead], 0)[..., None], np.where(live, error[back], 0)[..., None]
            slopes = [*_slopes(x[ahead], one, kept_a, e_ahead * output[:HIDDEN]),
                      *_slopes(x[back], two, kept_b, e_back * output[HIDDEN:-1]),
                      np.concatenate([(e_ahead * a).sum((0, 1)), (e_back * b).sum((0, 1)), [error.sum()]])]
            step += 1
            rate = 0.01 * (1 - epoch / (epochs + 1))
            for p, s, m, v in zip(parts, slopes, momentum, spread, strict=True):
                m += 0.1 * (s - m)
                v += 0.01 * (s * s - v)
                p -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return Labeller(Direction(*parts[:3]), Direction(*parts[3:6]), parts[6])


def extract_main_text(pages: DataFrame, model: Labeller, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page, its blocks joined by line breaks.

    Null and empty pages, and those without main text, give an empty text.  Each page is read
    on its own, so repeated rows give equal texts.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        found = [leaf_blocks(page or "") for page in batch.column(html_col).to_pylist()]
        lengths = np.array([len(b) for b in found])
        blocks = [b for page in found for b in page]
        main = probabilities(block_vectors(blocks), lengths, shared.value) >= 0.5
        ends = np.cumsum(lengths)
        return [pa.array(["\n".join(b.text for b, keep in zip(page, main[end - n:end], strict=True) if keep)
                          for page, n, end in zip(found, lengths, ends, strict=True)], pa.string())]

    return with_columns(pages, html_col, {text_col: "string"}, compute)
