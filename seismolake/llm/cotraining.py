"""Document quality by co-training a text view and a metadata view.

One classifier sees only what a text looks like, the other only its metadata.  In each round
both judge a pool of unlabelled documents, and what one is sure of becomes a training label for
the other.  Each view is then calibrated on labelled rows kept out of training, and the two
calibrated views are combined to score every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.arrays import Texts, distinct, mix, spaced_words, with_columns
from seismolake.llm.logistic import Logistic, sigmoid

_TABLE = spaced_words()
_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90), "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57), "stop": np.isin(_BYTES, list(b".,;:?")),
    "bang": _BYTES == ord("!"), "bar": np.isin(_BYTES, list(b"|<>{}[]=/\\_~^")),
    "symbol": np.isin(_BYTES, list(b"#*$%&@+")), "line": _BYTES == 10, "wide": _BYTES >= 128}
SOURCE_SLOTS, LANG_SLOTS = 64, 16
METADATA = ("lang", "source", "n_chars")


def text_view(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, word lengths and repetition of each text; zeros if empty."""
    t = Texts(texts, _TABLE)
    row, start, end = t.words()
    n = np.bincount(row, minlength=t.rows)
    size = np.maximum(t.count(t.bytes != 0), 1)
    words = np.maximum(n, 1)
    shares = [t.count(flags[t.raw]) / size for flags in _CLASSES.values()]
    length = (end - start).astype(float)
    mean = np.bincount(row, length, t.rows) / words
    # Windows of three words that come again, and different words, per word.
    word = t.hashes(start, end)
    spot = mix(row.astype(np.uint64))
    own = repeated = np.zeros(t.rows)
    if len(word):
        order = np.argsort(mix(word ^ spot))
        key = mix(word ^ spot)[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])
        own = np.bincount(row[order][first], minlength=t.rows) / words
        triple = mix(word + mix(np.roll(word, -1) + mix(np.roll(word, -2)))) ^ spot
        whole = np.flatnonzero(np.concatenate([row[2:] == row[:-2], [False] * min(2, len(row))]))
        order = whole[np.argsort(triple[whole])]
        again = np.concatenate([[False], triple[order][1:] == triple[order][:-1]])[:len(order)]
        repeated = np.bincount(row[order][again], minlength=t.rows) / words
    return np.stack([*shares, mean, np.bincount(row, length ** 2, t.rows) / words - mean ** 2,
                     np.log1p(n), own, repeated], axis=1)


def metadata_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the length on record; nulls have slots of their own."""
    out = np.zeros((batch.num_rows, SOURCE_SLOTS + LANG_SLOTS + 2))
    rows = np.arange(batch.num_rows)
    for name, slots, base in (("source", SOURCE_SLOTS, 0), ("lang", LANG_SLOTS, SOURCE_SLOTS)):
        column = batch.column(name).cast(pa.large_string())
        t = Texts(column, np.arange(256, dtype=np.uint8))
        slot = (t.hashes(t.bounds[:-1], t.bounds[1:]) % np.uint64(slots - 1)).astype(int) + 1
        out[rows, base + np.where(column.is_null().to_numpy(zero_copy_only=False), 0, slot)] = 1
    size = batch.column("n_chars").cast(pa.float64())
    out[:, -2] = np.log1p(np.maximum(np.nan_to_num(size.to_numpy(zero_copy_only=False)), 0))
    out[:, -1] = size.is_null().to_numpy(zero_copy_only=False)
    return out


class Quality(NamedTuple):
    """A classifier and its calibration for each view, and the model over both."""

    views: list[tuple[Logistic, Logistic]]
    both: Logistic


def _calibrated(view: tuple[Logistic, Logistic], x: np.ndarray) -> np.ndarray:
    return view[1].logits(view[0].logits(x)[:, None])


def co_train(labelled: list[np.ndarray], good: np.ndarray, pool: list[np.ndarray], rounds: int = 4,
             sure: float = 0.95, per_round: int = 1000) -> Quality:
    """Train both views over ``rounds`` in which they exchange confident labels of the pool.

    ``labelled`` and ``pool`` hold one array for each view.  Every third labelled row is kept
    for calibration.  A view hands on at most ``per_round`` rows a round, the surest first, and
    only those whose calibrated probability is ``sure`` or more for either class.
    """
    held = np.arange(len(good)) % 3 == 2
    own = [(x[~held], good[~held]) for x in labelled]
    taken = [np.zeros(len(pool[0]), bool) for _ in labelled]
    for step in range(rounds + 1):
        views = []
        for (x, y), kept in zip(own, labelled, strict=True):
            model = Logistic(ridge=3.0).fit(x, y)
            views.append((model, Logistic(ridge=0.1).fit(model.logits(kept[held])[:, None], good[held])))
        if step == rounds or not len(pool[0]):
            break
        for me, other in ((0, 1), (1, 0)):
            p = sigmoid(_calibrated(views[me], pool[me]))
            certain = np.maximum(p, 1 - p)
            fresh = np.flatnonzero((certain >= sure) & ~taken[other])
            fresh = fresh[np.argsort(-certain[fresh], kind="stable")][:per_round]
            taken[other][fresh] = True
            own[other] = (np.concatenate([own[other][0], pool[other][fresh]]),
                          np.concatenate([own[other][1], (p[fresh] >= 0.5).astype(float)]))
    scores = np.stack([_calibrated(v, x[held]) for v, x in zip(views, labelled, strict=True)], axis=1)
    return Quality(views, Logistic(ridge=0.1).fit(scores, good[held]))


def _sample(docs: DataFrame, ids: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views and the label of the rows of ``docs`` that ``ids`` names, in the order of ids."""
    def compute(batch: pa.RecordBatch) -> list:
        return [pa.array(list(x), pa.list_(pa.float64())) for x in
                (text_view(batch.column("text")), metadata_view(batch))]

    rows = (with_columns(docs.join(F.broadcast(ids), "doc_id"), "text",
                         {"by_text": "array<double>", "by_metadata": "array<double>"}, compute)
            .select("doc_id", "quality", "by_text", "by_metadata").dropDuplicates(["doc_id"])
            .orderBy(F.xxhash64("doc_id"), "doc_id").collect())
    if not rows:
        return [np.zeros((0, len(_CLASSES) + 5)), np.zeros((0, SOURCE_SLOTS + LANG_SLOTS + 2))], np.zeros(0)
    return ([np.array([r[c] for r in rows]) for c in ("by_text", "by_metadata")],
            np.array([-1 if r["quality"] is None else r["quality"] for r in rows], float))


def train_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = 6000, pool_rows: int = 6000) -> Quality | None:
    """Fit on bounded samples: the rows with the smallest hashed ids, the same in every run.

    Returns None where the labels do not hold both classes.
    """
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    plain = docs.select("doc_id", "text", *METADATA)
    views, good = _sample(plain, known.orderBy(*order).limit(labelled_rows))
    if len(distinct(good)) < 2:
        return None
    unlabelled = (docs.select("doc_id").dropna().join(known, "doc_id", "left_anti").distinct()
                  .orderBy(*order).limit(pool_rows).withColumn("quality", F.lit(None).cast("int")))
    return co_train(views, good, _sample(plain, unlabelled)[0])


def score_quality(docs: DataFrame, model: Quality | None, score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each is of good quality, from its whole text.

    Without a model (no labels of both classes) every score is 1, so nothing is rejected.  Null
    and empty texts are scored by the same models, from zero shares and their metadata.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> list:
        if shared.value is None:
            return [np.ones(batch.num_rows)]
        inputs = text_view(batch.column("text")), metadata_view(batch)
        scores = np.stack([_calibrated(v, x) for v, x in zip(shared.value.views, inputs, strict=True)], axis=1)
        return [sigmoid(shared.value.both.logits(scores))]

    return with_columns(docs, "text", {score_col: "double"}, compute)
