"""Toxic spans from a linear-chain conditional random field, and document scores from them.

Only documents are labelled, so token labels are derived first: words, word beginnings and word
ends that occur in far more toxic documents than chance allows mark their tokens in toxic
documents.  The field is trained on those tokens.  Over new texts, forward-backward marginals
give each word's probability of being toxic; they aggregate to a document score, calibrated on
the training documents, and to the offending offsets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.arrays import BATCH_BYTES, Texts, distinct, plain_words, with_columns
from seismolake.llm.logistic import Logistic, sigmoid

SLOTS = 1 << 18
BEGINNINGS, ENDINGS = (3, 4, 5, 6), (3, 4)      # bytes
LONGEST = 96                                    # words in one chain; longer sentences are cut

_TABLE = plain_words()
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


class Tokens(NamedTuple):
    """Words of some texts in order: text, byte bounds, hashed features and chain."""

    texts: Texts
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    word: np.ndarray            # 64-bit hash
    features: np.ndarray        # words x features
    chain: np.ndarray           # ascending


class Model(NamedTuple):
    """``weights`` by feature slot, transition scores [from][to], and the document model."""

    weights: np.ndarray
    moves: np.ndarray
    document: Logistic | None


def tokenize(texts: pa.Array) -> Tokens:
    t = Texts(texts, _TABLE)
    row, start, end = t.words()
    parts = [t.hashes(start, end)]
    parts += [t.hashes(start, np.minimum(start + k, end)) + np.uint64(k) for k in BEGINNINGS]
    parts += [t.hashes(np.maximum(end - k, start), end) + np.uint64(16 + k) for k in ENDINGS]
    features = (np.stack(parts, axis=1) % np.uint64(SLOTS)).astype(np.int32)
    t.forget_hashes()
    # Slot 0 says nothing: a word that is no longer than a part of that length lacks the part.
    features[:, 1:][(end - start)[:, None] <= np.array(BEGINNINGS + ENDINGS)] = 0
    stops = np.cumsum(_STOPS[t.raw]) if len(t.raw) else np.zeros(0, np.int64)
    sentence = stops[start] if len(start) else start
    n = np.arange(len(row))
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (sentence[1:] != sentence[:-1])
    since = n - np.maximum.accumulate(np.where(new, n, 0))
    return Tokens(t, row, start, end, parts[0], features, np.cumsum(new | (since % LONGEST == 0)) - 1)


def marginals(emission: np.ndarray, chain: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(word is toxic) for every word, and the expected transitions [from][to].

    ``emission`` is the score of the toxic label, against 0 for the other.  Chains of like
    length run side by side, one column each.
    """
    out, pairs = np.zeros(len(emission)), np.zeros((2, 2))
    if not len(emission):
        return out, pairs
    first = np.flatnonzero(np.concatenate([[True], np.diff(chain) != 0]))
    length = np.diff(np.append(first, len(chain)))
    order = np.argsort(length, kind="stable")
    at = 0
    while at < len(order):
        longest = length[order[min(len(order) - 1, at + 8191)]]
        block = order[at:at + max(64, min(8192, int(400_000 // longest)))]
        at += len(block)
        steps, begin, size = length[block].max(), first[block], length[block]
        place = np.minimum(begin + np.arange(steps)[:, None], len(emission) - 1)
        live = np.arange(steps)[:, None] < size
        e = np.where(live, emission[place], 0.0)
        forward = np.zeros((steps, 2, len(block)))
        forward[0, 1] = e[0]
        for t in range(1, steps):
            a = forward[t - 1]
            forward[t, 0] = np.logaddexp(a[0] + moves[0, 0], a[1] + moves[1, 0])
            forward[t, 1] = np.logaddexp(a[0] + moves[0, 1], a[1] + moves[1, 1]) + e[t]
        backward = np.zeros((steps, 2, len(block)))
        for t in range(steps - 2, -1, -1):
            b0, b1 = backward[t + 1, 0], backward[t + 1, 1] + e[t + 1]
            further = live[t + 1]
            for y in (0, 1):
                backward[t, y] = np.where(further, np.logaddexp(moves[y, 0] + b0, moves[y, 1] + b1), 0.0)
        total = np.logaddexp(forward[:, 0] + backward[:, 0], forward[:, 1] + backward[:, 1])
        p = np.exp(forward[:, 1] + backward[:, 1] - total)
        out[place[live]] = p[live]
        if steps > 1:
            both = live[1:]
            for y in (0, 1):
                for z in (0, 1):
                    score = forward[:-1, y] + moves[y, z] + backward[1:, z] + z * e[1:] - total[1:]
                    pairs[y, z] += np.exp(score)[both].sum()
    return out, pairs


def token_labels(row: np.ndarray, features: np.ndarray, toxic: np.ndarray, evidence: float = 20.0) -> np.ndarray:
    """Which words count as toxic, from the documents' labels.

    For each feature, n is the number of different words that it follows, and k that number in
    toxic documents; copies of one document so count once.  A feature is evidence if k exceeds
    what the toxic documents' share predicts by a log-likelihood ratio of ``evidence`` or more.
    """
    before = np.concatenate([[0], features[:-1, 0]]).astype(np.int64)
    label = toxic[row].astype(np.int64)
    key = distinct(((features.astype(np.int64) << 19) | (label << 18)[:, None] | before[:, None]))
    slot, bad = key >> 19, (key >> 18) & 1
    n = np.bincount(slot, minlength=SLOTS).astype(float)
    k = np.bincount(slot, bad, minlength=SLOTS)
    share = bad.mean()
    rate = np.clip(k / np.maximum(n, 1), 1e-9, 1 - 1e-9)
    ratio = k * np.log(rate / share) + (n - k) * np.log((1 - rate) / (1 - share))
    marks = (ratio >= evidence) & (rate > 0.9)
    marks[0] = False
    return marks[features].any(axis=1) & (label > 0)


def document_inputs(tokens: Tokens, p: np.ndarray) -> np.ndarray:
    """Per text: the log-odds that any word is toxic, and the log of the expected number."""
    rows = tokens.texts.rows
    none = np.bincount(tokens.row, np.log1p(-np.clip(p, 0, 1 - 1e-9)), rows)
    expected = np.bincount(tokens.row, p, rows)
    return np.stack([np.log(-np.expm1(np.minimum(none, -1e-9))) - none, np.log(expected + 1e-3)], axis=1)


def _parts(texts: list[str]) -> list[list[str]]:
    """``texts`` in order, cut into lists of about ``BATCH_BYTES`` characters."""
    part = np.cumsum([len(x) for x in texts]) // BATCH_BYTES
    return [[texts[i] for i in np.flatnonzero(part == k)] for k in distinct(part)]


def train(texts: list[str], toxic: np.ndarray, passes: int = 30) -> Model:
    """Fit on labelled texts: feature weights and transitions by gradient steps (Adam).

    Document scores are calibrated to the sample.  Where that holds more toxic documents than
    the collection, as ``labelled_texts`` gives it, scores lean towards catching them.
    """
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(SLOTS, np.float32), np.zeros((2, 2)), None)
    parts = [tokenize(pa.array(x, pa.large_string())) for x in _parts(texts)]
    rows = np.cumsum([0, *(x.texts.rows for x in parts)])
    chains = np.cumsum([0, *(x.chain[-1] + 1 if len(x.chain) else 0 for x in parts)])
    row = np.concatenate([x.row + n for x, n in zip(parts, rows, strict=False)])
    chain = np.concatenate([x.chain + n for x, n in zip(parts, chains, strict=False)])
    features = np.concatenate([x.features for x in parts])
    label = token_labels(row, features, toxic).astype(float)
    # All chains with a toxic word, and several times as many of the others.
    marked = np.bincount(chain, label) > 0
    chosen = marked | (np.random.default_rng(5).random(len(marked)) < max(0.05, 2 * marked.mean()))
    keep = chosen[chain]
    chain, y = chain[keep], label[keep]
    # Scores and slopes are summed per different word, of which there are far fewer.
    word = np.concatenate([x.word for x in parts])[keep]
    _, example, kind = np.unique(word, return_index=True, return_inverse=True)
    used = distinct(features[keep][example])
    features = np.searchsorted(used, features[keep][example])
    inside = np.concatenate([[False], np.diff(chain) == 0])[1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:-1][inside].astype(int), y[1:][inside].astype(int)), 1)
    x = np.full(len(used) + 4, -0.5)
    x[-4:] = 0
    momentum, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, passes + 1):
        p, pairs = marginals(x[features].sum(axis=1)[kind], chain, x[-4:].reshape(2, 2))
        missing = np.bincount(kind, y - p, len(features))
        slope = np.concatenate([np.bincount(features.ravel(), np.repeat(missing, features.shape[1]), len(used)),
                                (seen - pairs).ravel()]) - 0.02 * x
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope ** 2
        x += 0.3 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    # Features that training never saw keep the first weight, so unknown words stay clean.
    weights = np.full(SLOTS, -0.5, np.float32)
    weights[used] = x[:-4]
    moves = x[-4:].reshape(2, 2).copy()
    inputs = np.concatenate([document_inputs(t, marginals(weights[t.features].sum(axis=1), t.chain, moves)[0])
                             for t in parts])
    document = Logistic(ridge=0.5).fit(inputs, toxic.astype(float))
    return Model(weights, moves, document)


def labelled_texts(docs: DataFrame, labels: DataFrame, usable: F.Column | None = None, toxic_rows: int = 800,
                   other_rows: int = 1600, longest_text: int = 20_000) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts for training, the same in every run.

    At most ``toxic_rows`` and ``other_rows`` documents, those with the smallest hashed ids, of
    at most ``longest_text`` characters each.  ``usable`` limits the labels to learn from.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    if usable is not None:
        known = known.filter(usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    picked = (known.filter("toxic = 1").orderBy(order, "doc_id").limit(toxic_rows)
              .union(known.filter("toxic = 0").orderBy(order, "doc_id").limit(other_rows)))
    found = (docs.select("doc_id", "text").filter(F.length("text") <= longest_text)
             .join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect())
    return [r["text"] for r in found], np.array([r["toxic"] for r in found], float)


SPANS = "array<struct<start:int,end:int>>"


def tag_toxicity(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score",
                 spans_col: str = "spans") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 and the offending spans of each whole text.

    Spans are code-point offsets of neighbouring words with marginals of a half or more.  Null
    and empty texts have no spans and the score of a text without toxic words; a model that saw
    labels of one kind only scores everything 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def compute(batch: pa.RecordBatch) -> list:
        m = shared.value
        if m.document is None:
            return [np.zeros(batch.num_rows), pa.array([[]] * batch.num_rows, span_type)]
        tokens = tokenize(batch.column(text_col))
        p, _ = marginals(m.weights[tokens.features].sum(axis=1), tokens.chain, m.moves)
        score = sigmoid(m.document.logits(document_inputs(tokens, p)))
        spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        hits = np.flatnonzero(p >= 0.5)
        if len(hits):
            chars = np.concatenate([[0], np.cumsum((tokens.texts.raw & 0xC0) != 0x80)])
            for i in hits.tolist():
                row = tokens.row[i]
                base = chars[tokens.texts.bounds[row]]
                start, end = int(chars[tokens.start[i]] - base), int(chars[tokens.end[i]] - base)
                if spans[row] and i and p[i - 1] >= 0.5 and tokens.row[i - 1] == row:
                    spans[row][-1]["end"] = end
                else:
                    spans[row].append({"start": start, "end": end})
        return [score, pa.array(spans, span_type)]

    return with_columns(docs, text_col, {score_col: "double", spans_col: SPANS}, compute)
