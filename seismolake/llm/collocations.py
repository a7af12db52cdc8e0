"""Phrases whose words stand together far more often than chance, by best-first growth.

A phrase's score is the smallest of ``1000 a n / (l r)`` over all ways to cut it in two: ``a``, ``l``
and ``r`` count the phrase and its parts, ``n`` all words of its language.  As ``r`` is at least
``a``, the cut after the first word bounds the score of everything that grows from that word by
``1000 n / f(first word)``.  So phrases grow from the rarest first words on, and a language is
settled once its last place is held by a score above the bound of all words still to come.

First words are taken in steps of about ``STEP_WORDS`` occurrences.  As a frequent phrase needs
``least`` of these, a step has a bounded number of them, whatever the size of the collection.  The
first step is smaller, since the best phrases mostly begin with rare words; it often settles a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.arrays import Texts, by_size, written

STOPS = b".,;:!?\n\v\f\r"      # a phrase never goes past one
LONGEST = 5                    # words
STEP_WORDS = 250_000_000
FIRST_WORDS = 2000             # times the root of a language's words: occurrences in its first step
SLOTS = 1 << 20                # hashed marks that a broadcast holds at most

_IS_STOP = np.isin(np.arange(256), list(STOPS))
_TABLE = np.where(_IS_STOP | np.isin(np.arange(256), list(b" \t")), 0, 1).astype(np.uint8)     # 1: part of a word
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def word_runs(docs: DataFrame) -> DataFrame:
    """``lang`` and ``words`` of every run of words without a stop between them, A-Z lower-cased."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            t = Texts(batch.column("text"), _TABLE)
            row, start, end = t.words()
            letters = pa.py_buffer(_LOWER[t.raw[t.bytes != 0]])
            bounds = pa.py_buffer(np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32))
            words = pa.StringArray.from_buffers(len(row), bounds, letters)
            stops = np.cumsum(_IS_STOP[t.raw])[start]
            first = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(stops) != 0)])[:len(row)])
            runs = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)), pa.int32()), words)
            yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[first])), runs], names=["lang", "words"])

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        cut, "lang string, words array<string>")


def _places(runs: DataFrame, ahead: int, before: bool = False) -> DataFrame:
    """A row for each word: ``lang``, ``w1`` and the words after it up to ``ahead``, null past the run's end.

    With ``before`` the row also has ``w0``, the word before it.
    """
    return (runs.select("lang", "words", F.posexplode("words").alias("at", "w1"))
            .select("lang", *[F.get("words", F.col("at") - 1).alias("w0")][:before], "w1",
                    *[F.get("words", F.col("at") + (k - 1)).alias(f"w{k}") for k in range(2, ahead + 1)]))


def _phrase(first: int, last: int) -> Column:
    return F.concat_ws(" ", *[f"w{k}" for k in range(first, last + 1)])


def _likely(rows: DataFrame, keys: list[str], wanted: DataFrame, names: list[str] | None = None) -> DataFrame:
    """The ``rows`` whose ``keys`` may be among those of ``wanted``, by a hash of them.

    This leaves out most rows before they are counted, whatever the size of ``wanted``.  What is
    left of the others must be told apart afterwards.
    """
    slot = lambda names: F.pmod(F.xxhash64("lang", *names), F.lit(SLOTS)).cast("int").alias("slot")
    marks = F.broadcast(wanted.select(slot(names or keys)).distinct())
    return rows.withColumn("slot", slot(keys)).join(marks, "slot", "left_semi").drop("slot")


def grown_phrases(runs: DataFrame, first_words: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang`` and the words ``w1`` to ``w5`` of the phrases of two words or more that begin with
    ``first_words`` and occur ``least`` times or more.

    Phrases grow by their next word, and only from frequent ones by frequent ``words``.
    """
    found = []
    prefixes = first_words.select("lang", F.col("phrase").alias("w1"))
    for size in range(2, LONGEST + 1):
        keys = ["lang", *[f"w{k}" for k in range(1, size)]]
        longer = [*keys, f"w{size}"]
        places = _places(runs, size).filter(F.col(f"w{size}").isNotNull())
        places = _likely(_likely(places, keys[1:], prefixes), [f"w{size}"], words, ["phrase"])
        counted = (places.groupBy(*longer).agg(F.count("*").alias("n")).filter(F.col("n") >= least)
                   .join(prefixes, keys, "left_semi").select(*longer))
        prefixes = written(counted, "phrases-grown")
        found.append(prefixes)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def counted_phrases(runs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, its count ``f``, and whether it is ``inside`` a longer phrase as frequent as itself.

    ``phrases`` has the words ``w1`` to ``w5``; their endings of two words or more are counted too.
    A phrase lies in a longer one each time if the same word always stands before it, or always
    after it.
    """
    endings = [phrases.filter(F.col(f"w{k + 1}").isNotNull()).select(
        "lang", F.col(f"w{k}").alias("w1"), F.col(f"w{k + 1}").alias("w2"), _phrase(k, LONGEST).alias("phrase"))
        for k in range(1, LONGEST)]
    wanted = written(reduce(DataFrame.union, endings).distinct(), "phrases-wanted")
    places = _likely(_places(runs, LONGEST + 1, before=True), ["w1", "w2"], wanted)
    sizes = [F.when(F.col(f"w{k}").isNotNull(), F.struct(
        _phrase(1, k).alias("phrase"), F.xxhash64(f"w{k + 1}").alias("next"), F.col(f"w{k + 1}").isNotNull().alias("more"),
        F.lit(k).alias("size"))) for k in range(2, LONGEST + 1)]
    rows = (places.select("lang", F.xxhash64("w0").alias("last"), F.col("w0").isNotNull().alias("led"),
                          F.explode(F.array(*sizes)).alias("p")).filter("p is not null")
            .select("lang", "last", "led", "p.*"))
    always = lambda word, there: F.min(there) & (F.min(word) == F.max(word))
    return (_likely(rows, ["phrase"], wanted).groupBy("lang", "phrase", "size")
            .agg(F.count("*").alias("f"), always("last", "led").alias("led"), always("next", "more").alias("followed"))
            .select("lang", "phrase", "f", ((F.col("size") < LONGEST) & (F.col("led") | F.col("followed"))).alias("inside"))
            .join(wanted.select("lang", "phrase"), ["lang", "phrase"], "left_semi"))


def scored_phrases(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the counts ``a``, ``l``, ``r`` and ``n`` of their lowest-scoring cut, and its ``score``.

    ``counts`` has ``lang``, ``phrase`` and ``f`` of all phrases and their parts.  Products are
    taken in 38 digits.
    """
    words = F.array_compact(F.array(*[f"w{k}" for k in range(1, LONGEST + 1)]))
    cuts = (phrases.select("lang", words.alias("words"))
            .select("lang", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .select("lang", F.array_join("words", " ").alias("phrase"), "cut",
                    F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right")))
    for part, name in (("phrase", "a"), ("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    exact = "(1000BD * (cast(a as decimal(19,0)) * cast(n as decimal(19,0)))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))"
    cut = F.struct(F.expr(exact).alias("score"), "cut", "l", "r")
    return (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(cut).alias("cut"))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best_phrases(scored: DataFrame, per_lang: int) -> DataFrame:
    """The first ``per_lang`` rows of each language by score, count and phrase, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= per_lang)


def mine_collocations(docs: DataFrame, per_lang: int = 2000, least: int = 100, step_words: int = STEP_WORDS) -> DataFrame:
    """The ``per_lang`` best phrases of two to five words of each language in ``docs``.

    Words are what spaces and tabs part, A-Z lower-cased; phrases never go past a line break or one
    of ``.,;:!?``.  A phrase counts from ``least`` occurrences on, overlaps included, unless a longer
    one of at most five words holds it each time.  Null languages are ``und`` and null texts empty.
    Repeated rows count as often as they occur.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``; a language with fewer phrases has them all.
    """
    runs = written(word_runs(docs.select("lang", "text")), "phrases-runs")
    words = written(runs.select("lang", F.explode("words").alias("phrase")).groupBy("lang", "phrase")
                    .agg(F.count("*").alias("f")), "phrases-words")
    totals = written(words.groupBy("lang").agg(F.sum("f").alias("n")), "phrases-totals")
    words = written(words.filter(F.col("f") >= least), "phrases-frequent")
    # Rarest first; there are far fewer different counts than words.
    sofar = Window.partitionBy("lang").orderBy("f").rowsBetween(Window.unboundedPreceding, -1)
    steps = written(words.groupBy("lang", "f").agg(F.count("*").alias("words"))
                    .withColumn("before", F.coalesce(F.sum(F.col("f") * F.col("words")).over(sofar), F.lit(0)))
                    .join(totals, "lang")
                    .select("lang", "f", "n", F.when(F.col("before") < F.least(F.lit(step_words), FIRST_WORDS * F.sqrt("n")), 0)
                            .otherwise(1 + F.floor(F.col("before") / step_words)).alias("step")), "phrases-steps")
    best, open_steps = None, steps
    while (step := open_steps.agg(F.min("step")).first()[0]) is not None:
        first = words.join(open_steps.filter(F.col("step") == step), ["lang", "f"], "left_semi")
        phrases = grown_phrases(runs, first, words, least)
        counts = written(counted_phrases(runs, phrases), "phrases-counts")
        known = words.select("lang", "phrase", "f").union(counts.select("lang", "phrase", "f"))
        scored = scored_phrases(phrases, known, totals).join(counts.filter("inside"), ["lang", "phrase"], "left_anti")
        best = written(best_phrases(scored if best is None else best.drop("rank").unionByName(scored), per_lang),
                       "phrases-best")
        last = best.filter(F.col("rank") == per_lang).select("lang", F.col("score").alias("last"))
        open_steps = (steps.filter(F.col("step") > step).join(last, "lang", "left")
                      .filter("last is null or (1000 * n) div f >= last").drop("last"))
    if best is None:
        return runs.sparkSession.createDataFrame(
            [], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
