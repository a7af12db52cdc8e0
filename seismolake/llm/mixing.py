"""Mixing sources to target weights by budgets of words.

Every document gets a random key from a hash.  Within its source, documents are taken in the
order of their keys until the source's budget is used; the document at the cut is taken in
part, and a budget above the source's size starts another epoch over the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.arrays import fresh_name, written

# Documents in one slice of a source's key range: what one task sorts at a time.
SLICE_ROWS = 20_000

WEIGHTS = (3, 1, 2)
WORD = r"[^\x20\x09-\x0D]+"


def text_size(text: Column) -> Column:
    """Words ``[^\\x20\\x09-\\x0D]+`` of the whole text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``target`` of every source: its weight's part of ``share`` times all sizes.

    Sources in code-point order, null last, weigh 3, 1, 2 and so on.  A target stops at
    ``max_epochs`` times the source's size and the excess goes to the others by weight.  Both
    hold where every target is ``min(cap, level * weight)`` for one level.  Sources reach their
    caps in the order of cap over weight, so running sums over that order give the level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (sizes.withColumn("weight", weight.cast("double"))
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("level", (share * F.sum("source_size").over(everything)
                                    - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              # The first source whose cap is above its share sets the level for all after it.
              .withColumn("level", F.first(F.when(F.col("level") <= F.col("ratio"), F.col("level")),
                                           ignorenulls=True).over(everything)))
    return levels.select("source", "source_size", "n_docs",
                         F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mix_sizes(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each row of (``doc_id``, ``source``, ``size``).

    Adds ``source_size``, ``target`` and ``taken``.  Prefix sums run in two levels: over slices
    of a source's key range, then within a slice.  A source's slices grow in number with its
    rows, so no task holds a whole source.  Keys depend on the id and the seed alone, so reruns
    agree; repeated rows follow one another and each is counted.  Rows without words take none.
    """
    keyed = written(docs.select("doc_id", "source", "size",
                                F.xxhash64(F.lit(seed), "doc_id", "size").alias("key")), "mixing")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, share, max_epochs)
    # The top 32 bits of the key, scaled to the source's number of slices.
    n_slices = F.ceil(F.col("n_docs") / SLICE_ROWS)
    part = F.shiftright((F.shiftright("key", 32) + F.lit(1 << 31)) * n_slices, 32)
    sliced = keyed.alias("d").join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of").withColumn("part", part)
    sums = sliced.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col("source").alias("of"), F.col("part").alias("at"),
                        F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("base"))
    within = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sliced.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(bases, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("base") - F.col("inner")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_sources(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` for every row of ``docs``."""
    rows = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"))
    return mix_sizes(rows, share, max_epochs).select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """The mix itself: documents as often as it takes them, with the columns of ``docs``.

    A document taken in part follows its whole copies as the text's first words, up to the cut.
    Rows that the mix takes nothing of are left out; so are texts without words.
    """
    taken, copy, size, turn, of, planned, place = (
        fresh_name(docs, x) for x in ("taken", "copy", "size", "turn", "of", "planned", "place"))
    # Rows with one id and size are told apart by their turn, so that each gets its own share.
    plan = mix_sources(docs, share, max_epochs).select(
        F.col("doc_id").alias(of), F.col("size").alias(planned), F.col("taken").alias(taken), F.row_number().over(
            Window.partitionBy("doc_id", "size").orderBy(F.desc("taken"))).alias(place))
    sized = docs.withColumn(size, text_size(F.col("text")))
    sized = sized.withColumn(turn, F.row_number().over(Window.partitionBy("doc_id", size).orderBy("doc_id")))
    joined = sized.join(plan, F.col("doc_id").eqNullSafe(F.col(of)) & (F.col(size) == F.col(planned))
                        & (F.col(turn) == F.col(place)))
    copies = F.sequence(F.lit(1), F.ceil(F.try_divide(F.col(taken), F.col(size))).cast("int"))
    left = F.col(taken) - (F.col(copy) - 1) * F.col(size)
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(left >= F.col(size), F.col("text")).otherwise(
        F.array_join(F.slice(words, 1, left.cast("int")), ""))
    return (joined.filter(F.col(taken) > 0).withColumn(copy, F.explode(copies))
            .withColumn("text", text).select(*docs.columns))
