"""Prepares a collection of documents for training: filter, deduplicate, mix and pack.

Each stage takes the documents that the stage before it kept.  Stages are written as Parquet in
between, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm.arrays import fresh_name, written
from seismolake.llm.cotraining import score_quality, train_quality
from seismolake.llm.jobs import held_out, packed_pieces
from seismolake.llm.mixing import mixed_documents
from seismolake.llm.near_duplicates import first_of_each_group
from seismolake.llm.toxicity import labelled_texts, tag_toxicity, train
from seismolake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with a toxicity score under a half."""
    model = train(*labelled_texts(docs, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id"))))
    score, spans = fresh_name(docs, "toxicity"), fresh_name(docs, "toxic_spans")
    return tag_toxicity(docs, model, score_col=score, spans_col=spans).filter(F.col(score) < 0.5).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are more likely of good quality than not."""
    score = fresh_name(docs, "quality")
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model, score_col=score).filter(F.col(score) >= 0.5).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the training sequences that hold the mix, with their token ids."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
