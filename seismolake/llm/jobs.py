"""Ready-to-run jobs: each reads its whole table from a folder and returns the full result."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismolake.llm.alignment import align_tokens, score_links
from seismolake.llm.arrays import written
from seismolake.llm.block_labeller import extract_main_text, train_labeller
from seismolake.llm.collocations import mine_collocations
from seismolake.llm.cotraining import score_quality, train_quality
from seismolake.llm.licenses import scan_licenses
from seismolake.llm.metric_tree import scaled_vector, top_inner_products
from seismolake.llm.mixing import mix_sources
from seismolake.llm.near_duplicates import near_duplicate_groups
from seismolake.llm.packing import pack_documents
from seismolake.llm.pieces import encode_pieces
from seismolake.llm.repetition import repetition_rules
from seismolake.llm.toxicity import labelled_texts, tag_toxicity, train
from seismolake.llm.urls import judge_urls
from seismolake.sources.tables import read_table


def repetition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and the verdict for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repetition_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "covered_words", "longest_repeat")


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, with the places of the three common phrases."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of all documents takes of each."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, the rule that fits best and the verdict for every page's URL."""
    return judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))\
        .select("page_id", "host", "path", "rule", "verdict")


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, train_labeller())
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from labelled and unlabelled ones."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).alias("kept"))


def ranks_file(folder: str | None = None) -> bytes:
    """The byte-pair ranks in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def special_ids(folder: str | None = None) -> dict[str, int]:
    """The strings that the tokenizer in ``folder``, by default TOKENIZER_DIR, reads as one id each."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of training sequences that hold all documents, with a checksum of their ids."""
    return packed_pieces(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the tokenizer in TOKENIZER_DIR."""
    return pack_documents(docs, ranks_file(), special=special_ids())


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents whose labels toxicity models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    model = train(*labelled_texts(docs, labels, ~held_out(F.col("doc_id"))))
    return tag_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), scaled_vector(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, vectors.filter("id % 20 = 0"))


def _piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(docs, _piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how typical their links are."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = written(align_tokens(docs, ranks_file(), _piece_model()).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.size("a_ids").cast("long").alias("n_a"),
        F.size("b_ids").cast("long").alias("n_b"), "n_groups", digest.alias("groups_sha256"), "pairs", "times"),
        "token-links")
    return score_links(aligned, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
