"""Corpus operators applied to the stored tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.alignment import align_tokens
from clickflow.llm.benchmark_overlap import find_benchmark_passages
from clickflow.llm.filter_audit import audit_filters
from clickflow.llm.language import learn_pieces, page_languages
from clickflow.llm.near_copies import near_copies
from clickflow.llm.nearest import nearest
from clickflow.llm.packing import pack_documents
from clickflow.llm.quality import fit_quality, score_quality
from clickflow.llm.repeated_bytes import remove_repeated_bytes
from clickflow.llm.repeated_passages import remove_repeated_passages
from clickflow.llm.segmentations import sample_segmentations
from clickflow.llm.token_counts import count_tokens
from clickflow.llm.toxicity import fit_toxicity, score_toxicity
from clickflow.sources.tables import read_table


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 20 words that occur earlier, and what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"))


def bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur again, and what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = remove_repeated_bytes(docs)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat ten or more words in a row of which benchmark items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 2048."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def _held_out() -> Column:
    """A fifth of all documents, whose labels no model sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def _training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels").filter(~_held_out())


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, _training_labels(spark, tables_dir)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, _training_labels(spark, tables_dir)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, and which to keep."""
    found = near_copies(read_table(spark, tables_dir, "documents"), width=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two different piece sequences of each document, and whether all decode to its exact text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    # The answer takes the place of the text, which is then not sent back from the Python tasks.
    return sample_segmentations(docs, model, exact_col="text").withColumnRenamed("text", "exact")


def page_language_guesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, with texts of known language as the model."""
    model = learn_pieces(read_table(spark, tables_dir, "documents"))
    return page_languages(read_table(spark, tables_dir, "pages"), model).drop("html")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut each document, and which tokens they link."""
    folder = os.environ["TOKENIZER_DIR"]
    paths = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), *paths)


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five document filters removes in every order, for each language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path)
