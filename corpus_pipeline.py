"""Prepares a corpus for training: filters documents, removes repeats and encodes what stays.

Each stage takes the session, the documents its predecessor left and the folder of tables, and
returns the documents it keeps. ``run`` applies all stages and stores what each returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.benchmark_overlap import find_benchmark_passages
from clickflow.llm.near_copies import near_copies
from clickflow.llm.quality import fit_quality, score_quality
from clickflow.llm.repeated_passages import remove_repeated_passages
from clickflow.llm.segmentations import sample_segmentations
from clickflow.llm.stored import stored
from clickflow.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents whose quality score is at least 0.3."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).filter("score >= 0.3").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group: the one with the smallest id, or one without an id if none has any."""
    # Ids can be missing or repeated, so rows get keys of their own, which are stored to stay the same.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = near_copies(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first["_row"].alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages of 20 words that an earlier document has; documents left empty by it go.

    What stays of a text keeps its line breaks and indentation.
    """
    found = remove_repeated_passages(docs, keep_layout=True)
    kept = found.filter("n_removed = 0 or n_removed < n_words").select(*docs.columns)
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps documents that share no ten words in a row with a benchmark item.

    Items of fewer than ten words remove nothing, as any text may have their few words by chance.
    """
    found = find_benchmark_passages(docs, read_table(spark, tables_dir, "benchmark"), short_items=False)
    return found.filter("n_hit = 0").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds two different piece sequences of each text."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeats),
    ("benchmark passages", drop_benchmark_documents),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that all stages keep, with their piece sequences."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
