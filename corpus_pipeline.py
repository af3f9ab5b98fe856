"""Training corpus from raw documents: five stages, each written before the next reads it.

Poor texts leave first. Then passages that an earlier document has are cut, one document
of each group of near-copies stays, documents with benchmark items leave, and the rest
is encoded to token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import benchmark_leaks, byte_pairs, near_copies, quality, repeated_blocks
from ledgerloom.session import cut_lineage, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = quality.quality_scores(docs, quality.fit_from_tables(spark, sf_dir), score="_quality")
    return scored.where(F.col("_quality") >= quality.KEEP_FROM).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those of which nothing is left go."""
    cut = repeated_blocks.remove_repeated_blocks(docs)
    left = cut.where((F.col("deleted_words") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    others = near_copies.near_copy_groups(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, decoded again as a check that nothing was lost."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(docs, ranks)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "lossless")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", cut_repeated_passages),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
