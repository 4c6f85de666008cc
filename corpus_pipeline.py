"""From raw documents to a clean, tokenized training corpus, in five stages.

Each stage takes the documents that the one before it kept. Stages write nothing
themselves; the caller stores each result before the next stage reads it.

A null text counts as empty, so the quality rules drop it. Rows without an id are
judged by their own text; they lose no lines and are never dropped as near duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm import byte_bpe, decontaminate, line_dedup, quality_rules, simhash
from tablekit.sources.catalog import fresh_path, read_table


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that a learned quality rule rejects."""
    return quality_rules.keep_good(docs, read_table(spark, base_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes lines that repeat across documents."""
    return line_dedup.deduplicated(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, base_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    model = byte_bpe.model_bytes(byte_bpe.read_ranks(byte_bpe.default_vocabulary()))
    return byte_bpe.encoded(docs, model)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("tokenization", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each result saved as Parquet and read again."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        path = fresh_path(spark, "corpus")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
