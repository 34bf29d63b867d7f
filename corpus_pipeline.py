"""Clean a table of documents and pack what is left for training.

Every stage works on all documents that the one before it kept, written as Parquet in between, so a
lost executor costs the tasks of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import jobs, line_dedup, near_duplicates, packing, quality_rules, repeated_passages
from tillsight.session import scratch_path
from tillsight.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail a rule of the current policy."""
    return quality_rules.passing_documents(docs, "3")


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents repeat, but for the first."""
    return _recounted(line_dedup.without_repeated_lines(docs))


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already holds."""
    return _recounted(repeated_passages.without_repeats(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document's tokens a place in the training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.BYTE_VOCABULARY), end_id=50256)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near-duplicates", near),
          ("repeated passages", passages), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns where each piece of text is packed."""
    docs, path = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
