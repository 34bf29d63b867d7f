"""The operators of this package applied to the tables of a data folder, with production parameters.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (bpe, compression_quality, fingerprints, line_dedup, near_duplicates, packing, quality_rules,
                           repeated_passages, sharding, simhash, source_divergence, token_files)
from tillsight.session import scratch_path
from tillsight.sources.tables import read_table

SHARDS = 40
WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file by its name."""
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards that barely change when another is added."""
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), SHARDS)


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced copy, with the likeness of the two."""
    return fingerprints.fingerprint_edits(read_table(spark, data_dir, "documents"))


def token_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to packed pages and list where each document lies."""
    path = scratch_path(spark, "token-pages")
    token_files.write_token_pages(read_table(spark, data_dir, "documents"), path,
                                  tokenizer_file(WORD_VOCABULARY), end_id=2)
    return token_files.read_token_lengths(spark, path)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document once and judge it by the current policy."""
    return quality_rules.judged(read_table(spark, data_dir, "documents"), "3")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that each document only repeats, exactly or with a few characters changed."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with this package's own byte-pair encoder."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer_file(WORD_VOCABULARY))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2,048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_VOCABULARY),
                                  end_id=1)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the 50-byte strings that earlier documents hold from all documents."""
    found = repeated_passages.drop_repeats(read_table(spark, data_dir, "documents"), digest=True)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.lower(F.hex("kept")).alias("kept_sha256"))


def compression_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by how well good and bad examples help to compress it."""
    return compression_quality.score_quality(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "labels"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in three bits at most."""
    return simhash.simhash_components(read_table(spark, data_dir, "documents"))


def source_word_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabularies of each language's sources and list what marks each source."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
