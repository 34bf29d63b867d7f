"""Shards by jump consistent hashing: stable keys, no ring table, least movement on growth."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.positions import with_positions


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each 64-bit key.

    A key's shard is the last of its jumps below ``shards``. Each jump depends only on the
    key and the jump before it, so adding a shard moves a key only if it jumps into it.
    """
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    landing = np.zeros(len(state), np.float64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = landing[moving].astype(np.int64)
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        reach = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        landing[moving] = np.floor((shard[moving] + 1) * reach)
        moving = moving[landing[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type; equal keys, nulls included, share a shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def assigned(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy(), shards))

    return assigned(F.xxhash64(key))


def shard_documents(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every document to a shard by its id and give it a slot there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 16 for the record's header),
    ``text_crc32``, ``law`` ("key": id and shard count decide), ``shard``, ``slot``
    (gapless from 0 in each shard) and ``grown_shard``, the shard if there were one more.
    A null text counts as empty, a null id is a key like any other, repeated ids share a
    shard, and other columns are ignored. No rows give no rows.
    """
    key = F.col(doc_id)
    rows = docs.select(
        key.alias("doc_id"),
        (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"))
    placed = with_positions(rows, ["shard"], ["doc_id", "size", "text_crc32"], "slot")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
