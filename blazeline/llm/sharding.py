"""Shuffled sharding: a Feistel permutation of global row numbers.

Every row gets a gapless global number from its content, not from the way the table
happens to be partitioned. A keyed Feistel network permutes these numbers; where it
leaves the range ``[0, rows)`` it is applied again (cycle walking), so the result is
a permutation of exactly that range. Number ``p`` goes to shard ``p % shards``, slot
``p // shards``: shard sizes differ by one row at most, and anyone who knows a row's
number, the row count and the seed can compute its place without looking at data.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blazeline.llm.common import read_table

ROUNDS = 6
ROWS_PER_BUCKET = 20_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _scramble(half: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit mixer, the round function of the network."""
    x = (half + np.uint64(key)) * _MIX
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def permute(numbers: np.ndarray, rows: int, seed: int) -> np.ndarray:
    """Map each number of ``[0, rows)`` to its place in the shuffled order."""
    half_bits = max(1, math.ceil(math.log2(max(rows, 2)) / 2))
    bits, mask = np.uint64(half_bits), np.uint64((1 << half_bits) - 1)
    keys = np.random.Generator(np.random.Philox(seed)).integers(0, 2**63, ROUNDS)
    out = np.asarray(numbers, dtype=np.uint64).copy()
    walking = np.ones(len(out), dtype=bool)
    while walking.any():
        left, right = out[walking] >> bits, out[walking] & mask
        for key in keys:
            left, right = right, left ^ (_scramble(right, int(key)) & mask)
        out[walking] = (left << bits) | right
        walking = out >= np.uint64(rows)
    return out.astype(np.int64)


def number_rows(df: DataFrame, rows: int, column: str = "row_number") -> DataFrame:
    """Add a gapless number from 0 that depends only on the rows' contents.

    Rows are ordered by hash bucket, then hash, then value. Buckets hold about
    ``ROWS_PER_BUCKET`` rows however large the table is; equal rows are
    interchangeable. Only one row per bucket meets in a single task.
    """
    buckets = -(-rows // ROWS_PER_BUCKET) or 1
    key = F.xxhash64(*df.columns)
    keyed = df.withColumn("_key", key).withColumn("_bucket", F.pmod("_key", F.lit(buckets)))
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_bucket").orderBy("_key", *df.columns)
    return (keyed.withColumn("_place", F.row_number().over(inside))
            .join(starts, "_bucket")
            .select(*df.columns, (F.col("_start") + F.col("_place") - 1).alias(column)))


def shard_rows(df: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    All columns of ``df`` must be orderable. Null values are ordinary values; an
    empty table gives an empty result.
    """
    rows = df.count()

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), rows, seed))

    return (number_rows(df, rows, "_number")
            .withColumn("_number", shuffled("_number"))
            .withColumn("shard", (F.col("_number") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_number") / shards))
            .drop("_number"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shuffled shards of equal row counts.

    A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"))
    return shard_rows(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
