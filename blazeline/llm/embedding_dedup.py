"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's projections on random directions form its hash; the smaller the
angle between two vectors, the more signs agree. Vectors of one label that share a hash
in any of several tables are compared exactly, in blocks of rows as matrix products, so
a crowded bucket is many block pairs spread over tasks rather than one large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import materialize, read_table
from blazeline.operators.components import connected_components

COSINE = 0.93
TABLES, BITS = 24, 12       # finds 99.7 % of the pairs right at the threshold
BLOCK_ROWS = 512
SEED = 23


def _directions(dimensions: int) -> np.ndarray:
    return np.random.Generator(np.random.Philox(SEED)).standard_normal((dimensions, TABLES * BITS))


def sign_hashes(vectors: np.ndarray) -> np.ndarray:
    """One bucket number per vector and table."""
    signs = (vectors @ _directions(vectors.shape[1]) > 0).reshape(len(vectors), TABLES, BITS)
    return signs @ (1 << np.arange(BITS))


def _bucket_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        frame["size"] = frame.vector.map(len)
        for size, rows in frame.groupby("size"):
            hashes = sign_hashes(np.stack(rows.vector.to_numpy()))
            yield pd.DataFrame({
                "id": np.repeat(rows.id.to_numpy(), TABLES), "label": np.repeat(rows.label.to_numpy(), TABLES),
                "size": size, "table": np.tile(np.arange(TABLES), len(rows)), "bucket": hashes.reshape(-1)})


def _compare_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Linked pairs of each pair of blocks: ids and vectors on the left and on the right."""
    for frame in frames:
        for row in frame.itertuples():
            left, right = (np.stack(v).astype(np.float64) for v in (row.left_vectors, row.right_vectors))
            near = left @ right.T >= COSINE
            i, j = np.nonzero(near)
            a, b = np.asarray(row.left_ids)[i], np.asarray(row.right_ids)[j]
            once = a < b if row.left_part == row.right_part else a != b
            yield pd.DataFrame({"a": np.minimum(a, b)[once], "b": np.maximum(a, b)[once]})


def link_vectors(vectors: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct unit ``vectors(id, label, vector)`` with a high cosine."""
    buckets = materialize(vectors.mapInPandas(_bucket_rows, "id long, label int, size int, table int, bucket int"), "sign-buckets")
    key = ["label", "size", "table", "bucket"]
    sizes = buckets.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS)
    blocks = (buckets.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("id"), parts)).join(vectors.drop("label"), "id")
              .groupBy(*key, "part").agg(F.collect_list(F.struct("id", "vector")).alias("rows")))
    blocks = materialize(blocks, "vector-blocks")
    side = lambda name: blocks.select(*key, F.col("part").alias(name + "_part"), F.col("rows.id").alias(name + "_ids"),
                                      F.col("rows.vector").alias(name + "_vectors"))
    pairs = side("left").join(side("right"), key).where("left_part <= right_part").drop(*key)
    return pairs.mapInPandas(_compare_blocks, "a long, b long").distinct()


def group_vectors(embeddings: DataFrame) -> DataFrame:
    """Each of ``embeddings(vec_id, embedding, label)`` with its links and its component.

    Only vectors of equal, non-null labels are compared. Null, empty and zero vectors and
    those with a null or non-finite component link with nothing. Equal vectors are
    compared as one, and each still counts as a link of the others.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("label").isNotNull() & F.coalesce((norm > 0) & (norm < float("inf")), F.lit(False))
    unit = F.transform(values, lambda x: x / norm)
    keyed = materialize(embeddings.select(
        "vec_id", "label", F.when(usable, unit).alias("vector")).withColumn(
        "id", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector"))), "unit-vectors")
    copies = keyed.where("id is not null").groupBy("id").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("lowest"),
        F.first("label").alias("label"), F.first("vector").alias("vector"))
    copies = materialize(copies, "distinct-vectors")
    links = materialize(link_vectors(copies.select("id", "label", "vector")), "vector-links")

    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = (both.join(copies.select(F.col("id").alias("b"), "copies"), "b")
              .groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others")))
    components = connected_components(links)
    named = copies.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    heads = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    groups = named.join(heads, "component").join(others, "id", "left").select(
        "id", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component_id = F.coalesce("component_id", "vec_id")
    return keyed.join(groups, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept"))


def find_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding."""
    return group_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
