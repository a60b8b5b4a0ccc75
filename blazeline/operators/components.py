"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blazeline.config import Scratch


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the smallest id names the component.

    Alternates two steps: every node's larger neighbours, then its smaller ones, are linked
    to the smallest node in sight, until each component is a star around its smallest
    member. Minima combine before the shuffle, and the joins are plain equi-joins whose
    large keys Spark splits. An id that is only linked with itself is its own component.
    """
    scratch = Scratch(links.sparkSession, "components")
    alone = scratch.write(links.where("a = b").select(F.col("a").alias("id")).distinct())
    stars = scratch.write(_star_links(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                      .where("a <> b").distinct()))
    before = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        after = scratch.write(_star_links(large))
        scratch.remove(stars)
        stars, now = after, _fingerprint(after)
        if now == before:
            break
        before = now
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    centres = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    linked = members.unionByName(centres)
    return linked.unionByName(alone.join(linked, "id", "left_anti").select("id", F.col("id").alias("component")))


def _star_links(links: DataFrame) -> DataFrame:
    """``a`` and its neighbours join the lowest of them, for links with ``a > b``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lowest.select("a", F.col("low").alias("b")).unionByName(moved).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
                           F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first())
