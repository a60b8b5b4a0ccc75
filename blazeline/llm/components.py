"""Connected components of links that must be searched in blocks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blazeline.llm.common import materialize
from blazeline.operators.components import connected_components

CROWD = 10  # members of a block beyond which not every two of them are paired


def components_in_blocks(blocks: DataFrame, verify: Callable[[DataFrame], DataFrame],
                         likely: Callable[[Column, Column], Column] | None = None,
                         meet: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components of the links between ids that share a block and pass ``verify``.

    ``blocks`` has distinct rows ``(block, id)`` and is read twice; ``verify`` takes
    distinct pairs ``(a, b)`` and returns those that are linked. The result is
    ``(id, component)`` for linked ids. It equals the components over *all* pairs within
    the blocks, without forming them:

    1. every id is compared with one centre, the best connected in its blocks;
    2. ids still apart from the centre of a block are compared with that centre;
    3. in blocks that still hold several components, what lies outside the largest is
       compared with every id of the other components.

    Members of one component need no comparison, so a block full of near copies costs
    a few pairs per member, and the third step sees only the stragglers.

    With ``likely``, ``blocks`` also has a column ``sketch``, and only pairs whose two
    sketches pass it are formed at all.

    With ``meet``, the third step leaves blocks of more than ``CROWD`` ids to it. It takes
    ``(hub, id, component, strays)``, one crowd for each hub, where ``strays`` marks ids outside
    the hub's component. It returns pairs ``(a, b)`` of different components, among them all
    that ``verify`` would link.
    """
    sketch = ["sketch"] if likely else []

    def may_link(one: str, other: str) -> Column:
        return likely(F.col(one), F.col(other)) if likely else F.lit(True)

    shared = blocks.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    blocks = materialize(blocks.join(shared, "block"), "shared-blocks")
    # Who meets many others lies in the middle of its group, and makes the best centre.
    known = blocks.groupBy("id").agg(F.sum("n").alias("met"))
    centres = blocks.join(known, "id").groupBy("block").agg(F.max(F.struct("met", "id", *sketch)).alias("centre"))
    spokes = materialize(blocks.join(centres, "block")
                         .where((F.col("id") != F.col("centre.id")) & may_link("sketch", "centre.sketch"))
                         .select("id", F.struct("centre.met", "centre.id").alias("centre")).distinct(), "block-centres")

    first = spokes.groupBy("id").agg(F.max("centre").alias("centre")).select("id", F.col("centre.id").alias("centre"))
    spokes = spokes.select("id", F.col("centre.id").alias("centre"))
    links = materialize(verify(_pairs(first, "id", "centre")), "block-links")
    labels = connected_components(links)

    again = _apart(spokes, labels, "id", "centre")
    links = links.unionByName(materialize(verify(_pairs(again, "id", "centre")), "block-links"))
    labels = connected_components(links)

    named = (blocks.join(labels, "id", "left")
             .select("block", "id", F.coalesce("component", "id").alias("component"), *sketch))
    sizes = named.groupBy("block", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("block").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("members"),
                                      F.count("*").alias("components")).where("components > 1")
    mixed = materialize(named.join(main.drop("components"), "block"), "block-stragglers")
    crowded = mixed.where(F.col("members") > CROWD)
    if meet:
        mixed = mixed.where(F.col("members") <= CROWD)
    outside = mixed.where("component <> main").select("block", F.col("id").alias("a"), F.col("component").alias("_own"),
                                                      *[F.col(c).alias("_sketch") for c in sketch])
    rest = (outside.join(mixed, "block")
            .where((F.col("component") != F.col("_own"))
                   & ((F.col("component") == F.col("main")) | (F.col("a") < F.col("id")))
                   & may_link("_sketch", "sketch")))
    tried = _pairs(spokes, "id", "centre")
    untried = _pairs(rest, "a", "id")
    if meet:
        untried = untried.unionByName(_pairs(meet(_crowds(crowded)), "a", "b")).distinct()
    untried = untried.join(tried, ["a", "b"], "left_anti")
    links = links.unionByName(materialize(verify(untried), "block-links"))
    return connected_components(links)


def _crowds(crowded: DataFrame) -> DataFrame:
    """Members of crowded blocks, each beside the hub of its block, which meets most others in such blocks."""
    known = crowded.groupBy("id").agg(F.sum("members").alias("met"))
    hubs = crowded.join(known, "id").groupBy("block").agg(F.max(F.struct("met", "id", "component")).alias("hub"))
    return crowded.join(hubs, "block").select(
        F.col("hub.id").alias("hub"), "id", "component", (F.col("component") != F.col("hub.component")).alias("strays")).distinct()


def _pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Distinct unordered pairs as ``(a, b)`` with ``a < b``."""
    return df.select(F.least(left, right).alias("a"), F.greatest(left, right).alias("b")).distinct()


def _apart(df: DataFrame, labels: DataFrame, left: str, right: str) -> DataFrame:
    """Rows whose two ids lie in different components."""
    named = df
    for side in (left, right):
        side_labels = labels.select(F.col("id").alias(side), F.col("component").alias("_" + side))
        named = named.join(side_labels, side, "left")
    return named.where(F.coalesce("_" + left, left) != F.coalesce("_" + right, right)).select(left, right)
