"""Mixing sources to target weights by hierarchical budgeting, in DataFrame operations only.

Documents hang on a tree of domain, language and source. A token budget enters at the
top and flows down: at every node it is shared among the children by weight. A child
that can't use its share, because even ``max_epochs`` passes over its documents hold
fewer tokens, takes what it can, and its siblings share the rest by weight. Only what
all siblings together can't use goes to the node's own siblings, since a node asks for
no more than its children can supply.

Each leaf then takes whole passes over its documents plus, from one more pass, the
documents at the front of a seeded shuffle until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blazeline.llm.common import broadcast_if_small, materialize, read_table

LEVELS = ("domain", "lang", "source")
LONG_FORM_WORDS = 1000
MAX_EPOCHS = 4
DOCUMENTS_PER_BUCKET = 5_000


def count_tokens(text: Column) -> Column:
    """Words of a text, the unit of the budgets; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(leaves: DataFrame, budget: Column, weights: Mapping[tuple, float] | None = None,
                 levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Add ``budget`` to ``leaves``, which have the ``levels`` and their ``capacity``.

    ``weights`` maps a path from the top, such as ``("long", "en")``, to the node's weight
    among its siblings; others weigh 1. Missing names (null) are ordinary names.
    """
    leaves = leaves.withColumn("_budget", F.least(budget.cast("double"), F.sum("capacity").over(Window.partitionBy(F.lit(0)))))
    for depth in range(len(levels)):
        path = list(levels[:depth + 1])
        # One row stands for each child; its capacity is that of all leaves below.
        child = Window.partitionBy(*path)
        weight = F.lit(1.0)
        for names, value in (weights or {}).items():
            if len(names) == len(path):
                match = F.lit(True)
                for level, name in zip(path, names):
                    match &= F.col(level).eqNullSafe(F.lit(name))
                weight = F.when(match, F.lit(float(value))).otherwise(weight)
        leaves = (leaves.withColumn("_all", F.sum("capacity").over(child).cast("double"))
                  .withColumn("_weight", weight)
                  .withColumn("_one", F.row_number().over(child.orderBy(*levels)) == 1))
        # A child gets its weight times one common rate, or all it has. In the order in which
        # children run short, the rate for what is left rises while they do, then falls.
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        order = siblings.orderBy(F.col("_all") / F.col("_weight"), *levels).rowsBetween(Window.unboundedPreceding, -1)
        once = lambda name: F.when(F.col("_one"), F.col(name)).otherwise(0.0)
        used = F.coalesce(F.sum(once("_all")).over(order), F.lit(0.0))
        weighed = F.coalesce(F.sum(once("_weight")).over(order), F.lit(0.0))
        left = F.sum(once("_weight")).over(siblings) - weighed
        leaves = leaves.withColumn("_rate", F.when(F.col("_one"), (F.col("_budget") - used) / left))
        leaves = leaves.withColumn("_budget", F.least("_all", F.col("_weight") * F.max("_rate").over(siblings)))
    return leaves.select(*levels, "capacity", F.round("_budget").cast("long").alias("budget"))


def mix_documents(docs: DataFrame, weights: Mapping[tuple, float] | None = None, tokens: int | None = None,
                  max_epochs: int = MAX_EPOCHS, seed: int = 11, id_column: str = "doc_id") -> DataFrame:
    """Select documents so that the tree's nodes get their shares of ``tokens``.

    ``docs`` has ``domain``, ``lang``, ``source`` and ``n_tokens``; the default budget is
    the number of tokens there are. Every selected row is returned once for each pass that
    takes it, numbered by ``epoch`` from 1. A leaf goes over its budget by less than one
    document. Documents without tokens aren't selected.
    """
    docs = docs.where("n_tokens > 0")
    draw = F.xxhash64(F.lit(seed), *docs.columns)
    stats = materialize(docs.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("held"), F.count("*").alias("docs")),
                        "mixture-leaves")
    total = F.lit(tokens if tokens is not None else stats.agg(F.sum("held")).first()[0] or 0)
    budgets = share_budget(stats.withColumn("capacity", F.col("held") * max_epochs), total, weights)
    # Aliased apart from the documents' own columns, and joined where null equals null.
    leaves = materialize(budgets.alias("b").join(stats.alias("s"), _same("b", "s")).select(
        *[F.col("b." + c).alias("_" + c) for c in LEVELS],
        F.floor(F.col("budget") / F.col("held")).alias("_passes"),
        (F.col("budget") % F.col("held")).alias("_rest"),
        F.ceil(F.col("docs") / DOCUMENTS_PER_BUCKET).alias("_buckets")), "mixture-budgets")

    at_leaf = F.lit(True)
    for c in LEVELS:
        at_leaf &= F.col(c).eqNullSafe(F.col("_" + c))
    placed = (docs.join(broadcast_if_small(leaves), at_leaf).withColumn("_draw", draw)
              .withColumn("_bucket", F.pmod("_draw", F.col("_buckets"))))
    # The shuffled order is by bucket, then draw, so only the bucket in which a leaf's
    # budget ends has to be put in order row by row.
    names = ["_" + c for c in LEVELS]
    sums = placed.groupBy(*names, "_bucket").agg(F.sum("n_tokens").alias("_held"))
    before = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(sums.withColumn("_start", F.coalesce(F.sum("_held").over(before), F.lit(0))), "mixture-buckets")
    starts = starts.select(*[F.col(n).alias("s" + n) for n in names], F.col("_bucket").alias("s_bucket"), "_start", "_held")
    in_bucket = F.col("_bucket") == F.col("s_bucket")
    for n in names:
        in_bucket &= F.col(n).eqNullSafe(F.col("s" + n))
    placed = placed.join(broadcast_if_small(starts), in_bucket)

    whole = placed.where(F.col("_start") + F.col("_held") <= F.col("_rest")).withColumn("_taken", F.lit(1))
    none = placed.where("_start >= _rest").withColumn("_taken", F.lit(0))
    ahead = Window.partitionBy(*names, "_bucket").orderBy("_draw", id_column).rowsBetween(Window.unboundedPreceding, -1)
    edge = placed.where((F.col("_start") < F.col("_rest")) & (F.col("_start") + F.col("_held") > F.col("_rest")))
    edge = edge.withColumn("_taken", (F.col("_start") + F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0))
                                      < F.col("_rest")).cast("int"))
    chosen = whole.unionByName(none).unionByName(edge).withColumn("_copies", F.col("_passes") + F.col("_taken"))
    return chosen.where("_copies > 0").select(
        *docs.columns, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias("epoch"))


def _same(left: str, right: str) -> Column:
    match = F.lit(True)
    for c in LEVELS:
        match &= F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return match


def _described(docs: DataFrame, *columns) -> DataFrame:
    """The columns with ``n_tokens`` and ``domain``: ``long`` from 1000 words on, else ``short``."""
    n_tokens = count_tokens(F.col("text"))
    form = F.when(n_tokens >= LONG_FORM_WORDS, "long").otherwise("short")
    return docs.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), form.alias("domain"), *columns)


def mix_table(docs: DataFrame) -> DataFrame:
    """Mix documents by form, language and source with equal weights among siblings.

    Returns each selected row as the struct ``row``, whatever its columns are called, with
    ``domain``, ``n_tokens`` and ``epoch``.
    """
    return mix_documents(_described(docs, F.struct(*docs.columns).alias("row")))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the training mixture, once for each epoch that takes them."""
    docs = _described(read_table(spark, root, "documents"), F.xxhash64("text").alias("text_key"))
    return mix_documents(materialize(docs, "document-lengths")).select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch")
