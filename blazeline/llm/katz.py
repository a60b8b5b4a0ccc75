"""Language-model scores by Katz backoff.

The model counts n-grams of the training documents. Good-Turing discounts take mass from
rare n-grams, and every context passes exactly that mass on to the words never seen after
it, in proportion to their probability in the shorter context.

``score_documents`` scores whole documents and exchanges only packed counts.
``train_model`` writes the same model as tables keyed by context, with which
``token_probabilities`` joins any tokens, from the longest context to the empty one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import broadcast_if_small, materialize, read_table
from blazeline.llm.ngram_blocks import RELIABLE, discounts, score_blocks

ORDER = 2
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = "\t\n\x0b\x0c\r"


def tokenize(text: Column) -> Column:
    """Words in lower case (A to Z only), then an end token, which no word can equal."""
    plain = F.translate(F.coalesce(text, F.lit("")), CAPITALS + SPACES, CAPITALS.lower() + " " * len(SPACES))
    return F.array_append(F.array_remove(F.split(plain, " "), ""), F.lit("\n"))


def spread_tokens(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """One row per token: ``key``, ``train``, the token's hash ``w`` and its contexts.

    ``c0`` is the empty context, ``c1`` the word before, ``c2`` the two before, and so on.
    Before the first word stand end tokens, as if another document had just ended.
    """
    words = F.transform(tokenize(F.col("text")), lambda w: F.xxhash64(w))
    zipped = F.arrays_zip(F.col("_w").alias("w"), *[
        F.concat(F.array_repeat(F.xxhash64(F.lit("\n")), k), F.col("_w")).alias(f"b{k}") for k in range(1, order)])
    rows = docs.select("key", "train", words.alias("_w")).select("key", "train", F.explode(zipped).alias("t"))
    rows = rows.where("t.w is not null").select("key", "train", "t.*").withColumn("c0", F.lit(0).cast("long"))
    for k in range(1, order):
        context = F.col("b1") if k == 1 else F.xxhash64(f"c{k - 1}", f"b{k}")
        rows = rows.withColumn(f"c{k}", context)
    return rows.select("key", "train", "w", *[f"c{k}" for k in range(order)])


def good_turing(counts: DataFrame) -> Callable[[Column], Column]:
    """The discounted count for a count, given the n-grams' ``count`` column.

    Where counts of counts don't give proper discounts, as in tiny texts, half an
    occurrence is taken instead.
    """
    few = counts.where(F.col("count") <= RELIABLE + 1).groupBy("count").agg(F.count("*").alias("n")).collect()
    values = discounts({r["count"]: r.n for r in few})  # at most six rows
    if not values:
        return lambda count: count - 0.5
    table = F.array(*[F.lit(v) for v in values])
    return lambda count: F.coalesce(F.get(table, count.cast("int") - 1), count.cast("double"))


def train_model(tokens: DataFrame, order: int = ORDER) -> tuple[list[DataFrame], list[DataFrame], float]:
    """Tables ``(context, w, p, count)`` and ``(context, backoff)`` for each context length.

    The last value is the probability of a word that training never saw.
    """
    probabilities, backoffs, unseen = [], [], 1.0
    for k in range(order):
        lower = [F.first(f"c{k - 1}").alias("lower")] if k else []
        grams = materialize(tokens.where("train").groupBy(F.col(f"c{k}").alias("context"), "w")
                            .agg(F.count("*").alias("count"), *lower), "ngram-counts")
        discounted = good_turing(grams)(F.col("count"))
        totals = grams.groupBy("context").agg(F.sum("count").alias("total"))
        joined = grams.join(broadcast_if_small(totals), "context").withColumn("p", discounted / F.col("total"))
        if not k:
            table = materialize(joined.select("context", "w", "p", "count"), "ngram-probabilities")
            kept = table.agg(F.sum("p")).first()[0]
            unseen = 1.0 if kept is None else max(1.0 - kept, 1e-12)
        else:
            below = probabilities[-1].select(F.col("context").alias("lower"), "w", F.col("p").alias("p_lower"))
            table = materialize(joined.join(below, ["lower", "w"]).select("context", "w", "p", "count", "p_lower"),
                                "ngram-probabilities")
            free = table.groupBy("context").agg((1 - F.sum("p")).alias("left"), (1 - F.sum("p_lower")).alias("open"))
            backoffs.append(materialize(free.select("context", F.when(
                F.col("open") > 1e-12, F.greatest("left", F.lit(1e-12)) / F.col("open")).otherwise(1.0).alias("backoff")),
                "backoff-weights"))
        probabilities.append(table)
    return probabilities, backoffs, unseen


def token_probabilities(tokens: DataFrame, model: tuple[list[DataFrame], list[DataFrame], float]) -> DataFrame:
    """``tokens`` with ``p``, and ``count``, how often training saw the token."""
    probabilities, backoffs, unseen = model
    scored = tokens
    for k, table in enumerate(probabilities):
        columns = [F.col("p").alias(f"p{k}")] + ([F.col("count")] if not k else [])
        scored = scored.join(broadcast_if_small(table.select(F.col("context").alias(f"c{k}"), "w", *columns)),
                             [f"c{k}", "w"], "left")
    for k, table in enumerate(backoffs, start=1):
        scored = scored.join(broadcast_if_small(table.select(F.col("context").alias(f"c{k}"), F.col("backoff").alias(f"a{k}"))),
                             f"c{k}", "left")
    shorter = F.coalesce("p0", F.lit(unseen))
    p = reduce(lambda low, k: F.coalesce(f"p{k}", F.coalesce(f"a{k}", F.lit(1.0)) * low), range(1, len(probabilities)), shorter)
    return scored.withColumn("p", p).withColumn("count", F.coalesce("count", F.lit(0)))


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """``docs(doc_id, text)`` without the text, with each document's scores.

    Documents are held out of training where crc32 of the id's text leaves 1 modulo 5. A
    null text is an empty one, which still has its end token. ``base_score`` is that of
    a smoothed unigram model, ``score`` that of the backoff model, both in log10.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    words = F.transform(tokenize(F.col("text")), lambda w: F.xxhash64(w))
    return score_blocks(docs.select("doc_id", held_out.alias("held_out"), words.alias("words")), order)


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document."""
    return score_documents(read_table(spark, root, "documents").select("doc_id", "text"))
