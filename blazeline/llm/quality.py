"""Quality rules with adaptive thresholds.

Every document gets a few measures of its whole text. Instead of one fixed cutoff for
the corpus, the allowed range of each measure comes from quantile sketches of the
documents of the same language and source. Sketches merge, so a small source borrows
the merged sketch of its language, and a small language that of the whole corpus,
without reading the documents again. Documents are then joined with the ranges of
their group and filtered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm.common import materialize, read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50

MEASURE_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def measure_text(text: str) -> tuple[int, ...]:
    """The ``MEASURE_FIELDS`` of one text; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    n_words = len(words)

    seen: dict[tuple, int] = {}
    repeated = bytearray(n_words)
    for i, window in enumerate(zip(words, words[1:], words[2:])):
        first = seen.setdefault(window, i)
        if first != i:
            repeated[first:first + 3] = repeated[i:i + 3] = b"\1\1\1"

    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        n_words,
        len(b"".join(words).decode()),
        sum(data.count(s) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        sum(repeated),
        sum(map(str.isupper, text)),
    )


def measure_documents(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """The columns of ``docs``, the measures of ``text`` and whether it fails the base rule.

    The base rule rejects texts of under 50 words and texts of which more than half
    the words lie in repeated three-word windows. A null text is an empty one. The text
    itself is returned only on request.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure_text(t.as_py() or "") for t in batch["text"]]
            out = batch if keep_text else batch.drop_columns("text")
            for k, name in enumerate(MEASURE_FIELDS):
                out = out.append_column(name, pa.array([r[k] for r in rows], pa.int64()))
            yield out

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if keep_text or f.name != "text"]
    schema = ", ".join(fields + [f"{name} long" for name in MEASURE_FIELDS])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.mapInArrow(measure, schema).withColumn("base_failed", failed)


@dataclass(frozen=True)
class Rule:
    """A measure whose value must stay within a fence around its group's quartiles.

    The fence is ``spread`` times the distance between the quartiles beyond them, but
    at least ``slack``, so a group of nearly equal values doesn't reject ordinary ones.
    """

    name: str
    value: Column
    slack: float
    spread: float = 4.0
    low: bool = False


def default_rules() -> tuple[Rule, ...]:
    words = F.greatest("n_words", F.lit(1))
    return (
        Rule("symbols_per_word", F.col("n_symbols") / words, slack=0.1),
        Rule("word_length", F.col("word_chars") / words, slack=3.0, low=True),
        Rule("capitals", F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), slack=0.2),
        Rule("repeated_words", F.col("n_repeat_words") / words, slack=0.45),
        Rule("repeated_lines", F.col("n_dup_lines") / words, slack=0.05),
    )


def group_fences(measured: DataFrame, rules: tuple[Rule, ...], min_group: int = 200) -> DataFrame:
    """One row per (lang, source) with the allowed range of every rule.

    Sketches cover all documents that pass the base rule. A group of fewer than
    ``min_group`` such documents takes the ranges of its language; a language of fewer
    takes those of all documents.
    """
    sound = ~F.col("base_failed")
    groups = measured.groupBy("lang", "source").agg(
        F.count_if(sound).alias("n"),
        *[F.kll_sketch_agg_double(F.when(sound, r.value)).alias(r.name) for r in rules])
    groups = materialize(groups, "quality-sketches")

    def merged(*by: str) -> DataFrame:
        prefix = "lang_" if by else "all_"
        return groups.groupBy(*by).agg(
            F.sum("n").alias(prefix + "n"),
            *[F.kll_merge_agg_double(r.name).alias(prefix + r.name) for r in rules])

    joined = (groups.alias("g")
              .join(merged("lang").withColumnRenamed("lang", "_lang"),
                    F.col("g.lang").eqNullSafe(F.col("_lang")))
              .join(F.broadcast(merged()), F.lit(True)))  # one row
    fences = []
    for r in rules:
        sketch = (F.when(F.col("n") >= min_group, F.col(r.name))
                  .when(F.col("lang_n") >= min_group, F.col("lang_" + r.name))
                  .otherwise(F.col("all_" + r.name)))
        quartile = lambda q, s=sketch: F.when(
            F.kll_sketch_get_n_double(s) > 0, F.kll_sketch_get_quantile_double(s, F.lit(q)))
        margin = F.greatest(r.spread * (quartile(0.75) - quartile(0.25)), F.lit(r.slack))
        fences.append((quartile(0.75) + margin).alias("high_" + r.name))
        if r.low:
            fences.append((quartile(0.25) - margin).alias("low_" + r.name))
    return joined.select("lang", "source", *fences)


def judge_documents(measured: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """Add ``kept``: the base rule holds and every measure lies within its group's fence."""
    rules = rules or default_rules()
    fences = group_fences(measured, rules).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    inside = ~F.col("base_failed")
    for r in rules:
        # Without any sound document there is no fence, and all fail the base rule anyway.
        inside &= F.coalesce(r.value <= F.col("high_" + r.name), F.lit(True))
        if r.low:
            inside &= F.coalesce(r.value >= F.col("low_" + r.name), F.lit(True))
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return measured.join(fences, same_group, "left").select(*measured.columns, inside.alias("kept"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return judge_documents(materialize(measure_documents(docs), "quality-measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_capitals", "lang", "source")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns, whatever these are called.

    Each row is judged by its own text, language and source; repeated rows share their
    fate. Null languages and sources form groups of their own.
    """
    read = ("text", "lang", "source")
    rest = F.struct(*[c for c in docs.columns if c not in read], F.lit(0).alias("_")).alias("_rest")
    measured = measure_documents(docs.select(*read, rest), keep_text=True)
    judged = judge_documents(materialize(measured, "quality-measures")).where("kept")
    return judged.select(*[F.col(c) if c in read else F.col("_rest")[c].alias(c) for c in docs.columns])
