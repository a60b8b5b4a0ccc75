"""Generic DataFrame -> DataFrame operators.

They take column names as arguments and know nothing about wildfire layouts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions.dates import parse_month_first_timestamp


def select_available(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the wanted columns that exist, cast to the wanted type; absent ones are typed nulls."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        expr = F.col(src).cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(expr.alias(field.name))
    return df.select(*cols)


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop every column whose name matches a case-insensitive regular expression."""
    import re

    rx = re.compile(pattern, re.IGNORECASE)
    return df.drop(*[c for c in df.columns if rx.search(c)])


def project(df: DataFrame, mapping: dict[str, Column], schema: T.StructType) -> DataFrame:
    """Map a layout onto a fixed output schema; columns the mapping lacks are typed nulls."""
    cols = []
    for field in schema.fields:
        expr = mapping.get(field.name, F.lit(None))
        cols.append(expr.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name; missing columns become typed nulls."""
    return project(df, {c: F.col(c) for c in df.columns}, schema)


def union_by_name(dfs: Iterable[DataFrame], schema: T.StructType) -> DataFrame:
    """Bag union of DataFrames conformed to one schema."""
    return reduce(lambda a, b: a.unionByName(b), [conform(d, schema) for d in dfs])


def report_order(
    time_text: str,
    tiebreak: Sequence[str],
    order_as_text: bool = False,
    parsed: Column | None = None,
) -> list[Column]:
    """Descending sort order that puts the last report of a group first.

    A null report time wins; otherwise the latest parsed time; texts that do not
    parse rank below every parsed time, among themselves by larger text; remaining
    ties go to the larger tie-break columns (later rows in the export). With
    ``order_as_text`` the raw text decides, compared in code-point order.
    """
    raw = F.col(time_text)
    order = [raw.isNull().desc()]
    if order_as_text:
        order.append(raw.desc())
    else:
        ts = parsed if parsed is not None else parse_month_first_timestamp(raw)
        order += [ts.desc_nulls_last(), F.when(ts.isNull(), raw).desc_nulls_last()]
    order += [F.col(c).desc() for c in tiebreak]
    return order


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                rank_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows of every key group under ``order``.

    ``row_number`` with a limit filter plans a ``WindowGroupLimit`` that trims each
    group before the shuffle as well as after it, so a hot key ships only its local
    top rows from every map task.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_text: str,
    tiebreak: Sequence[str] = ("src_row",),
    order_as_text: bool = False,
    parsed: Column | None = None,
) -> DataFrame:
    """Keep each group's last report, whole."""
    return top_per_key(df, keys, report_order(time_text, tiebreak, order_as_text, parsed))


def max_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Independent maximum of each column per key, skipping nulls; null keys form a group."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def first_non_null(col: str, seq: str) -> Column:
    """Aggregate: the non-null value of the row with the smallest ``seq``."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(seq)))


def null_safe_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
                   how: str = "left") -> DataFrame:
    """Join where null keys match each other; the right side's key columns are dropped.

    Spark plans ``<=>`` keys as an equi-join (hash of a null-aware key), so this still
    shuffles or broadcasts like a plain equality join.
    """
    renamed = right
    for _, r in pairs:
        renamed = renamed.withColumnRenamed(r, f"_rk_{r}")
    cond = reduce(lambda a, b: a & b,
                  [left[lk].eqNullSafe(renamed[f"_rk_{rk}"]) for lk, rk in pairs])
    out = left.join(renamed, cond, how)
    if how in ("left_anti", "left_semi", "anti", "semi"):
        return out
    return out.drop(*[f"_rk_{rk}" for _, rk in pairs])


def keep_single_valued(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keep key groups whose non-null ``value`` takes exactly one distinct value.

    One aggregation with map-side combine: a group is unambiguous when its minimum
    and maximum agree. Ambiguous groups vanish entirely.
    """
    return (df.where(F.col(value).isNotNull())
            .groupBy(*keys)
            .agg(F.min(value).alias("_lo"), F.max(value).alias(value))
            .where(F.col("_lo") == F.col(value))
            .drop("_lo"))


def retain_unmatched(old: DataFrame, new: DataFrame, key: str,
                     broadcast_new: bool = False) -> DataFrame:
    """Rows of ``old`` whose key the new DataFrame lacks (exact comparison).

    ``broadcast_new`` ships the new keys to every task instead of shuffling ``old``;
    pass it only when the size of ``new`` is known to be small.
    """
    keys = new.select(key)
    return old.join(F.broadcast(keys) if broadcast_new else keys, on=key, how="left_anti")


def upsert(old: DataFrame, new: DataFrame, key: str, broadcast_new: bool = False) -> DataFrame:
    """New rows replace old rows of the same key whole; other old rows stay."""
    return new.unionByName(retain_unmatched(old, new, key, broadcast_new))


def assert_all_equal(df: DataFrame, col: str, value: str) -> None:
    """Raise unless every value of ``col`` equals ``value``; null counts as different."""
    bad = df.where(~F.col(col).eqNullSafe(F.lit(value))).limit(1).count()
    if bad:
        raise ValueError(f"column {col!r} holds values other than {value!r}")
