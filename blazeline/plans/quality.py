"""Yearly quality profile: log-scale box statistics of ten measures.

The statistics are computed on ``ln(value)`` of positive values, so null, zero and
negative values drop out (and are counted). Exact quartiles interpolate linearly between
neighbouring ranks, found by counting narrow value ranges first; the approximate variant uses ``percentile_approx`` sketches
that merge map-side. Whiskers and outliers need the quartiles first, so they take
a second pass joined to the (small) per-group statistics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = [
    "ics_wildfire_fatalities_civ",
    "ics_wildfire_fatalities_tot",
    "ics_wildfire_area",
    "ics_wildfire_struct_destroyed",
    "ics_wildfire_struct_threatened",
    "ics_wildfire_cost",
    "ics_wildfire_evacuation_tot",
    "ics_wildfire_evacuation_civ",
    "ics_wildfire_injuries_tot",
    "ics_wildfire_injuries_civ",
]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR = 1.5
RANGES_PER_LOG = 64         # a value range is about 1.6 % wide

# The statistics have ten rows per calendar year. They are computed by a shuffle
# stage, so adaptive execution sees their real size and broadcasts them to the
# joins below; no hint is needed.


def unpivot_measures(series: DataFrame, with_id: bool = False) -> DataFrame:
    """Long form: one (year, name, value) row per incident row and measure, nulls kept."""
    ids = [F.year("ics_wildfire_ignition_date").cast("int").alias("year")]
    if with_id:
        ids.append(F.col("ics_id"))
    wide = series.select(*ids, *[F.col(m).cast("double").alias(m) for m in MEASURES])
    id_cols = ["year", "ics_id"] if with_id else ["year"]
    return wide.unpivot(id_cols, MEASURES, "name", "value")


def _positive_logs(long: DataFrame) -> DataFrame:
    return (long.where(F.col("year").isNotNull() & (F.col("value") > 0))
            .withColumn("lv", F.ln("value")))


def _counts(long: DataFrame) -> DataFrame:
    v = F.col("value")
    return (long.where(F.col("year").isNotNull())
            .groupBy("year", "name")
            .agg(F.count_if(v > 0).alias("n"),
                 F.count_if(v.isNull() | (v <= 0)).alias("n_dropped")))


def exact_log_quartiles(long: DataFrame) -> DataFrame:
    """Per (year, name): ``lq1, lmedian, lq3``, linear interpolation at (n-1)p of sorted logs.

    ``q1, median, q3`` are the same as values. Equal values are counted first. Counts of
    narrow value ranges then tell which ranges hold the wanted ranks, and only the values
    of those are sorted, so no task sees a whole group.
    """
    group = ["year", "name"]
    counts = (_positive_logs(long).groupBy(*group, "lv").agg(F.count("*").alias("_c"))
              .withColumn("_range", F.floor(F.col("lv") * RANGES_PER_LOG)))
    ranges = counts.groupBy(*group, "_range").agg(F.sum("_c").alias("_in"))
    # A double's log spans about 1,450, which bounds the ranges of a group.
    part = Window.partitionBy(*group)
    ranges = (ranges.withColumn("_before", F.sum("_in").over(part.orderBy("_range")) - F.col("_in"))
              .withColumn("_n", F.sum("_in").over(part)))
    place = {k: (F.col("_n") - 1) * p for k, p in QUARTILES.items()}
    ranks = {k: (F.floor(h) + 1, F.ceil(h) + 1) for k, h in place.items()}

    def holds(first: Column, last: Column) -> Column:
        return reduce(lambda x, y: x | y, [r.between(first, last) for pair in ranks.values() for r in pair])

    wanted = ranges.where(holds(F.col("_before") + 1, F.col("_before") + F.col("_in")))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*group, "_range").orderBy("lv"))
    ranked = (counts.join(wanted, [*group, "_range"])
              .withColumn("_last", upto).withColumn("_first", F.col("_last") - F.col("_c") + 1))
    picks = []
    for k, (lo, hi) in ranks.items():
        for side, rank in (("lo", lo), ("hi", hi)):
            picks.append(F.max(F.when(rank.between(F.col("_first"), F.col("_last")), F.col("lv"))).alias(f"_{side}_{k}"))
        picks.append(F.max(place[k] - F.floor(place[k])).alias(f"_f_{k}"))
    picked = ranked.groupBy(*group).agg(*picks)
    logs = picked.select(*group, *[
        (F.col(f"_lo_{k}") + F.col(f"_f_{k}") * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(f"l{k}") for k in QUARTILES])
    return logs.withColumns({k: F.exp(f"l{k}") for k in QUARTILES})


def approx_log_quartiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per (year, name): quartiles from ``percentile_approx`` and their logs.

    The log is monotonic, so ranking the values ranks their logs; each quartile is
    a value of the group.
    """
    pos = _positive_logs(long)
    q = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    g = pos.groupBy("year", "name").agg(q.alias("_q"))
    return g.select("year", "name", *[F.col("_q")[i].alias(k) for i, k in enumerate(QUARTILES)],
                    *[F.ln(F.col("_q")[i]).alias(f"l{k}") for i, k in enumerate(QUARTILES)])


def fences(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("lq3") - F.col("lq1")
    return (quartiles
            .withColumn("lo_fence", F.col("lq1") - WHISKER_IQR * iqr)
            .withColumn("hi_fence", F.col("lq3") + WHISKER_IQR * iqr))


def box_stats(long: DataFrame, approx: bool = False) -> DataFrame:
    """Per (year, name): n, n_dropped, whiskers, quartiles and outlier count.

    The measures feed three branches (counts, quartiles, whiskers), so they are
    materialized once with a reliable checkpoint in the shared checkpoint folder
    instead of recomputing the whole incident series for each branch.
    """
    long = long.checkpoint()
    quart = approx_log_quartiles(long) if approx else exact_log_quartiles(long)
    stats = fences(quart)
    lv, value = F.col("lv"), F.col("value")
    whiskers = (_positive_logs(long)
                .join(stats, ["year", "name"])
                .groupBy("year", "name")
                .agg(F.min(F.when(lv >= F.col("lo_fence"), value)).alias("whisker_low"),
                     F.max(F.when(lv <= F.col("hi_fence"), value)).alias("whisker_high"),
                     F.count_if((lv < F.col("lo_fence")) | (lv > F.col("hi_fence")))
                     .alias("n_outliers")))
    out = (_counts(long)
           .join(stats, ["year", "name"], "left")
           .join(whiskers, ["year", "name"], "left"))
    return out.select(
        "year", "name", "n", "n_dropped", "whisker_low",
        "q1", "median", "q3",
        "whisker_high", F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"))


def outlier_rows(series: DataFrame) -> DataFrame:
    """Incident values outside the yearly fences (values on a fence are inside)."""
    long = unpivot_measures(series, with_id=True).checkpoint()
    stats = fences(exact_log_quartiles(long))
    pos = _positive_logs(long).join(stats, ["year", "name"])
    return (pos.where((F.col("lv") < F.col("lo_fence")) | (F.col("lv") > F.col("hi_fence")))
            .select("year", "name", "ics_id", "value"))
