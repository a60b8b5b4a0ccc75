"""Yearly box statistics, outliers and approximate distinct counts against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from blazeline import jobs
from blazeline.plans import quality, series


def _series_rows(spark, values):
    rows = [(f"id{i}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "ics_id string, ics_wildfire_area double")
    from pyspark.sql import functions as F

    from blazeline.operators.relational import conform
    from blazeline.schemas import INCIDENT_SCHEMA

    dated = df.withColumn("ics_wildfire_ignition_date", F.lit("2010-06-01").cast("date"))
    return conform(dated, INCIDENT_SCHEMA)


def test_box_stats_hand_case(spark):
    df = _series_rows(spark, [0.0, None, 1.0, 10.0, 100.0, 1000.0, 1e9])
    stats = {r.name: r for r in quality.box_stats(quality.unpivot_measures(df)).collect()}
    s = stats["ics_wildfire_area"]
    assert (s.n, s.n_dropped) == (5, 2)
    assert (s.q1, s.median, s.q3) == pytest.approx((10.0, 100.0, 1000.0))
    assert (s.whisker_low, s.whisker_high, s.n_outliers) == (1.0, 1000.0, 1)
    empty = stats["ics_wildfire_cost"]
    assert (empty.n, empty.n_dropped, empty.q1, empty.n_outliers) == (0, 7, None, 0)
    outliers = quality.outlier_rows(df).collect()
    assert [(r.ics_id, r.value) for r in outliers] == [("id6", 1e9)]


def _brute(values):
    logs = np.sort(np.log(np.array([v for v in values if v is not None and v > 0])))
    n = len(logs)
    if n == 0:
        return n, None
    q = [np.quantile(logs, p, method="linear") for p in (0.25, 0.5, 0.75)]
    iqr = q[2] - q[0]
    lo, hi = q[0] - 1.5 * iqr, q[2] + 1.5 * iqr
    inside = [v for v in logs if lo <= v <= hi]
    return n, (math.exp(q[0]), math.exp(q[1]), math.exp(q[2]), math.exp(min(inside)),
               math.exp(max(inside)), int(sum(1 for v in logs if v < lo or v > hi)), logs)


@pytest.fixture(scope="module")
def series_groups(spark, sf001):
    groups = defaultdict(list)
    for r in jobs.all_incidents(spark, sf001).collect():
        if r.ics_wildfire_ignition_date is None:
            continue
        for m in quality.MEASURES:
            groups[(r.ics_wildfire_ignition_date.year, m)].append(r[m])
    return groups


def test_exact_profile_matches_numpy(spark, sf001, series_groups):
    got = {(r.year, r.name): r for r in jobs.yearly_qc_profile(spark, sf001).collect()}
    assert set(got) == set(series_groups)
    for key, values in series_groups.items():
        n, ref = _brute(values)
        r = got[key]
        assert r.n == n and r.n + r.n_dropped == len(values)
        if ref is None:
            assert r.q1 is None and r.n_outliers == 0
            continue
        q1, med, q3, wl, wh, n_out, _ = ref
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3), rel=1e-9)
        assert (r.whisker_low, r.whisker_high) == pytest.approx((wl, wh), rel=1e-9)
        assert r.n_outliers == n_out


def test_approx_profile_rank_bounds(spark, sf001, series_groups):
    got = {(r.year, r.name): r for r in jobs.yearly_qc_profile_approx(spark, sf001).collect()}
    for key, values in series_groups.items():
        n, ref = _brute(values)
        r = got[key]
        assert r.n == n
        if ref is None:
            assert r.q1 is None
            continue
        logs = ref[-1]
        tol = max(1, 0.01 * n)
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            exact_rank = (n - 1) * p + 1
            ranks = [i + 1 for i, v in enumerate(logs) if math.isclose(v, math.log(q), rel_tol=1e-12)]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_distinct_per_year_within_bounds(spark, sf001):
    rows = jobs.all_incidents(spark, sf001).collect()
    exact = defaultdict(set)
    for r in rows:
        if r.ics_wildfire_ignition_date is not None:
            exact[r.ics_wildfire_ignition_date.year].add(r.ics_id)
    got = {r.year: r.approx_incidents for r in jobs.distinct_incidents_per_year_approx(
        spark, sf001).collect()}
    assert set(got) == set(exact)
    for year, ids in exact.items():
        if len(ids) < 100:
            assert got[year] == len(ids)
        else:
            assert abs(got[year] - len(ids)) <= 0.05 * len(ids)


def test_distinct_small_years_are_exact(spark):
    df = _series_rows(spark, [1.0] * 50 + [2.0] * 50)
    out = series.distinct_incidents_per_year(df.union(df)).collect()
    assert [(r.year, r.approx_incidents) for r in out] == [(2010, 100)]


def test_quartiles_of_a_large_group_with_ties(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([np.exp(rng.normal(2, 3, 20_000)).round(3), np.full(7_001, 5.0), [1e-300, 1e300]])
    df = spark.createDataFrame([(2010, "m", float(v)) for v in values], "year int, name string, value double")
    got = quality.exact_log_quartiles(df).first()
    logs = np.log(values[values > 0])
    assert [got.lq1, got.lmedian, got.lq3] == pytest.approx(list(np.quantile(logs, [0.25, 0.5, 0.75])), rel=1e-12)
