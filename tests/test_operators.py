"""Operators and layout rules on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from blazeline.operators.casualties import (
    casualty_summary,
    resolve_casualty_rows,
    yearly_casualty_codes,
)
from blazeline.operators.relational import (
    assert_all_equal,
    first_non_null,
    latest_per_key,
    null_safe_join,
    upsert,
)
from blazeline.plans import era_b, era_c

REPORTS = "k string, t string, src_row long"


def _kept(spark, rows, order_as_text=False):
    df = spark.createDataFrame(rows, REPORTS)
    return sorted(r.src_row for r in latest_per_key(df, ["k"], "t", ["src_row"],
                                                    order_as_text).collect())


def test_latest_by_parsed_time_not_text(spark):
    rows = [("a", "12/31/01 00:00:00", 1), ("a", "01/02/02 00:00:00", 2)]
    assert _kept(spark, rows) == [2]
    assert _kept(spark, rows, order_as_text=True) == [1]


def test_unparseable_time_ranks_below_parsed(spark):
    rows = [("a", "01/02/02 00:00:00", 1), ("a", "unknown", 2)]
    assert _kept(spark, rows) == [1]
    assert _kept(spark, rows, order_as_text=True) == [2]


def test_null_time_wins_and_ties_go_to_later_row(spark):
    assert _kept(spark, [("a", "01/01/01 00:00:01", 1), ("a", None, 2),
                         ("a", "01/01/01 00:00:02", 3)]) == [2]
    assert _kept(spark, [("a", "01/01/01 00:00:01", 1), ("a", "1/1/01 00:00:01", 2)]) == [2]


def test_latest_plans_a_group_limit(spark):
    df = spark.createDataFrame([("a", "01/01/01 00:00:01", 1)], REPORTS)
    plan = latest_per_key(df, ["k"], "t")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_first_non_null_county(spark):
    df = spark.createDataFrame([("r", None, 1), ("r", "Lake", 2), ("r", "Ada", 3)],
                               "k string, county string, src_row long")
    assert df.groupBy("k").agg(first_non_null("county", "src_row").alias("c")).first().c == "Lake"


def test_null_keys_match_in_null_safe_join(spark):
    left = spark.createDataFrame([("1", None)], "n string, d string")
    right = spark.createDataFrame([("1", None, 7.0)], "rn string, rd string, v double")
    out = null_safe_join(left, right, [("n", "rn"), ("d", "rd")]).collect()
    assert [r.v for r in out] == [7.0]


CASUALTY = "inc209r_identifier long, cit_identifier long, responder_public_flag string, " \
           "qty_to_date double, data_year int, src_row long"
CODES = "lucodes_identifier long, code_type string, code_name string, data_year int"


def _summary(spark, casualty_rows, code_rows):
    cas = spark.createDataFrame(casualty_rows, CASUALTY)
    codes = spark.createDataFrame(code_rows, CODES)
    out = casualty_summary(resolve_casualty_rows(cas, yearly_casualty_codes(codes)))
    return {r.inc209r_identifier: r for r in out.collect()}


def test_casualty_maxima_and_null_poisoning(spark):
    codes = [(10, "CASUALTY_ILLNESS_TYPE", "Fatalities", 2014)]
    rows = [
        (1, 10, "P", 2.0, 2014, 1), (1, 10, "P", 5.0, 2014, 2), (1, 10, "R", 1.0, 2014, 3),
        (2, 10, "R", 3.0, 2014, 4),
        (3, 10, "X", 4.0, 2014, 5),
        (4, 10, "P", 2.0, 2014, 6), (4, 10, "R", None, 2014, 7),
        (5, 10, "P", 2.0, 2014, 8), (5, 10, None, 1.0, 2014, 9),
        (6, None, "P", 9.0, 2014, 10),
    ]
    s = _summary(spark, rows, codes)
    assert (s[1].fatalities_public, s[1].fatalities_total) == (5.0, 6.0)
    assert (s[2].fatalities_public, s[2].fatalities_total) == (0.0, 3.0)
    assert (s[3].fatalities_public, s[3].fatalities_total) == (0.0, 0.0)
    assert (s[4].fatalities_public, s[4].fatalities_total) == (None, None)
    assert (s[5].fatalities_public, s[5].fatalities_total) == (None, None)
    assert 6 not in s
    assert s[1].injuries_public is None and s[1].evacuated_total is None


def test_codes_resolve_within_their_year(spark):
    codes = [(10, "CASUALTY_ILLNESS_TYPE", "Fatalities", 2014),
             (10, "CASUALTY_ILLNESS_TYPE", "Evacuated", 2015),
             (10, "STRUCTURE_TYPE", "Outbuilding", 2016)]
    rows = [(1, 10, "P", 3.0, 2014, 1), (2, 10, "P", 4.0, 2015, 2), (3, 10, "P", 5.0, 2016, 3)]
    s = _summary(spark, rows, codes)
    assert s[1].fatalities_public == 3.0 and s[1].evacuated_public is None
    assert s[2].evacuated_public == 4.0 and s[2].fatalities_public is None
    assert 3 not in s


def test_structure_maxima_differ_between_layouts(spark):
    b_rows = [("N1", "01/01/2005 00:00:00", 2.0, 50.0, 2005, 1),
              ("N1", "01/01/2005 00:00:00", 5.0, 1.0, 2005, 2),
              ("N1", "01/01/2005 00:00:00", None, 99.0, 2005, 3)]
    b = spark.createDataFrame(b_rows, "im_incident_number string, im_report_date string, "
                                      "destroyed double, threatened double, data_year int, src_row long")
    m = era_b.structure_maxima(b).first()
    assert (m.destroyed, m.threatened) == (5.0, 99.0)
    c = spark.createDataFrame([(7, 2.0, 50.0, 1), (7, 5.0, 1.0, 2), (7, None, 99.0, 3)],
                              "inc209r_identifier long, qty_destroyed double, "
                              "qty_threatened_72 double, src_row long")
    top = era_c.top_structure_rows(c).first()
    assert (top.qty_destroyed, top.qty_threatened_72) == (5.0, 1.0)


def test_crosswalk_keeps_unambiguous_links(spark):
    # Made-up interagency ids for the test.
    rows = [("007", 1, "a", 2015, 1), ("7", 1, "a", 2016, 2), ("8", 2, "b", 2015, 3),
            ("8", 2, "c", 2016, 4), ("9", 3, None, 2015, 5), ("9", 3, "d", 2016, 6)]
    df = spark.createDataFrame(rows, "incident_number string, incident_identifier long, "
                                     "irwin_identifier string, data_year int, src_row long")
    out = sorted(tuple(r) for r in era_c.build_crosswalk(df).collect())
    assert out == [("7", 1, "a"), ("9", 3, "d")]
    amb = era_c.ambiguous_links(df).collect()
    assert [(r.incident_number, r.irwin_ids, r.n_ids) for r in amb] == [("8", ["b", "c"], 2)]


SIT = ("src_row long, inc209r_identifier long, incident_number string, inc_identifier long, "
       "incident_name string, curr_incident_area double, discovery_date string, "
       "poo_latitude double, poo_longitude double, poo_state_code string, "
       "poo_county_code string, single_complex_flag string, last_modified_date string, "
       "projected_final_im_cost double, data_year int")


def _era_c(spark, report_rows, as_of=era_c.DEFAULT_AS_OF, key="incident_key"):
    reports = spark.createDataFrame(report_rows, SIT)

    def empty(schema):
        return spark.createDataFrame([], schema)

    return era_c.harmonize(
        reports,
        empty("inc209r_identifier long, qty_destroyed double, qty_threatened_72 double, "
              "data_year int, src_row long"),
        empty(CASUALTY), empty(CODES),
        empty("incident_number string, incident_identifier long, irwin_identifier string, "
              "data_year int, src_row long"),
        empty("state string, state_code double, state_name string, county_code double, "
              "county string"),
        as_of, key)


def _report(src, number, name, discovery, modified):
    return (src, src, number, src, name, 1.0, discovery, 40.0, 120.0, "6", "37", "S",
            modified, 1.0, int(discovery[6:10]))


def test_shared_number_collapses_unless_grouped_by_id(spark):
    rows = [_report(1, "0012", "Elk", "06/01/2015 00:00:00", "06/02/2015 00:00:00"),
            _report(2, "12", "Pine", "06/01/2019 00:00:00", "06/02/2019 00:00:00")]
    assert [r.ics_id for r in _era_c(spark, rows).collect()] == ["2019_12_PINE"]
    by_id = sorted(r.ics_id for r in _era_c(spark, rows, key="ics_id").collect())
    assert by_id == ["2015_0012_ELK", "2019_12_PINE"]


def test_cutoff_uses_start_of_run_year(spark):
    rows = [_report(1, "1", "A", "12/31/2024 00:00:00", "12/31/2024 00:00:00"),
            _report(2, "2", "B", "01/01/2025 00:00:00", "01/01/2025 00:00:00"),
            (3, 3, "3", 3, "C", 1.0, None, 40.0, 120.0, "6", "37", "S", None, 1.0, 2025)]
    out = [r.ics_id for r in _era_c(spark, rows, as_of=dt.date(2025, 6, 1)).collect()]
    assert out == ["2024_1_A"]


def test_upsert_replaces_whole_rows(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "ics_id string, v double")
    new = spark.createDataFrame([("b", None), ("c", 3.0)], "ics_id string, v double")
    out = sorted((r.ics_id, r.v) for r in upsert(old, new, "ics_id").collect())
    assert out == [("a", 1.0), ("b", None), ("c", 3.0)]


def test_assert_all_equal_counts_nulls(spark):
    ok = spark.createDataFrame([("Acres",)], "u string")
    assert_all_equal(ok, "u", "Acres")
    with pytest.raises(ValueError):
        assert_all_equal(spark.createDataFrame([("Acres",), (None,)], "u string"), "u", "Acres")
    assert_all_equal(spark.createDataFrame([], "u string"), "u", "Acres")


def test_union_with_drifting_types(spark):
    from blazeline.operators.relational import union_by_name
    from pyspark.sql import types as T

    a = spark.createDataFrame([(7,)], "incident_number long")
    b = spark.createDataFrame([("007x",)], "incident_number string")
    schema = T.StructType([T.StructField("incident_number", T.StringType())])
    out = sorted(r[0] for r in union_by_name([a, b], schema).collect())
    assert out == ["007x", "7"]
