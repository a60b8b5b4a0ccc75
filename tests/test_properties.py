"""Property tests on random small tables: Spark operators against Python brute force."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blazeline.operators.casualties import (
    casualty_summary,
    resolve_casualty_rows,
    yearly_casualty_codes,
)
from blazeline.operators.relational import latest_per_key, upsert

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

TIMES = st.sampled_from([None, "unknown", "00/00/00 00:00:00", "12/31/01 00:00:00",
                         "01/02/02 00:00:00", "1/2/02 00:00:00", "01/02/2002 00:00:00",
                         "02/30/2001 00:00:00", "3/9/2026 8:41:05 PM", " 3/9/2026 8:41:05 pm "])


def _parse(text):
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2}|\d{4}) (\d{1,2}):(\d{2}):(\d{2})(?: ([AaPp][Mm]))?",
                     text.strip())
    if not m:
        return None
    mo, d, y, h, mi, s, mark = m.groups()
    year = int(y) if len(y) == 4 else (1900 + int(y) if int(y) >= 69 else 2000 + int(y))
    h = int(h)
    if mark:
        if h > 12:
            return None
        h = h % 12 + (12 if mark.upper() == "PM" else 0)
    try:
        return dt.datetime(year, int(mo), int(d), h, int(mi), int(s))
    except ValueError:
        return None


def _brute_latest(rows):
    best = {}
    for key, text, src in rows:
        parsed = _parse(text)
        rank = (text is None, parsed is not None, parsed or dt.datetime.min,
                text if parsed is None and text is not None else "", src)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, src)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), TIMES), min_size=1, max_size=12),
       st.integers(min_value=1, max_value=5))
def test_latest_report_matches_brute_force(spark, rows, parts):
    data = [(k, t, i) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t string, src_row long").repartition(parts)
    got = sorted(r.src_row for r in latest_per_key(df, ["k"], "t").collect())
    assert got == _brute_latest(data)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from([10, 11, None]),
                          st.sampled_from(["P", "R", "X", None]),
                          st.sampled_from([0.0, 1.0, 5.0, None])), min_size=1, max_size=15))
def test_casualty_summary_matches_brute_force(spark, rows):
    codes = spark.createDataFrame([(10, "CASUALTY_ILLNESS_TYPE", "Fatalities", 2015),
                                   (11, "CASUALTY_ILLNESS_TYPE", "Evacuated", 2015)],
                                  "lucodes_identifier long, code_type string, code_name string, "
                                  "data_year int")
    data = [(r, c, f, q, 2015, i) for i, (r, c, f, q) in enumerate(rows)]
    cas = spark.createDataFrame(data, "inc209r_identifier long, cit_identifier long, "
                                      "responder_public_flag string, qty_to_date double, "
                                      "data_year int, src_row long")
    got = {r.inc209r_identifier: r.asDict()
           for r in casualty_summary(resolve_casualty_rows(cas, yearly_casualty_codes(codes)))
           .collect()}
    expected = {}
    for rep in {r for r, c, *_ in data if c in (10, 11)}:
        out = {}
        for cat, code in (("fatalities", 10), ("evacuated", 11)):
            sel = [(f, q) for r, c, f, q, *_ in data if r == rep and c == code]
            if not sel or any(f is None or q is None for f, q in sel):
                out[f"{cat}_public"] = out[f"{cat}_total"] = None
                continue
            pub = max(q * (f == "P") for f, q in sel)
            out[f"{cat}_public"] = pub
            out[f"{cat}_total"] = pub + max(q * (f == "R") for f, q in sel)
        expected[rep] = out
    assert set(got) == set(expected)
    for rep, out in expected.items():
        for col, val in out.items():
            assert got[rep][col] == val, (rep, col)


@SETTINGS
@given(st.dictionaries(st.sampled_from("abcde"), st.integers(0, 9)),
       st.dictionaries(st.sampled_from("abcde"), st.one_of(st.none(), st.integers(0, 9))))
def test_upsert_is_idempotent_and_new_wins(spark, old, new):
    schema = "ics_id string, v int"
    o = spark.createDataFrame(list(old.items()), schema)
    n = spark.createDataFrame(list(new.items()), schema)
    once = upsert(o, n, "ics_id")
    twice = upsert(once, n, "ics_id")
    expected = sorted({**old, **new}.items())
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
