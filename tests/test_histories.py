"""Report histories, extract files and raw feed downloads against brute force and their table forms."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest

from blazeline import jobs
from blazeline.plans import current, extracts


@pytest.fixture(scope="module")
def growth(spark, sf0001):
    return jobs.fire_growth_history(spark, sf0001).collect()


def test_growth_is_the_change_since_the_report_before(growth):
    fires = defaultdict(list)
    for r in growth:
        fires[r.layout, r.ics_id].append(r)
    assert max(map(len, fires.values())) > 2
    for rows in fires.values():
        rows.sort(key=lambda r: r.report_time)
        assert (rows[0].growth_km2, rows[0].days) == (None, None)
        for a, b in zip(rows, rows[1:]):
            assert b.growth_km2 == pytest.approx(b.area_km2 - a.area_km2)
            assert b.days == pytest.approx((b.report_time - a.report_time).total_seconds() / 86400)


def test_daily_active_fires(spark, sf0001, growth):
    fires = defaultdict(dict)
    for r in sorted(growth, key=lambda r: r.report_time):
        fires[r.layout, r.ics_id][r.report_time.date()] = r.area_km2
    wanted = defaultdict(lambda: [0, 0, 0.0])
    for (layout, _), days in fires.items():
        day, last = min(days), max(days)
        while day <= last:
            area = days.get(day, None) or area
            total = wanted[layout, day]
            total[0] += 1
            total[1] += day in days
            total[2] += area
            day += dt.timedelta(1)
    got = {(r.layout, r.day): (r.active_fires, r.reporting_fires, r.area_km2)
           for r in jobs.daily_active_fires(spark, sf0001).collect()}
    assert got.keys() == wanted.keys()
    for key, total in wanted.items():
        assert got[key] == pytest.approx(tuple(total))


def test_last_losses_match_the_harmonized_layouts(spark, sf0001):
    fires = {(r.layout, r.ics_id): r for r in jobs.losses_missed_by_last_report(spark, sf0001).collect()}
    for layout, job in (("A", jobs.harmonize_era_a), ("B", jobs.harmonize_era_b), ("C", jobs.era_c_by_incident_id)):
        rows = job(spark, sf0001).collect()
        assert rows
        for r in rows:
            f = fires[layout, r.ics_id]
            assert (f.last_area_km2, f.last_destroyed, f.last_fatalities) == (
                r.ics_wildfire_area, r.ics_wildfire_struct_destroyed, r.ics_wildfire_fatalities_tot)
    for f in fires.values():
        for measure in ("area_km2", "destroyed", "fatalities"):
            last, peak = f[f"last_{measure}"], f[f"peak_{measure}"]
            assert last is None or peak >= last


def test_extract_columns_match_by_name(spark, scratch):
    # Made-up extract files: reordered, missing and unknown columns, a working copy, a broken file.
    name = "IMSR_IMSR_209_INCIDENTS"
    files = [
        (f"x/2003/p000/{name}.csv", "INCIDENT_NUMBER,AREA\nA-1,5\n"),
        (f"x/2004/p000/{name}.csv", "Area,Colour,County,Incident_Number\n7.5,red,Elm,A-2\nx,red,,A-3\n"),
        (f"x/2010/p000/{name}_T.csv", "INCIDENT_NUMBER,AREA\nCOPY,5\n"),
        (f"x/2013/p000/{name}_T.csv", "INCIDENT_NUMBER,AREA\nA-4,1\n"),
        (f"x/2005/p000/{name}.csv", "INCIDENT_NUMBER,AREA\n\"A-5,5\n"),
    ]
    from blazeline.sources import exports

    parsed = exports.stage_exports(spark.createDataFrame(files, "path string, content string"), f"{scratch}/parsed")
    rows = extracts.extract_table(parsed, extracts.extract_files(parsed), *extracts.EXTRACTS["imsr_incidents"])
    got = [(r.data_year, r.incident_number, r.area, r.county) for r in rows.orderBy("src_row").collect()]
    assert got == [(2003, "A-1", 5.0, None), (2004, "A-2", 7.5, "Elm"), (2004, "A-3", None, None), (2013, "A-4", 1.0, None)]


def test_history_from_extracts_agrees_with_the_tables(spark, sf0001):
    """The extracts hold all reports of some fires, so those get the same rows."""
    whole = {tuple(r) for r in jobs.build_historical(spark, sf0001).collect()}
    rows = [tuple(r) for r in jobs.build_historical_from_extracts(spark, sf0001).collect()]
    assert len(rows) > 20
    assert sum(r in whole for r in rows) > 0.9 * len(rows)


def test_current_table_from_files_equals_that_of_their_records(spark, sf0001):
    files = spark.read.parquet(f"{sf0001}/feed_files.parquet").orderBy("path").collect()
    records, place = [], defaultdict(int)
    for f in files:
        try:
            reports = json.loads(f.content)
        except ValueError:
            continue
        for report in reports:
            records.append((f.snapshot_id, f.landed_at, place[f.snapshot_id], json.dumps(report)))
            place[f.snapshot_id] += 1
    table = spark.createDataFrame(records, "snapshot_id long, landed_at timestamp_ntz, record_pos long, record string")
    wanted = sorted(map(str, current.current_table(table).collect()))
    assert wanted
    assert sorted(map(str, jobs.refresh_current_from_files(spark, sf0001).collect())) == wanted


def test_landing_delay(spark):
    # Made-up feed records: three dated reports, one repeated, one undated, and an unreadable snapshot.
    landed = dt.datetime(2025, 7, 2, 12)
    texts = ["07/02/2025 10:00:00", "07/02/2025 13:00:00", "07/01/2025 12:00:00", "soon"]
    rows = [(1, landed, i, json.dumps({"SUBMITTED_DATE": t})) for i, t in enumerate(texts)]
    rows += [rows[0], (2, landed, 0, "<html>")]
    table = spark.createDataFrame(rows, "snapshot_id long, landed_at timestamp_ntz, record_pos long, record string")
    got = {r.snapshot_id: tuple(r)[1:] for r in current.landing_delay(table).collect()}
    assert got == {1: (4, 1, -1.0, 2.0, 24.0, 25.0), 2: (0, 0, None, None, None, None)}


def test_renamed_incidents(spark, sf0001):
    stems = defaultdict(list)
    for r in jobs.all_incidents(spark, sf0001).select("ics_id", "ics_name").collect():
        name = "NA" if r.ics_name is None else r.ics_name.upper().strip()
        assert r.ics_id.endswith("_" + name)
        stems[r.ics_id[:-len(name) - 1]].append(r.ics_id)
    wanted = {s: (sorted(set(ids)), len(ids)) for s, ids in stems.items()
              if len(set(ids)) > 1 and not s.startswith("NA_") and not s.endswith("_NA")}
    got = {r.stem: (r.ics_ids, r.n_rows) for r in jobs.renamed_incidents(spark, sf0001).collect()}
    assert got == wanted
