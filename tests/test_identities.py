"""Fires under several ids, complexes with their members, and connected components."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from blazeline import jobs
from blazeline.operators.components import connected_components
from blazeline.plans import current, identities, series
from blazeline.plans.profiles import incident_ids
from blazeline.schemas import INCIDENT_SCHEMA
from blazeline.sources.feed import flatten_feed_records


def components(links):
    """Smallest member of every id's component, by repeated merging."""
    low = {x: x for pair in links for x in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            if low[a] != least or low[b] != least:
                low[a] = low[b] = least
                changed = True
    return low


def test_components_equal_brute_force(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(1000 + i, 1001 + i) for i in range(40)] + [(2000, 2000)] + [(3000, 3001 + i) for i in range(50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, found.collect())) == sorted(components(links).items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_fire_identities_equal_brute_force(spark, folder, request):
    root = request.getfixturevalue(folder)
    tables = {n: jobs.scan_table(spark, root, n) for n in (
        "imsr_informations", "imsr_incidents", "sit_reports", "sit_incidents", "feed_records")}
    ids = {(r.table_name, r.src_row): r.ics_id for r in incident_ids(
        tables["imsr_informations"], tables["imsr_incidents"], tables["sit_reports"]).collect()}
    named = []  # (ics_id, number, what names its fire)
    for table, number in (("imsr_informations", "event_id"), ("imsr_incidents", "incident_number"),
                          ("sit_reports", "incident_number")):
        for r in tables[table].collect():
            ics_id = ids.get((table, r.src_row))
            if ics_id:
                named.append((ics_id, r[number], r.inc_identifier if table == "sit_reports" else None))
    feed = current.with_feed_keys(flatten_feed_records(tables["feed_records"])).collect()
    named += [(r.ics_id, r.incident_number, None) for r in feed]
    groups = {}
    for ics_id, number, identifier in named:
        year, number = ics_id.split("_")[0], (number or "").strip()
        if year != "NA" and number:
            groups.setdefault(("n", year, number) if identifier is None else identifier, set()).add(ics_id)
    links = [(i, min(members)) for members in groups.values() for i in members]
    shared = {}
    for r in tables["sit_incidents"].collect():
        if (r.irwin_identifier or "").strip() and r.incident_identifier in groups:
            shared.setdefault(r.irwin_identifier, set()).update(groups[r.incident_identifier])
    links += [(i, min(members)) for members in shared.values() for i in members]
    expected = components(links)
    sizes = {}
    for fire in expected.values():
        sizes[fire] = sizes.get(fire, 0) + 1
    found = jobs.fire_identities(spark, root).collect()
    assert sorted(map(tuple, found)) == sorted((i, fire, sizes[fire]) for i, fire in expected.items())
    assert max(sizes.values()) > 1


def test_complex_members_equal_all_pairs(spark):
    rng, day = random.Random(6), dt.date(2020, 1, 1)
    rows = []
    for i in range(900):  # made-up fires, many near the pole and some without a usable place or date
        lat = rng.choice([rng.uniform(30, 33), rng.uniform(89.5, 90), 0.0, None, 95.0])
        lon = rng.choice([-1, 1]) * rng.uniform(100, 102 if lat and lat < 80 else 180)
        when = None if rng.random() < 0.05 else day + dt.timedelta(rng.randrange(60))
        rows.append((f"f{i % 700}", when, None, None, None, rng.choice([None, 1.0, 5.0 * i]), None, None, lat, lon,
                     None, None, None, rng.choice([True, False, False, None]), None, None, None, None, None))
    expected = {}
    for c in rows:
        for m in rows:
            if not c[13] or m[13] or c[0] == m[0] or None in (c[1], m[1], c[8], m[8]):
                continue
            if c[8] in (0.0, 95.0) or m[8] in (0.0, 95.0) or abs((c[1] - m[1]).days) > 14:
                continue
            a, b = math.radians(c[8]), math.radians(m[8])
            across = math.radians(abs(c[9]) - abs(m[9]))
            h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(across / 2) ** 2
            km = 2 * 6371 * math.asin(math.sqrt(h))
            if km <= 50:
                old = expected.get((c[0], m[0]), (km, None, None))
                expected[c[0], m[0]] = (min(old[0], km), *[max((x for x in p if x is not None), default=None)
                                                          for p in ((old[1], c[5]), (old[2], m[5]))])
    found = {(r[0], r[1]): tuple(r)[2:] for r in identities.complex_member_fires(
        spark.createDataFrame(rows, INCIDENT_SCHEMA)).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    assert all(found[k][0] == pytest.approx(v[0], abs=1e-6) and found[k][1:] == v[1:] for k, v in expected.items())


def test_complexes_are_never_broadcast(spark):
    # Made-up incidents; complexes are few here, but their copies can be many.
    rows = [(f"f{i}", dt.date(2020, 7, 1), None, None, None, 1.0, None, None, 40.0, 110.0, None, None, None, i == 0,
             None, None, None, None, None) for i in range(5)]
    found = identities.complex_member_fires(spark.createDataFrame(rows, INCIDENT_SCHEMA))
    assert len(found.collect()) == 4
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_county_panel_counts_each_fire_once(spark):
    # Made-up incidents: names in other case, one listed twice, one without figures, one without a county.
    def fire(ics_id, year, state, county, area, destroyed):
        return (ics_id, dt.date(year, 7, 1), None, None, None, area, destroyed, None, None, None, state, county,
                None, None, None, None, None, None, None)

    rows = [fire("a", 2020, "co", " Alpine\t", 2.0, 1.0), fire("a", 2020, "CO", "ALPINE", 5.0, None),
            fire("b", 2020, "CO", "Alpine", 1.0, None), fire("c", 2021, "CO", "Alpine", None, None),
            fire("d", 2021, "CO", "Nowhere", 9.0, None), fire("e", 2021, None, None, 9.0, None)]
    fips = spark.createDataFrame([("CO", 8.0, "Colorado", 3.0, "Alpine"), ("CO", 8.0, "Colorado", 5.0, "Basin")],
                                 "state string, state_code double, state_name string, county_code double, county string")
    matches = series.county_matches(spark.createDataFrame(rows, INCIDENT_SCHEMA), fips)
    assert matches.where("county_code is null").count() == 2
    panel = {(r.county_code, r.year): tuple(r)[5:] for r in series.county_year_panel(matches, fips, (2019, 2021)).collect()}
    nothing = (0, 0.0, 0.0, 0.0, 0.0)
    assert panel == {(3.0, 2019): nothing, (3.0, 2020): (2, 6.0, 1.0, None, None), (3.0, 2021): (1, None, None, None, None),
                     (5.0, 2019): nothing, (5.0, 2020): nothing, (5.0, 2021): nothing}
