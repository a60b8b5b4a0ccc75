"""Current feed: per-snapshot harmonization, the refresh fold and its streaming job."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from blazeline import jobs
from blazeline.plans import current
from blazeline.sources.feed import flatten_feed_records
from blazeline.sources import sinks
from blazeline.streaming import refresh

FEED = "snapshot_id long, landed_at timestamp_ntz, record_pos long, record string"


def _rec(number, name, submitted, unit="Acres", area="10", lat="45 30 36"):
    # Made-up feed records for the test.
    return json.dumps({"INCIDENT_NUMBER": number, "INCIDENT_NAME": name,
                       "DISCOVERY_DATE": "05/01/2026", "SUBMITTED_DATE": submitted,
                       "DISP_INC_AREA": area, "DISP_INC_AREA_UNIT": unit,
                       "POO_LATITUDE": lat, "POO_LONGITUDE": "120-15-36.9 W",
                       "FATALITIES": "2.7", "COMPLEX_FLAG": "X"})


def _snapshots():
    t = dt.datetime(2026, 5, 4)
    s1 = [(1, t, 0, _rec("A-1", "Alpha", "5/2/2026 1:00:00 PM", area="5")),
          (1, t, 1, _rec("A-1", "Alpha", "5/2/2026 2:00:00 PM", area="6")),
          (1, t, 2, _rec("B-2", "Bravo", "5/2/2026 9:00:00 AM")),
          (1, t, 3, "<html>Service Unavailable</html>")]
    s2 = [(2, t, 0, _rec("A-1", "Alpha", "5/9/2026 1:00:00 PM", unit="Hectares")),
          (2, t, 1, _rec("C-3", "Charlie", "5/9/2026 1:00:00 PM"))]
    s3 = [(3, t, 0, _rec("A-1", "Alpha", "5/16/2026 1:00:00 PM", area="9")),
          (3, t, 1, _rec("B-2", "Bravo Ridge", "5/16/2026 1:00:00 PM")),
          (3, t, 1, _rec("B-2", "Bravo Ridge", "5/16/2026 1:00:00 PM"))]
    return [s1, s2, s3]


def _brute_force_fold(spark, records):
    state: dict = {}
    for sid in sorted({r.snapshot_id for r in records.select("snapshot_id").collect()}):
        try:
            rows = current.harmonize_snapshot(records, sid).collect()
        except current.AreaUnitError:
            continue
        for r in rows:
            state[r.ics_id] = tuple(r)
    return sorted(state.values())


def test_fold_matches_sequential_application(spark):
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    batch = sorted(tuple(r) for r in current.current_table(records).collect())
    assert batch == _brute_force_fold(spark, records)
    ids = {r[0] for r in batch}
    assert ids == {"2026_A-1_ALPHA", "2026_B-2_BRAVO", "2026_B-2_BRAVO RIDGE"}
    alpha = next(r for r in batch if r[0] == "2026_A-1_ALPHA")
    assert alpha[5] == pytest.approx(9 * 0.00404686)


def test_rejected_snapshot_and_changes(spark):
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    checks = {r.snapshot_id: r for r in current.unit_checks(
        records, current.latest_feed_reports(records)).collect()}
    assert [checks[i].passed for i in (1, 2, 3)] == [True, False, True]
    with pytest.raises(current.AreaUnitError):
        current.harmonize_snapshot(records, 2)
    changes = {r.snapshot_id: tuple(r)[1:] for r in current.snapshot_changes(records).collect()}
    assert changes[1] == ("applied", 2, 0, 0, 2)
    assert changes[2] == ("rejected", 0, 0, 2, 2)
    assert changes[3] == ("applied", 1, 1, 1, 3)
    retained = [tuple(r) for r in current.retained_incidents(records).collect()]
    assert retained == [("2026_B-2_BRAVO", 1)]


def test_quarantine_and_numeric_reading(spark):
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    from blazeline.sources.feed import quarantine_feed_records

    assert [r.record_pos for r in quarantine_feed_records(records).collect()] == [3]
    nums = current.numeric_fields(records).collect()
    assert {r.fatalities for r in nums} == {2.0}
    assert len(nums) == 7  # nine records, one unreadable, one copy


def _land(folder, snapshots, name):
    """Land one Parquet file of feed records, as an upstream fetch would."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    rows = [r for s in snapshots for r in s]
    table = pa.table({
        "snapshot_id": pa.array([r[0] for r in rows], pa.int64()),
        "landed_at": pa.array([r[1] for r in rows], pa.timestamp("us")),
        "record_pos": pa.array([r[2] for r in rows], pa.int64()),
        "record": pa.array([r[3] for r in rows], pa.string()),
    })
    pq.write_table(table, os.path.join(folder, name))


def test_stream_applies_each_snapshot_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table = os.path.join(scratch, "table")
    ckpt = os.path.join(scratch, "checkpoint")
    s1, s2, s3 = _snapshots()
    _land(landing, [s1], "feed_records_1.parquet")
    refresh.run_refresh(spark, landing, table, ckpt, glob="feed_records*")
    first = sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
    _land(landing, [s2], "feed_records_2.parquet")
    _land(landing, [s3], "feed_records_3.parquet")
    refresh.run_refresh(spark, landing, table, ckpt, glob="feed_records*")
    final = sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    assert final == sorted(tuple(r) for r in current.current_table(records).collect())
    assert len(first) == 2
    audit = {r.snapshot_id: r.status for r in refresh.read_audit(spark, table).collect()}
    assert audit == {1: "applied", 2: "rejected", 3: "applied"}
    # A replayed landing of an old snapshot changes nothing.
    _land(landing, [s1], "feed_records_replay.parquet")
    refresh.run_refresh(spark, landing, table, ckpt, glob="feed_records*")
    again = sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
    assert again == final


def test_late_split_and_repeated_snapshots_and_replayed_batches(spark, scratch):
    s1, s2, s3 = _snapshots()
    landed = [s3, s1[:1], s2, s1[1:], s3]
    table = os.path.join(scratch, "table")
    for batch_id, rows in enumerate(landed):
        refresh.apply_batch(spark, spark.createDataFrame(rows, FEED), batch_id, table)
        once = sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
        refresh.apply_batch(spark, spark.createDataFrame(rows, FEED), batch_id, table)
        assert sorted(tuple(r) for r in refresh.current_table(spark, table).collect()) == once
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    assert once == sorted(tuple(r) for r in current.current_table(records).collect())


def test_snapshot_rejected_by_a_later_file_is_taken_out(spark, scratch):
    s1, s2, s3 = _snapshots()
    time = s1[0][1]
    bad = [(3, time, 7, _rec("D-4", "Delta", "5/16/2026 1:00:00 PM", unit="Hectares"))]
    fixed = [(3, time, 8, _rec("D-4", "Delta", "5/17/2026 1:00:00 PM"))]
    table, seen = os.path.join(scratch, "table"), []
    for batch_id, rows in enumerate([[*s1, *s3], bad, s2, fixed]):
        seen += rows
        for _ in range(2):  # an interrupted batch runs again
            refresh.apply_batch(spark, spark.createDataFrame(rows, FEED), batch_id, table)
            records = spark.createDataFrame(seen, FEED)
            assert (sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
                    == sorted(tuple(r) for r in current.current_table(records).collect()))
    assert {r.snapshot_id: r.status for r in refresh.read_audit(spark, table).collect()} == {
        1: "applied", 2: "rejected", 3: "applied"}


def test_every_applied_snapshot_leaves_a_version(spark, scratch):
    s1, s2, s3 = _snapshots()
    table = os.path.join(scratch, "table")
    refresh.apply_batch(spark, spark.createDataFrame([*s1, *s2, *s3], FEED), 0, table)
    first, last = sinks.committed_versions(spark, table)
    after_first = spark.read.parquet(f"{table}/{sinks.version_name(first)}").drop("snapshot_id")
    one = spark.createDataFrame(s1, FEED)
    assert sorted(map(tuple, after_first.collect())) == sorted(map(tuple, current.current_table(one).collect()))


def test_history_reads_as_the_table_once_stood(spark, sf0001):
    records = spark.read.parquet(os.path.join(sf0001, "feed_records.parquet"))
    history = jobs.current_table_history(spark, sf0001)
    rows = history.collect()
    assert len({(r.ics_id, r.valid_from) for r in rows}) == len(rows)
    for snapshot_id in (1, 20, 21, 52):
        then = current.current_table(records.where(F.col("snapshot_id") <= snapshot_id)).collect()
        assert sorted(map(str, current.table_as_of(history, snapshot_id).collect())) == sorted(map(str, then))
    spans = {}
    for r in sorted(rows, key=lambda r: (r.ics_id, r.valid_from)):
        before = spans.get(r.ics_id)
        assert before is None or (before[-1] == r.valid_from and before[:-2] != tuple(r)[:-2])
        spans[r.ics_id] = tuple(r)


def test_snapshot_drift_takes_in_new_snapshots_alone(spark, sf0001, scratch):
    records = spark.read.parquet(os.path.join(sf0001, "feed_records.parquet"))
    early, store = os.path.join(scratch, "early"), os.path.join(scratch, "store")
    records.where("snapshot_id <= 30").write.parquet(f"{early}/feed_records.parquet")
    jobs.feed_drift_by_snapshot(spark, early, store)
    drift = jobs.feed_drift_by_snapshot(spark, sf0001, store).collect()
    values = {}
    rows, checks = current.applied_latest_rows(records)
    for r in rows.collect():
        for measure in current.WATCHED:
            if (r[f"ics_wildfire_{measure}"] or 0) > 0:
                values.setdefault(f"ics_wildfire_{measure}", []).append((r.snapshot_id, r[f"ics_wildfire_{measure}"]))
    assert len(drift) == checks.where("passed").count() * len(current.WATCHED)
    for r in drift:
        for n, median, own in ((r.n, r.median, [v for s, v in values.get(r.name, []) if s == r.snapshot_id]),
                               (r.n_before, r.median_before, [v for s, v in values.get(r.name, []) if s < r.snapshot_id])):
            assert n == len(own) and (median is None) == (not own)
            if own:
                ranks = [i for i, v in enumerate(sorted(own), start=1) if v == median]
                assert min(abs(i - (n + 1) / 2) for i in ranks) <= max(1, 0.01 * n)


def test_a_failed_check_publishes_nothing(spark, scratch):
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    path = current.write_snapshot(records, 1, scratch)
    assert spark.read.parquet(path).count() == 2 and sinks.current_version_path(spark, scratch) == path
    with pytest.raises(sinks.FailedCheck, match="reports_not_in_acres"):
        current.write_snapshot(records, 2, scratch)
    assert sinks.current_version_path(spark, scratch) == path
    assert spark.read.parquet(current.write_snapshot(records, 3, scratch)).count() == 2


def test_last_snapshot_without_reports_retains_all(spark):
    s1, _, s3 = _snapshots()
    page = [(9, s1[0][1], 1, "<html>busy</html>")]  # made up: an error page in place of records
    records = spark.createDataFrame([*s1, *s3, *page], FEED)
    assert current.retained_incidents(records).count() == current.current_table(records).count()


def test_only_whole_json_objects_are_records(spark):
    # Made-up records, the good ones first.
    texts = ['{"STATE": "CO"}', '\n {"STATE": "CO"}\n', "{}", '{"STATE": "CO"} {"STATE": "CO"}', '{"STATE": "CO"}}',
             "{'STATE': 'CO'}", "[]", "", "null", '{"STATE": "CO"', "1", '{"STATE": "CO"}, {"STATE": "UT"}',
             '{"STATE": "CO"}]', '{"STATE": "CO"}] <html>', '{"STATE": "CO"},', '{"_end": "1"}, {"_end": "1"}', '[{"STATE": "CO"}]']
    rows = [(1, _snapshots()[0][0][1], i, t) for i, t in enumerate(texts)]
    records = spark.createDataFrame(rows, FEED)
    assert sorted(r.record_pos for r in flatten_feed_records(records).collect()) == [0, 1, 2]


def test_stream_equals_batch_on_landed_table(spark, sf0001, scratch):
    table = os.path.join(scratch, "table")
    refresh.run_refresh(spark, sf0001, table, os.path.join(scratch, "ck"),
                        glob="feed_records*.parquet")
    streamed = sorted(tuple(r) for r in refresh.current_table(spark, table).collect())
    records = spark.read.parquet(os.path.join(sf0001, "feed_records.parquet"))
    assert streamed == sorted(tuple(r) for r in current.current_table(records).collect())


def test_streamed_latest_reports_equal_batch(spark, scratch):
    from blazeline.streaming import latest_reports

    landing = os.path.join(scratch, "landing")
    table, ckpt = os.path.join(scratch, "latest"), os.path.join(scratch, "ck")
    s1, s2, s3 = _snapshots()
    # Land the snapshots out of order, one file per run.
    for i, snap in enumerate((s3, s1, s2)):
        _land(landing, [snap], f"feed_records_{i}.parquet")
        latest_reports.run_latest_reports(spark, landing, table, ckpt, glob="feed_records*",
                                          max_files_per_trigger=1)
    streamed = sorted(tuple(r) for r in latest_reports.latest_reports(spark, table).collect())
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    batch = sorted(tuple(r) for r in current.latest_across_snapshots(records).collect())
    assert streamed == batch


def test_west_longitude_option(spark):
    records = spark.createDataFrame([r for s in _snapshots() for r in s], FEED)
    plain = current.harmonize_snapshot(records, 3).collect()
    west = current.harmonize_snapshot(records, 3, west_longitude=True).collect()
    assert all(r.ics_wildfire_poo_lon > 0 for r in plain)
    assert sorted(-r.ics_wildfire_poo_lon for r in west) == sorted(r.ics_wildfire_poo_lon for r in plain)
