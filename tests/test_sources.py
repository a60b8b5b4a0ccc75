"""Table sources: yearly extract folders and versioned tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import types as T

from blazeline import jobs
from blazeline.sources import sinks
from blazeline.sources.tables import scan_yearly_folders, yearly_folders


WANTED = T.StructType([T.StructField("number", T.StringType()), T.StructField("area", T.DoubleType()),
                       T.StructField("reports", T.LongType())])


def _write_folders(root):
    """Made-up yearly folders that add, drop, retype, reorder and rename columns."""
    for year, columns in ((2012, {"NUMBER": ["b", "a"]}),
                          (2013, {"area": [" 1.5", "n/a"], "number": ["c", None], "REPORTS": ["3", "4.5"]}),
                          (2014, {"reports": [7], "src_row": [40], "ENTRY_NOTE": ["x"], "number": ["d"]}),
                          (2015, {"area": [2.5], "number": ["e"]})):
        os.makedirs(os.path.join(root, str(year)))
        pq.write_table(pa.table(columns), os.path.join(root, str(year), "Fires.parquet"))
    pq.write_table(pa.table({"x": [1]}), os.path.join(root, "2015", "OTHER.parquet"))


def test_yearly_folders_are_read_by_their_own_declarations(spark, scratch):
    _write_folders(scratch)
    folders = yearly_folders(spark, scratch, tables=["fires"])
    df = scan_yearly_folders(spark, folders, WANTED)
    assert sorted((tuple(r) for r in df.collect()), key=str) == sorted([
        ("b", None, None, 2012, 0), ("a", None, None, 2012, 1), ("c", 1.5, 3, 2013, 0), (None, None, None, 2013, 1),
        ("d", None, 7, 2014, 40), ("e", 2.5, None, 2015, 0)], key=str)
    assert [f.year for f in yearly_folders(spark, scratch, ["fires"], years=(2013, 2014))] == [2013, 2014]
    assert scan_yearly_folders(spark, [], WANTED).count() == 0


def test_schema_drift_names_what_changed(spark, scratch):
    _write_folders(scratch)
    drift = {(r.data_year, r.column_name): (r.data_type, r.change)
             for r in jobs.archive_schema_drift(spark, scratch).where("table_name = 'fires'").collect()}
    assert drift == {
        (2012, "NUMBER"): ("string", None), (2013, "NUMBER"): (None, "dropped"), (2013, "area"): ("string", "added"),
        (2013, "number"): ("string", "added"), (2013, "REPORTS"): ("string", "added"),
        (2014, "area"): (None, "dropped"), (2014, "number"): ("string", "same"), (2014, "REPORTS"): (None, "dropped"),
        (2014, "reports"): ("bigint", "added"), (2014, "src_row"): ("bigint", "added"),
        (2014, "ENTRY_NOTE"): ("string", "added"), (2015, "area"): ("double", "added"),
        (2015, "number"): ("string", "same"), (2015, "reports"): (None, "dropped"),
        (2015, "src_row"): (None, "dropped"), (2015, "ENTRY_NOTE"): (None, "dropped")}


def test_versions_become_current_only_when_committed(spark, scratch):
    root = os.path.join(scratch, "table")
    assert sinks.read_current(spark, root) is None
    sinks.write_version(spark.createDataFrame([(1,)], "x int"), root, version=1)
    sinks.write_version(spark.createDataFrame([(2,)], "x int"), root, version=2)
    os.makedirs(os.path.join(root, sinks.version_name(3)))  # an interrupted write
    assert sinks.committed_versions(spark, root) == [1, 2]
    assert [r.x for r in sinks.read_current(spark, root).collect()] == [2]


# Made-up feed downloads for the test, with what reading them should report.
FEED_FILES = [
    ('[{"INCIDENT_NUMBER": "A-1", "FATALITIES": 2.7},\n {"INCIDENT_NAME": null}]\n', "ok", 2),
    (" [] ", "empty", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}, {"INCIDENT_NUM', "failed", 0),
    ("<html>Service unavailable</html>", "failed", 0),
    ('{"INCIDENT_NUMBER": "A-1"}', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}] [{}]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}], [{}]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}, null]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}, 5]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}, "{}"]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}, [{}]]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}]]', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}]] <html>', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}] <html>', "failed", 0),
    ('[{"INCIDENT_NUMBER": "A-1"}],', "failed", 0),
    ("", "failed", 0),
]


def test_feed_files_are_read_whole_or_reported(spark, scratch):
    from blazeline.sources import feed

    for i, (text, _, _) in enumerate(FEED_FILES):
        with open(os.path.join(scratch, f"snapshot_{i:02d}.json"), "w") as f:
            f.write(text)
    parsed = feed.parse_feed_files(feed.read_feed_files(spark, scratch))
    got = {r.snapshot_id: (r.status, r.records) for r in feed.check_feed_files(parsed).collect()}
    # A file without a byte has no text row to read, so it is the table form that reports it.
    wanted = {i: (status, n) for i, (text, status, n) in enumerate(FEED_FILES) if text}
    assert {i: got[i] for i in wanted} == wanted
    empty = spark.createDataFrame([("p", 1, "")], "path string, snapshot_id long, content string")
    assert feed.check_feed_files(feed.parse_feed_files(empty)).first().status == "failed"
    flat = feed.flatten_feed_files(parsed).orderBy("record_pos").collect()
    assert [(r.incident_number, r.fatalities) for r in flat] == [("A-1", "2.7"), (None, None)]


def test_json_lines_files(spark, scratch):
    import json

    from blazeline.sources.feed import read_json_lines_files

    # Made-up feed records for the test.
    recs = [{"INCIDENT_NUMBER": "A-1", "FATALITIES": 2.7}, {"INCIDENT_NAME": None}]
    with open(os.path.join(scratch, "snap.jsonl"), "w") as f:
        f.write("\n".join(json.dumps(r) for r in recs) + "\n\n")
    lines = read_json_lines_files(spark, os.path.join(scratch, "snap.jsonl")).collect()
    assert [json.loads(r.record) for r in sorted(lines, key=lambda r: r.record_pos)] == recs
