"""CSV export discovery, parsing, conversion and typing."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random

from blazeline.plans import exports as plan
from blazeline.sources import csv_records
from blazeline.sources import exports as ex
from blazeline.sources import sinks, split_csv
from blazeline.streaming import ingest

FILES = "path string, modified_at timestamp_ntz, length long, content string"
T0 = dt.datetime(2026, 2, 1)

# Made-up export files for the test: drifting column order, an added column, a
# quoted comma, quote and line break, a non-numeric id, an empty file, a file with
# an unclosed quote, a file with a short record, and a file that is not CSV.
REPORTS_2024 = ("INC209R_IDENTIFIER,INCIDENT_NUMBER,INCIDENT_NAME,CURR_INCIDENT_AREA\n"
                "1,007,\"Elk, \"\"North\"\" Division\",12.5\n"
                "2,8,\"Lost Gulch\nZone 1\",NA\n")
REPORTS_2025 = ("INCIDENT_NAME,EXTRA,INC209R_IDENTIFIER,INCIDENT_NUMBER\n"
                " Pine ,x,3x, 9 \n"
                "Oak,,4,10\n")
EXPORTS = [
    ("raw/2024/exports/SIT209_HISTORY_INCIDENT_209_REPORTS.p000c00.csv", REPORTS_2024),
    ("raw/2025/exports/01_SIT209_HISTORY_INCIDENT_209_REPORTS.p000c01.csv", REPORTS_2025),
    ("raw/2024/exports/SIT209_HISTORY_INCIDENT_209_RESOURCES.p000c00.csv", ""),
    ("raw/2025/exports/SIT209_HISTORY_INCIDENT_209_LOG.p000c00.csv", 'ID,NOTE\n1,"open\n2,ok\n'),
    ("raw/2025/exports/SIT209_HISTORY_SHORT.p000c00.csv", "A,B\n1\n"),
    ("raw/2024/notes_p000.txt", "export run notes\n"),
]


def _files(spark):
    rows = [(p, T0, len(c.encode()), c) for p, c in EXPORTS]
    return spark.createDataFrame(rows, FILES)


def test_parse_csv_text_cases():
    status, header, recs = csv_records.parse_csv_text(REPORTS_2024)
    assert status == "ok" and header[0] == "INC209R_IDENTIFIER"
    assert recs[0][2] == 'Elk, "North" Division' and recs[1][2] == "Lost Gulch\nZone 1"
    assert recs[1][3] is None
    assert csv_records.parse_csv_text("")[0] == "empty"
    assert csv_records.parse_csv_text("A,B\n")[0] == "empty"
    assert csv_records.parse_csv_text('A,B\n1,"x\n')[0] == "failed"
    assert csv_records.parse_csv_text("A,B\n1\n")[0] == "failed"


def test_manifest_and_catalog(spark):
    m = {r.path: r for r in ex.archive_manifest(_files(spark)).collect()}
    assert len(m) == 5
    r = m["raw/2025/exports/01_SIT209_HISTORY_INCIDENT_209_REPORTS.p000c01.csv"]
    assert (r.data_year, r.table_name, r.is_empty) == (2025, "SIT209_HISTORY_INCIDENT_209_REPORTS",
                                                        False)
    assert m["raw/2024/exports/SIT209_HISTORY_INCIDENT_209_RESOURCES.p000c00.csv"].is_empty
    cat = ex.schema_catalog(_files(spark)).where("data_year = 2025 and table_name like '%REPORTS'")
    assert [r.column_name for r in cat.orderBy("position").collect()] == [
        "INCIDENT_NAME", "EXTRA", "INC209R_IDENTIFIER", "INCIDENT_NUMBER"]


def test_convert_reports_status_and_tables(spark, scratch):
    status, tables_root = plan.convert(spark, _files(spark), scratch)
    st = {r.path.split("/")[-1]: (r.status, r.rows) for r in status.collect()}
    assert st["SIT209_HISTORY_INCIDENT_209_REPORTS.p000c00.csv"] == ("ok", 2)
    assert st["01_SIT209_HISTORY_INCIDENT_209_REPORTS.p000c01.csv"] == ("ok", 2)
    assert st["SIT209_HISTORY_INCIDENT_209_RESOURCES.p000c00.csv"] == ("empty", 0)
    assert st["SIT209_HISTORY_INCIDENT_209_LOG.p000c00.csv"] == ("failed", 0)
    assert st["SIT209_HISTORY_SHORT.p000c00.csv"] == ("failed", 0)
    assert "notes_p000.txt" not in st
    written = spark.read.parquet(os.path.join(tables_root, "SIT209_HISTORY_INCIDENT_209_REPORTS"))
    assert written.count() == 4
    # A rerun over the same exports replaces the years instead of adding rows.
    plan.convert(spark, _files(spark), scratch)
    again = spark.read.parquet(os.path.join(tables_root, "SIT209_HISTORY_INCIDENT_209_REPORTS"))
    assert again.count() == 4


def test_typed_reports(spark, scratch):
    parsed = plan.stage_parsed(spark, _files(spark), scratch)
    rows = {(r.path[-5:], r.record_no): r for r in plan.reports_typed(parsed).collect()}
    a = rows[("0.csv", 1)]
    assert (a.inc209r_identifier, a.incident_number, a.curr_incident_area) == (1, "007", 12.5)
    b = rows[("1.csv", 1)]
    assert b.inc209r_identifier is None and b.incident_name == "Pine" and b.incident_number == "9"
    assert b.data_year == 2025 and b.poo_latitude is None


def test_typed_reports_match_python_csv(spark, sf001, scratch):
    files = spark.read.parquet(os.path.join(sf001, "archive_exports.parquet"))
    parsed = plan.stage_parsed(spark, files, scratch)
    got = {(r.path, r.record_no): r.incident_name for r in plan.reports_typed(parsed).collect()}
    expected = {}
    for row in files.collect():
        if "209_REPORTS" not in row.path or not row.content:
            continue
        recs = list(csv.reader(io.StringIO(row.content, newline="")))
        head = [h.strip().upper() for h in recs[0]]
        for i, rec in enumerate((r for r in recs[1:] if r), start=1):
            name = rec[head.index("INCIDENT_NAME")].strip() if "INCIDENT_NAME" in head else None
            expected[(row.path, i)] = None if name in ("", "NA") else name
    assert got == expected


def test_stream_ingest_equals_batch(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pdf = _files(spark).toPandas()
    pdf["modified_at"] = pdf["modified_at"].astype("datetime64[us]")
    pdf.to_parquet(os.path.join(landing, "archive_exports_1.parquet"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    ingest.run_ingest(spark, landing, out, ck, glob="archive_exports*")
    ingest.run_ingest(spark, landing, out, ck, glob="archive_exports*")
    streamed = sorted(tuple(r) for r in ingest.ingested_status(spark, out).collect())
    status, _ = plan.convert(spark, _files(spark), os.path.join(scratch, "batch"))
    assert streamed == sorted(tuple(r) for r in status.collect())
    assert len(streamed) == 5


def _py_number(text, whole=False):
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    if whole:
        return int(v) if v == int(v) else None
    return v


def test_era_c_with_exports_matches_reference_on_extended_tables(spark, sf001, scratch):
    """Extend the archive tables with the exports parsed by Python, then run the reference SQL."""
    import pandas as pd

    from blazeline import jobs
    from blazeline.plans import duckdb_sql
    from blazeline.schemas import (SIT_CASUALTY_SCHEMA, SIT_CODE_SCHEMA, SIT_INCIDENT_SCHEMA,
                                   SIT_REPORT_SCHEMA, SIT_STRUCTURE_SCHEMA)
    from compare import compare
    from pyspark.sql import types as T

    families = {
        "SIT209_HISTORY_INCIDENT_209_REPORTS": ("sit_reports", SIT_REPORT_SCHEMA),
        "SIT209_HISTORY_INCIDENT_209_AFFECTED_STRUCTS": ("sit_structures", SIT_STRUCTURE_SCHEMA),
        "SIT209_HISTORY_INCIDENT_209_CSLTY_ILLNESSES": ("sit_casualties", SIT_CASUALTY_SCHEMA),
        "SIT209_HISTORY_SIT209_LOOKUP_CODES": ("sit_codes", SIT_CODE_SCHEMA),
        "SIT209_HISTORY_INCIDENTS": ("sit_incidents", SIT_INCIDENT_SCHEMA),
    }
    import re

    extra = {t: [] for t, _ in families.values()}
    files = sorted(spark.read.parquet(os.path.join(sf001, "archive_exports.parquet")).collect(),
                   key=lambda r: r.path)
    for rank, f in enumerate(files):
        name = re.sub(r"(\.p[0-9]{3}c[0-9]{2})?\.csv$", "", re.sub(r"^[0-9]+_", "",
                                                                   f.path.split("/")[-1]))
        if name not in families or not f.path.endswith(".csv"):
            continue
        status, header, recs = csv_records.parse_csv_text(f.content)
        if status != "ok":
            continue
        table, schema = families[name]
        cols = [h.lower() for h in header]
        year = int(re.search(r"[0-9]{4}", f.path).group(0))
        for i, rec in enumerate(recs, start=1):
            row = dict(zip(cols, rec))
            out = {}
            for fld in schema.fields:
                v = row.get(fld.name)
                if isinstance(fld.dataType, T.LongType):
                    v = _py_number(v, whole=True)
                elif isinstance(fld.dataType, T.DoubleType):
                    v = _py_number(v)
                out[fld.name] = v
            out["data_year"] = year
            out["src_row"] = 10**17 + rank * 10**7 + i
            extra[table].append(out)
    folder = os.path.join(scratch, "extended")
    os.makedirs(folder)
    for table in ["sit_reports", "sit_structures", "sit_casualties", "sit_codes",
                  "sit_incidents", "fips_codes"]:
        base = pd.read_parquet(os.path.join(sf001, f"{table}.parquet"))
        if extra.get(table):
            add = pd.DataFrame(extra[table])
            add = add[[c for c in base.columns if c in add.columns]]
            base = pd.concat([base, add.astype({c: base[c].dtype for c in add.columns
                                                if c in base.columns and c != "src_row"},
                                               errors="ignore")], ignore_index=True)
        base.to_parquet(os.path.join(folder, f"{table}.parquet"), index=False)
    got = jobs.harmonize_era_c_with_exports(spark, sf001)
    problems = compare(got, folder, duckdb_sql.HARMONIZE_ERA_C)
    assert not problems, "\n".join(problems)


def test_long_fields_and_blanks_after_quotes_are_read():
    from blazeline.sources.csv_records import parse_csv_text

    long = "x" * 200_000  # made up, longer than Python's default limit for a field
    assert parse_csv_text(f'A,B\n"Pine" ,{long}\n') == ("ok", ["A", "B"], [["Pine", long]])
    assert parse_csv_text('A,B\n"Pine,1\n')[0] == "failed"
    assert parse_csv_text('A,B\nPine,"1\n2"')[2] == [["Pine", "1\n2"]]


def test_deliveries_replace_changed_files_alone(spark, scratch):
    def tables():
        """All converted rows, by table and year."""
        found = {}
        for table in os.listdir(f"{scratch}/tables"):
            for year in os.listdir(f"{scratch}/tables/{table}"):
                rows = sinks.read_current(spark, plan.yearly_table_root(scratch, table, year))
                found[table, year] = sorted(str(sorted(r.asDict().items())) for r in rows.collect())
        return {unit: rows for unit, rows in found.items() if rows}

    def delivered(exports):
        return spark.createDataFrame([(p, T0, len(c.encode()), c) for p, c in exports], FILES)

    def changes(exports):
        return {r.path[4:8] + r.path[-7:-4]: tuple(r)[3:] for r in plan.refresh(spark, delivered(exports), scratch).collect()}

    other = "raw/2024/exports/SIT209_HISTORY_INCIDENT_209_REPORTS.p000c09.csv"
    first, second = EXPORTS[0][0], EXPORTS[1][0]
    assert changes([(first, REPORTS_2024), (other, "INCIDENT_NUMBER\n77\n")]) == {
        "2024c00": ("added", 0, 2), "2024c09": ("added", 0, 1)}
    corrected = [(first, "INCIDENT_NUMBER,NOTE\n007,late\n"), (other, "INCIDENT_NUMBER\n77\n"), (second, REPORTS_2025)]
    assert changes(corrected) == {"2024c00": ("replaced", 2, 1), "2024c09": ("unchanged", 1, 1), "2025c01": ("added", 0, 2)}
    now = tables()
    assert [len(rows) for _, rows in sorted(now.items())] == [2, 2]
    assert not any("Lost Gulch" in row for rows in now.values() for row in rows)
    root = plan.yearly_table_root(scratch, "SIT209_HISTORY_INCIDENT_209_REPORTS", 2024)
    versions = sinks.committed_versions(spark, root)
    assert {c for c, _, _ in changes(corrected).values()} == {"unchanged"} and tables() == now
    assert versions == sinks.committed_versions(spark, root)
    # A corrected file that cannot be read takes its old rows with it.
    assert changes([(second, 'A,B\n"open\n')]) == {"2025c01": ("replaced", 2, 0)}
    assert [unit[1] for unit in tables()] == ["2024"]


def test_large_files_are_parsed_in_blocks(spark, scratch):
    """Blocks of a few dozen bytes give the rows of the whole-file parser."""
    rng = random.Random(8)
    values = ["", "NA", "7", " x ", "a,b", 'say ""hi""', "line\nbreak", "\n\n", "é" * 30 + "\n" * 5, "last\r\nzone"]
    texts = {"2024_long": None, "2024_failed": 'A,B\n1,"open\n' + "2,3\n" * 30, "2025_short": "A,B\n" + "1,2\n" * 9 + "1\n",
             "2025_header": "A,a\n", "2025_stray": 'A,B\n5" pipe,x\n6" pipe,y\n', "2025_blank": "A,B\r\n\r\n1,2\r\n"}
    records = [",".join(f'"{v}"' if set(v) & set(',"\n') else v for v in rng.choices(values, k=3)) for _ in range(200)]
    texts["2024_long"] = "\n".join(["A,B,C", *[r for r in records if r != ",,"]])
    os.makedirs(f"{scratch}/in")
    for name, text in texts.items():  # made-up exports for the test
        with open(f"{scratch}/in/{name}.csv", "w", newline="") as f:
            f.write(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150b")
    try:
        found = split_csv.parse_large_exports(spark, f"{scratch}/in", f"{scratch}/work").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    whole = spark.createDataFrame([(f"file:{scratch}/in/{n}.csv", t) for n, t in texts.items()], "path string, content string")

    def comparable(rows):
        return sorted((r.path.rsplit("/")[-1], r.record_no, r.status, r.rows, r.names, r.fields) for r in rows)

    assert comparable(found) == comparable(ex.parse_exports(whole).collect())
    assert len({r.block for r in spark.read.parquet(f"{scratch}/work/blocks").collect()}) > 20
    status, tables = plan.convert(spark, f"{scratch}/in", f"{scratch}/out", after_year=2024)
    assert {r.data_year for r in status.collect()} == {2025} and "2024_long" not in os.listdir(tables)
