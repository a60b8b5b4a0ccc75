"""Runnable jobs: each takes a session and the folder holding the archive tables.

The folder holds one Parquet table per family (``imsr_informations.parquet``,
``sit_reports.parquet``, ``feed_records.parquet``, ...). Every job reads whole
tables and returns a lazy DataFrame; jobs whose purpose is to write a table write
it under the session's ``spark.checkpoint.dir`` and return the written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.config import new_work_dir
from blazeline.functions import parse_month_first_timestamp
from blazeline.operators.casualties import (
    casualty_summary as _casualty_summary,
    resolve_casualty_rows,
    yearly_casualty_codes as _yearly_casualty_codes,
)
from blazeline.plans import current, era_a, era_b, era_c, extracts, histories, historical, identities, profiles, quality, series
from blazeline.plans import exports as exports_plan
from blazeline.schemas import BASE_INCIDENT_SCHEMA, INCIDENT_COLUMNS
from blazeline.sources import exports as exports_source
from blazeline.sources import feed
from blazeline.sources.feed import flatten_feed_records as _flatten
from blazeline.sources.feed import quarantine_feed_records as _quarantine
from blazeline.sources.sinks import read_current, write_version
from blazeline.sources.tables import declared_columns, scan_table, yearly_folders

AS_OF = era_c.DEFAULT_AS_OF


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return scan_table(spark, root, name)


# ---------------------------------------------------------------- layouts

def _era_a(spark, root, order_as_text=False):
    return era_a.harmonize(_t(spark, root, "imsr_informations"),
                           _t(spark, root, "imsr_structures"),
                           _t(spark, root, "imsr_incidents"), order_as_text)


def _era_b(spark, root, order_as_text=False):
    return era_b.harmonize(_t(spark, root, "imsr_incidents"),
                           _t(spark, root, "imsr_incident_structures"), order_as_text)


def _era_c(spark, root, as_of=AS_OF, key="incident_key", order_as_text=False):
    return era_c.harmonize(_t(spark, root, "sit_reports"), _t(spark, root, "sit_structures"),
                           _t(spark, root, "sit_casualties"), _t(spark, root, "sit_codes"),
                           _t(spark, root, "sit_incidents"), _t(spark, root, "fips_codes"),
                           as_of, key, order_as_text)


def harmonize_era_a(spark: SparkSession, root: str) -> DataFrame:
    """1999-2002 reports as one row per incident."""
    return _era_a(spark, root)


def harmonize_era_b(spark: SparkSession, root: str) -> DataFrame:
    """2002-2013 reports as one row per incident, area in km2."""
    return _era_b(spark, root)


def harmonize_era_c(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """2013+ reports as one row per stripped incident number, all 19 columns."""
    return _era_c(spark, root, as_of)


def era_c_by_incident_id(spark: SparkSession, root: str) -> DataFrame:
    """2013+ harmonization grouped by full incident id, so fires sharing a number stay apart."""
    return _era_c(spark, root, key="ics_id")


def latest_era_a_reports(spark: SparkSession, root: str) -> DataFrame:
    df = era_a.latest_reports(_t(spark, root, "imsr_informations"))
    return df.select("ics_id", "src_row", "data_year",
                     parse_month_first_timestamp("repdate").alias("report_time"))


def latest_era_b_reports(spark: SparkSession, root: str) -> DataFrame:
    df = era_b.latest_reports(_t(spark, root, "imsr_incidents"))
    return df.select("ics_id", "src_row", "data_year",
                     parse_month_first_timestamp("report_date").alias("report_time"))


def latest_era_c_reports(spark: SparkSession, root: str) -> DataFrame:
    df = era_c.latest_reports(_t(spark, root, "sit_reports"))
    return df.select("incident_key", "inc209r_identifier", "src_row", "ics_id", "report_time")


def era_a_structure_maxima(spark: SparkSession, root: str) -> DataFrame:
    return era_a.structure_maxima(_t(spark, root, "imsr_structures"))


def era_a_report_details(spark: SparkSession, root: str) -> DataFrame:
    return era_a.report_details(_t(spark, root, "imsr_incidents"))


def era_b_structure_maxima(spark: SparkSession, root: str) -> DataFrame:
    return era_b.structure_maxima(_t(spark, root, "imsr_incident_structures"))


def era_c_top_structure_rows(spark: SparkSession, root: str) -> DataFrame:
    df = era_c.top_structure_rows(_t(spark, root, "sit_structures"))
    return df.select("inc209r_identifier", "qty_destroyed", "qty_threatened_72", "src_row")


def yearly_casualty_codes(spark: SparkSession, root: str) -> DataFrame:
    return _yearly_casualty_codes(_t(spark, root, "sit_codes"))


def resolved_casualty_rows(spark: SparkSession, root: str) -> DataFrame:
    codes = _t(spark, root, "sit_codes")
    rows = resolve_casualty_rows(_t(spark, root, "sit_casualties"), _yearly_casualty_codes(codes))
    return rows.select("src_row", "inc209r_identifier", "category", "responder_public_flag",
                       "qty_to_date", "data_year")


def casualty_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per 2013+ report: public and total fatalities, injuries and evacuations."""
    codes = _t(spark, root, "sit_codes")
    rows = resolve_casualty_rows(_t(spark, root, "sit_casualties"), _yearly_casualty_codes(codes))
    return _casualty_summary(rows)


def build_irwin_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return era_c.build_crosswalk(_t(spark, root, "sit_incidents"))


def ambiguous_irwin_links(spark: SparkSession, root: str) -> DataFrame:
    return era_c.ambiguous_links(_t(spark, root, "sit_incidents"))


def attach_irwin_ids(spark: SparkSession, root: str) -> DataFrame:
    latest = era_c.latest_reports(_t(spark, root, "sit_reports"))
    out = era_c.attach_crosswalk(latest, era_c.build_crosswalk(_t(spark, root, "sit_incidents")))
    return out.select("incident_key", "inc209r_identifier", "irwin_identifier")


def fips_state_dimension(spark: SparkSession, root: str) -> DataFrame:
    return era_c.state_dimension(_t(spark, root, "fips_codes")).select(
        "state", "state_code", "state_name")


def fips_county_dimension(spark: SparkSession, root: str) -> DataFrame:
    return era_c.county_dimension(_t(spark, root, "fips_codes")).select(
        "state_code", "county_code", "county")


# ---------------------------------------------------------------- historical table

def _historical(spark, root, order_as_text=False):
    return historical.build(_era_a(spark, root, order_as_text), _era_b(spark, root, order_as_text),
                            _era_c(spark, root, order_as_text=order_as_text))


def _historical_tagged(spark, root, order_as_text=False):
    """The historical table with each row's source layout ('A', 'B', 'C') in ``layout``."""
    return historical.build_tagged(_era_a(spark, root, order_as_text),
                                   _era_b(spark, root, order_as_text),
                                   _era_c(spark, root, order_as_text=order_as_text))


def write_historical(spark: SparkSession, root: str, table_root: str | None = None,
                     order_as_text: bool = False) -> str:
    """Build the historical table and write it as a new version; returns its path."""
    return write_version(_historical_tagged(spark, root, order_as_text),
                         table_root or new_work_dir(spark, "historical"))


def historical_table(spark: SparkSession, root: str) -> DataFrame:
    """The historical incident table as a lazy plan (not written)."""
    return _historical(spark, root)


def build_historical(spark: SparkSession, root: str) -> DataFrame:
    """The written historical incident table (all three layouts, zero-cleaned)."""
    return spark.read.parquet(write_historical(spark, root)).select(*INCIDENT_COLUMNS)


def build_historical_text_order(spark: SparkSession, root: str) -> DataFrame:
    """The historical table with last reports chosen by raw report-time text."""
    return spark.read.parquet(write_historical(spark, root, order_as_text=True)).select(
        *INCIDENT_COLUMNS)


def dedupe_incidents_across_eras(spark: SparkSession, root: str) -> DataFrame:
    """The historical table with each id kept only from the newest layout reporting it."""
    return historical.dedupe_across_layouts(_historical_tagged(spark, root))


def build_historical_from_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The written historical table, built from yearly extract files; their status is written beside it."""
    work_dir = new_work_dir(spark, "extracts")
    table, status = extracts.build_historical(spark, _t(spark, root, "yearly_extracts"),
                                              _t(spark, root, "fips_codes"), work_dir)
    status.where("status = 'failed'").write.parquet(f"{work_dir}/failed_files")
    return spark.read.parquet(write_version(table, f"{work_dir}/table"))


def build_historical_from_folders(spark: SparkSession, folders: str, fips: DataFrame) -> DataFrame:
    """The written historical table, built from yearly Parquet folders under ``folders``."""
    table = extracts.build_historical_from_folders(spark, folders, fips)
    return spark.read.parquet(write_version(table, new_work_dir(spark, "historical")))


def archive_schema_drift(spark: SparkSession, folders: str) -> DataFrame:
    """Columns and types that the yearly Parquet folders declare, with changes from year to year."""
    return extracts.schema_drift(declared_columns(spark, yearly_folders(spark, folders)))


def fire_growth_history(spark: SparkSession, root: str) -> DataFrame:
    """How each historical fire's burned area grew from report to report."""
    return histories.growth(_t(spark, root, "imsr_informations"), _t(spark, root, "imsr_incidents"),
                            _t(spark, root, "sit_reports"))


def daily_active_fires(spark: SparkSession, root: str) -> DataFrame:
    """Fires burning at once on each day, and their combined area."""
    return histories.daily_active(fire_growth_history(spark, root))


def losses_missed_by_last_report(spark: SparkSession, root: str) -> DataFrame:
    """Losses of each fire's last report beside the highest ever reported."""
    return histories.loss_peaks(*[_t(spark, root, name) for name in (
        "imsr_informations", "imsr_structures", "imsr_incidents", "imsr_incident_structures",
        "sit_reports", "sit_structures", "sit_casualties", "sit_codes")])


# ---------------------------------------------------------------- current feed

def _records(spark, root):
    return _t(spark, root, "feed_records")


def flatten_feed_records(spark: SparkSession, root: str) -> DataFrame:
    return _flatten(_records(spark, root))


def quarantine_feed_records(spark: SparkSession, root: str) -> DataFrame:
    return _quarantine(_records(spark, root))


def latest_feed_reports(spark: SparkSession, root: str) -> DataFrame:
    return current.latest_feed_reports(_records(spark, root)).select(
        "snapshot_id", "ics_id", "record_pos")


def check_feed_area_units(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root)
    return current.unit_checks(recs, current.latest_feed_reports(recs))


def feed_numeric_fields(spark: SparkSession, root: str) -> DataFrame:
    return current.numeric_fields(_records(spark, root))


def feed_dms_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return current.dms_coordinates(_records(spark, root))


def harmonize_current_snapshot(spark: SparkSession, root: str,
                               snapshot_id: int | None = None) -> DataFrame:
    return current.harmonize_snapshot(_records(spark, root), snapshot_id)


def upsert_snapshot(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """Merge snapshot ``s`` (default the largest) into the snapshot before it."""
    from blazeline.operators.relational import upsert

    recs = _records(spark, root)
    if snapshot_id is None:
        snapshot_id = recs.agg(F.max("snapshot_id")).first()[0]
    prev = (recs.where(F.col("snapshot_id") < snapshot_id)
            .agg(F.max("snapshot_id")).first()[0])
    new = current.harmonize_snapshot(recs, snapshot_id)
    if prev is None:
        return new
    return upsert(current.harmonize_snapshot(recs, prev), new, "ics_id")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The current incident table after every landed snapshot (batch form of the refresh)."""
    return current.current_table(_records(spark, root))


def current_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    return current.snapshot_changes(_records(spark, root))


def retained_incidents(spark: SparkSession, root: str) -> DataFrame:
    return current.retained_incidents(_records(spark, root))


def rejected_snapshot_reports(spark: SparkSession, root: str) -> DataFrame:
    """The latest reports that made a feed snapshot fail its area-unit check."""
    return current.rejected_snapshot_reports(_records(spark, root))


def latest_report_across_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return current.latest_across_snapshots(_records(spark, root))


def current_table_history(spark: SparkSession, root: str) -> DataFrame:
    """The written history of the current table; ``current.table_as_of`` reads it at a snapshot."""
    history = current.table_history(_records(spark, root))
    return spark.read.parquet(write_version(history, new_work_dir(spark, "current-history")))


def feed_drift_by_snapshot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typical values of each feed snapshot beside those of all earlier ones.

    ``store`` keeps a sketch of every snapshot, so a later run reads the records of new ones only.
    """
    store, records = store or new_work_dir(spark, "feed-sketches"), _records(spark, root)
    landed = {r[0] for r in records.select("snapshot_id").distinct().collect()}
    known = read_current(spark, store)
    new = landed if known is None else landed.difference(r[0] for r in known.select("snapshot_id").distinct().collect())
    if new or known is None:
        sketches = current.snapshot_sketches(records.where(F.col("snapshot_id").isin(sorted(new))))
        write_version(sketches if known is None else known.unionByName(sketches), store)
    return current.drift_of_snapshots(read_current(spark, store))


def feed_landing_delay(spark: SparkSession, root: str) -> DataFrame:
    """How old the reports of each feed snapshot were when it landed."""
    return current.landing_delay(_records(spark, root))


def check_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Whether each feed download could be read, and its number of reports."""
    return feed.check_feed_files(feed.parse_feed_files(_t(spark, root, "feed_files")))


def refresh_current_from_files(spark: SparkSession, root: str) -> DataFrame:
    """The written current table, built from raw feed downloads.

    Unreadable files and the unit checks of all snapshots are written beside it.
    """
    work_dir = new_work_dir(spark, "feed-files")
    parsed = feed.parse_feed_files(_t(spark, root, "feed_files"))
    feed.check_feed_files(parsed).where("status = 'failed'").write.parquet(f"{work_dir}/failed_files")
    current.latest_flat_reports(feed.flatten_feed_files(parsed)).write.parquet(f"{work_dir}/latest_reports")
    latest = spark.read.parquet(f"{work_dir}/latest_reports")
    current.unit_checks(latest, latest).write.parquet(f"{work_dir}/snapshot_checks")
    checks = spark.read.parquet(f"{work_dir}/snapshot_checks")
    return spark.read.parquet(write_version(current.fold_latest(latest, checks), f"{work_dir}/table"))


# ---------------------------------------------------------------- full series

def all_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Historical plus current incidents, as the quality report reads them."""
    return series.all_incidents(historical_table(spark, root), current_table(spark, root))


def fire_identities(spark: SparkSession, root: str) -> DataFrame:
    """Every incident id with the fire it names, after renamings and respelled numbers."""
    return identities.fire_identities(*[_t(spark, root, name) for name in (
        "imsr_informations", "imsr_incidents", "sit_reports", "sit_incidents", "feed_records")])


def complex_member_fires(spark: SparkSession, root: str) -> DataFrame:
    """Single fires near a fire complex, whose losses the series may count twice."""
    return identities.complex_member_fires(all_incidents(spark, root))


def county_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Fires, area and losses per county and year, exports of 2024 and later included.

    Incidents whose place names match no county are written beside the matched ones.
    """
    fips, work_dir = _t(spark, root, "fips_codes"), new_work_dir(spark, "counties")
    table = historical.build(_era_a(spark, root), _era_b(spark, root), harmonize_era_c_with_exports(spark, root))
    full = series.all_incidents(table, current_table(spark, root))
    series.county_matches(full, fips).write.parquet(f"{work_dir}/matches")
    matches = spark.read.parquet(f"{work_dir}/matches")
    matches.where("county_code is null").write.parquet(f"{work_dir}/unmatched")
    return series.county_year_panel(matches, fips)


def renamed_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Fires that the full series lists under several ids, because their name changed."""
    return series.renamed_incidents(all_incidents(spark, root))


def state_year_losses(spark: SparkSession, root: str) -> DataFrame:
    return series.state_year_losses(all_incidents(spark, root))


def largest_fires_per_year(spark: SparkSession, root: str) -> DataFrame:
    return series.largest_fires_per_year(all_incidents(spark, root))


def current_historical_overlap(spark: SparkSession, root: str) -> DataFrame:
    return series.current_historical_overlap(historical_table(spark, root),
                                             current_table(spark, root))


def _sources(spark, root):
    # Zero-cleaning of the written table changes neither rows, ids nor the count of
    # non-zero areas, so the per-source analyses can read it instead of the layouts.
    layouts = _historical_tagged(spark, root).withColumnRenamed("layout", "source")
    return series.sources_union({"layouts": layouts, "current": current_table(spark, root)})


def irwin_coverage_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per ignition year of the 2013+ layout, incidents with and without an interagency id."""
    return series.irwin_coverage_by_year(_era_c(spark, root))


def yearly_incident_counts(spark: SparkSession, root: str) -> DataFrame:
    return series.yearly_incident_counts(_sources(spark, root))


def cross_era_overlap(spark: SparkSession, root: str) -> DataFrame:
    return series.cross_source_overlap(_sources(spark, root))


def yearly_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return series.yearly_null_profile(all_incidents(spark, root))


def distinct_incidents_per_year_approx(spark: SparkSession, root: str) -> DataFrame:
    return series.distinct_incidents_per_year(all_incidents(spark, root))


def unpivot_measures(spark: SparkSession, root: str) -> DataFrame:
    return quality.unpivot_measures(all_incidents(spark, root))


def yearly_qc_profile(spark: SparkSession, root: str) -> DataFrame:
    """Log-scale yearly box statistics of ten measures, exact quartiles."""
    return quality.box_stats(quality.unpivot_measures(all_incidents(spark, root)))


def yearly_qc_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return quality.box_stats(quality.unpivot_measures(all_incidents(spark, root)), approx=True)


def qc_outlier_incidents(spark: SparkSession, root: str) -> DataFrame:
    return quality.outlier_rows(all_incidents(spark, root))


# ---------------------------------------------------------------- archive profiles

def _report_tables(spark, root):
    return {n: _t(spark, root, n) for n in profiles.REPORT_DATE_COLUMNS}


def parse_report_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_timestamps(_report_tables(spark, root)).drop("data_year")


def incident_ids(spark: SparkSession, root: str) -> DataFrame:
    return profiles.incident_ids(_t(spark, root, "imsr_informations"),
                                 _t(spark, root, "imsr_incidents"), _t(spark, root, "sit_reports"))


def unparseable_dates_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.unparseable_dates(profiles.report_timestamps(_report_tables(spark, root)))


def era_b_area_km2(spark: SparkSession, root: str) -> DataFrame:
    return profiles.era_b_area_km2(_t(spark, root, "imsr_incidents"))


def area_unit_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.area_units(_t(spark, root, "imsr_incidents"))


def era_a_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return profiles.era_a_coordinates(_t(spark, root, "imsr_informations"))


def clean_coordinate_pairs(spark: SparkSession, root: str) -> DataFrame:
    return profiles.clean_pairs(_t(spark, root, "sit_reports"))


def decode_complex_flags(spark: SparkSession, root: str) -> DataFrame:
    return profiles.complex_flags(_t(spark, root, "imsr_incidents"), _t(spark, root, "sit_reports"))


def decode_report_locations(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_locations(_t(spark, root, "sit_reports"), _t(spark, root, "fips_codes"))


def coordinate_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiles.coordinate_quality(_t(spark, root, "imsr_informations"),
                                       _t(spark, root, "imsr_incidents"),
                                       _t(spark, root, "sit_reports"))


def code_drift_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profiles.code_drift(_t(spark, root, "sit_codes"))


def era_c_unused_child_rows(spark: SparkSession, root: str) -> DataFrame:
    return profiles.unused_child_rows(_t(spark, root, "sit_reports"),
                                      _t(spark, root, "sit_structures"),
                                      _t(spark, root, "sit_casualties"))


def incident_number_collisions(spark: SparkSession, root: str) -> DataFrame:
    return profiles.number_collisions(_t(spark, root, "sit_reports"))


def report_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiles.report_history(_t(spark, root, "imsr_informations"),
                                   _t(spark, root, "imsr_incidents"),
                                   _t(spark, root, "sit_reports"))


def unmatched_structure_keys(spark: SparkSession, root: str) -> DataFrame:
    return profiles.unmatched_structure_keys(_t(spark, root, "imsr_informations"),
                                             _t(spark, root, "imsr_structures"),
                                             _t(spark, root, "imsr_incidents"),
                                             _t(spark, root, "imsr_incident_structures"))


# Archive tables profiled for column presence.
PRESENCE_TABLES = ["imsr_informations", "imsr_structures", "imsr_incidents",
                   "imsr_incident_structures", "sit_reports", "sit_structures",
                   "sit_casualties", "sit_incidents"]


def yearly_column_presence(spark: SparkSession, root: str) -> DataFrame:
    return profiles.column_presence({n: _t(spark, root, n) for n in PRESENCE_TABLES})


# ---------------------------------------------------------------- raw exports

def _export_files(spark, root):
    return _t(spark, root, "archive_exports")


def archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Raw export files with their year and logical table name."""
    return exports_source.archive_manifest(_export_files(spark, root))


def export_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Header column names declared by every export file."""
    return exports_source.schema_catalog(_export_files(spark, root))


def convert_archive_exports(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Convert the CSV exports to per-table, per-year text tables; one status row per file."""
    out_root = out_root or new_work_dir(spark, "exports")
    status, _ = exports_plan.convert(spark, _export_files(spark, root), out_root)
    return status


def refresh_archive_exports(spark: SparkSession, files: DataFrame, out_root: str) -> DataFrame:
    """Update converted exports under ``out_root`` with a new delivery of files; one row per file."""
    return exports_plan.refresh(spark, files, out_root)


def export_reports_typed(spark: SparkSession, root: str) -> DataFrame:
    """Exported 2024+ report files in the typed report schema."""
    parsed = exports_plan.stage_parsed(spark, _export_files(spark, root),
                                       new_work_dir(spark, "exports"))
    return exports_plan.reports_typed(parsed)


def harmonize_era_c_with_exports(spark: SparkSession, root: str,
                                 as_of: dt.date = AS_OF) -> DataFrame:
    """The 2013+ harmonization over the archive plus the converted 2024+ exports."""
    out_root = new_work_dir(spark, "exports")
    _, tables_root = exports_plan.convert(spark, _export_files(spark, root), out_root)
    tables = {n: _t(spark, root, n) for n in exports_plan.LAYOUT_C_EXPORTS}
    return exports_plan.harmonize_era_c_with_exports(spark, tables, tables_root,
                                                     _t(spark, root, "fips_codes"), as_of)


# ---------------------------------------------------------------- streaming

def refresh_current(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed feed snapshots into a versioned current table and return it.

    The landed files are ``feed_records*.parquet`` under ``root`` (files or folders of them); the
    table, its audit rows and the stream checkpoint live in a fresh folder under
    ``spark.checkpoint.dir``.
    """
    from blazeline.streaming import refresh

    work_dir = work_dir or new_work_dir(spark, "current")
    table_root = f"{work_dir}/table"
    refresh.run_refresh(spark, f"{root}/feed_records*.parquet", table_root, f"{work_dir}/checkpoint")
    table = refresh.current_table(spark, table_root)
    if table is None:
        # No snapshot was applied: the table exists but is empty.
        return spark.createDataFrame([], BASE_INCIDENT_SCHEMA)
    return table


def stream_archive_ingest(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream landed export files through the converter; one status row per file."""
    from blazeline.streaming import ingest

    work_dir = work_dir or new_work_dir(spark, "ingest")
    ingest.run_ingest(spark, f"{root}/archive_exports*.parquet", f"{work_dir}/out", f"{work_dir}/checkpoint")
    return ingest.ingested_status(spark, f"{work_dir}/out")
