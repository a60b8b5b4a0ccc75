"""Current feed -> current incident table.

Each landed snapshot lists the recent reports of every active fire. Per snapshot
the last submitted report of each incident id is kept; a snapshot is applied only
if all of those reports give their area in acres. Folding the applied snapshots in
order (newest snapshot wins per incident id, whole row) equals, as a set
operation, taking for every incident id its row from the newest applied snapshot
that lists it, so the whole history reduces to two windows instead of a
sequential loop. The streaming job in ``blazeline.streaming.refresh`` applies the
same rules one landed snapshot at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions import (
    acres_to_km2,
    decode_marker,
    dms_text_to_degrees,
    force_west,
    greatest_present,
    incident_id,
    lenient_number,
    parse_month_first_date,
    parse_month_first_timestamp,
    truncate_toward_zero,
)
from blazeline.operators.relational import (
    latest_per_key,
    project,
    top_per_key,
)
from blazeline.schemas import BASE_INCIDENT_SCHEMA
from blazeline.sources.feed import flatten_feed_records
from blazeline.sources.sinks import write_checked

REQUIRED_AREA_UNIT = "Acres"

_WITH_SNAPSHOT = T.StructType([T.StructField("snapshot_id", T.LongType()),
                               *BASE_INCIDENT_SCHEMA.fields])


class AreaUnitError(ValueError):
    """A snapshot's latest reports give an area in a unit other than acres."""


def with_feed_keys(flat: DataFrame) -> DataFrame:
    """Add the parsed discovery date, the incident id and the parsed submission time."""
    return (flat
            .withColumn("_discovery", parse_month_first_date("discovery_date"))
            .withColumn("ics_id", incident_id("_discovery", "incident_number", "incident_name"))
            .withColumn("submitted_at", parse_month_first_timestamp("submitted_date")))


def latest_feed_reports(records: DataFrame) -> DataFrame:
    """Per (snapshot, incident id), the last submitted record, whole."""
    return latest_flat_reports(flatten_feed_records(records))


def latest_flat_reports(flat: DataFrame) -> DataFrame:
    """As :func:`latest_feed_reports`, of reports already read into text columns.

    Copies of a record (a snapshot landed twice) tie on every sort key and either
    copy wins, so no de-duplication pass is needed.
    """
    return latest_per_key(with_feed_keys(flat), ["snapshot_id", "ics_id"], "submitted_date",
                          ["record_pos"], parsed=F.col("submitted_at"))


def unit_checks(records: DataFrame, latest: DataFrame) -> DataFrame:
    """Per snapshot: latest report count, reports not in acres, and whether it passes."""
    counts = latest.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("latest_reports"),
        F.count_if(~F.col("disp_inc_area_unit").eqNullSafe(F.lit(REQUIRED_AREA_UNIT)))
        .alias("bad_units"))
    snapshots = records.select("snapshot_id").distinct()
    out = snapshots.join(counts, "snapshot_id", "left").select(
        "snapshot_id",
        F.coalesce("latest_reports", F.lit(0)).cast("bigint").alias("latest_reports"),
        F.coalesce("bad_units", F.lit(0)).cast("bigint").alias("bad_units"))
    return out.withColumn("passed", F.col("bad_units") == 0)


def harmonize_rows(latest: DataFrame, west_longitude: bool = False) -> DataFrame:
    """Latest feed reports in the 14 common columns, keeping ``snapshot_id``.

    Feed coordinates drop their hemisphere, so longitudes are unsigned by default;
    ``west_longitude`` makes them negative like the historical layouts'.
    """
    lon = dms_text_to_degrees("poo_longitude")
    mapping = {
        "ics_id": F.col("ics_id"),
        "ics_wildfire_ignition_date": F.col("_discovery"),
        "ics_wildfire_fatalities_tot": truncate_toward_zero(lenient_number("fatalities")),
        "ics_wildfire_injuries_tot": greatest_present(
            lenient_number("injuries_to_date"), lenient_number("injuries_this_rep_period")),
        "ics_name": F.col("incident_name"),
        "ics_wildfire_area": acres_to_km2(lenient_number("disp_inc_area")),
        "ics_wildfire_struct_destroyed": lenient_number("structures_destroyed_count"),
        "ics_wildfire_struct_threatened": lenient_number("structures_threatened_count"),
        "ics_wildfire_poo_lat": dms_text_to_degrees("poo_latitude"),
        "ics_wildfire_poo_lon": force_west(lon) if west_longitude else lon,
        "ics_state": F.col("state"),
        "ics_county": F.col("poo_county"),
        "ics_wildfire_cost": lenient_number("projected_final_im_cost"),
        "ics_complex": decode_marker("complex_flag", "X"),
    }
    return project(latest, {**mapping, "snapshot_id": F.col("snapshot_id")},
                   _WITH_SNAPSHOT)


def harmonize_snapshot(records: DataFrame, snapshot_id: int | None = None,
                       west_longitude: bool = False) -> DataFrame:
    """One snapshot in the 14 common columns; raises if its area check fails.

    ``snapshot_id`` defaults to the largest landed snapshot. The filter on the
    snapshot id reaches the Parquet scan, so only that snapshot is read.
    """
    if snapshot_id is None:
        snapshot_id = records.agg(F.max("snapshot_id")).first()[0]
    one = records.where(F.col("snapshot_id") == F.lit(snapshot_id))
    latest = latest_feed_reports(one)
    check = unit_checks(one, latest).first()
    if check is not None and not check["passed"]:
        raise AreaUnitError(
            f"snapshot {snapshot_id}: {check['bad_units']} latest reports not in acres")
    return harmonize_rows(latest, west_longitude).drop("snapshot_id")


def write_snapshot(records: DataFrame, snapshot_id: int, table_root: str) -> str:
    """Write one snapshot in the 14 common columns, checking its area units in the same pass.

    A snapshot with a latest report in another unit raises, and no new version is published.
    """
    units = Observation()
    latest = latest_feed_reports(records.where(F.col("snapshot_id") == F.lit(snapshot_id))).observe(
        units, F.count_if(~F.col("disp_inc_area_unit").eqNullSafe(F.lit(REQUIRED_AREA_UNIT))).alias("reports_not_in_acres"))
    return write_checked(harmonize_rows(latest).drop("snapshot_id"), table_root, units)


def applied_latest_rows(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Harmonized latest rows of applied snapshots, and the per-snapshot checks."""
    latest = latest_feed_reports(records)
    checks = unit_checks(records, latest)
    # One row per snapshot, computed by a shuffle stage: adaptive execution sees its
    # size at run time and broadcasts it.
    applied = checks.where("passed").select("snapshot_id")
    rows = harmonize_rows(latest).join(applied, "snapshot_id", "left_semi")
    return rows, checks


def current_state(records: DataFrame) -> DataFrame:
    """Final current table with ``snapshot_id``, the snapshot that supplied each row."""
    rows, _ = applied_latest_rows(records)
    return top_per_key(rows, ["ics_id"], [F.col("snapshot_id").desc()])


def fold_latest(latest: DataFrame, checks: DataFrame) -> DataFrame:
    """The current table from snapshots' latest reports and the snapshots' unit checks."""
    applied = checks.where("passed").select("snapshot_id")
    rows = harmonize_rows(latest).join(applied, "snapshot_id", "left_semi")
    return top_per_key(rows, ["ics_id"], [F.col("snapshot_id").desc()]).drop("snapshot_id")


def landing_delay(records: DataFrame) -> DataFrame:
    """Per snapshot, how many hours before its landing its reports were submitted.

    Reports without a readable time count as ``undated`` and have no delay.
    """
    flat = distinct_records(records)
    since = F.col("landed_at").cast("timestamp_ntz") - parse_month_first_timestamp("submitted_date")
    hours = flat.select("snapshot_id", (since.cast("interval second").cast("decimal(20,6)").cast("double") / 3600).alias("h"))
    delays = hours.groupBy("snapshot_id").agg(
        F.count("*").alias("reports"), F.count_if(F.col("h").isNull()).alias("undated"),
        F.min("h").alias("min_hours"), F.median("h").alias("median_hours"), F.max("h").alias("max_hours"),
        (F.max("h") - F.min("h")).alias("spread_hours"))
    return (records.select("snapshot_id").distinct().join(delays, "snapshot_id", "left")
            .fillna(0, ["reports", "undated"]))


def current_table(records: DataFrame) -> DataFrame:
    """The current incident table after folding every landed snapshot in order."""
    return current_state(records).drop("snapshot_id")


def table_history(records: DataFrame) -> DataFrame:
    """Every version of each incident row, with the applied snapshots between which it held.

    A version begins where a snapshot adds the incident or changes one of its values, and ends
    where the next one begins (null: it still holds). Snapshots that repeat a row unchanged,
    lack it or were rejected begin and end nothing.
    """
    rows, _ = applied_latest_rows(records)
    of_id = Window.partitionBy("ics_id").orderBy("snapshot_id")
    values = F.struct(*[c for c in BASE_INCIDENT_SCHEMA.names if c != "ics_id"])
    known = rows.withColumn("_values", values)
    changed = known.withColumn("_before", F.lag("_values").over(of_id)).where(~F.col("_values").eqNullSafe(F.col("_before")))
    return changed.select(*BASE_INCIDENT_SCHEMA.names, F.col("snapshot_id").alias("valid_from"),
                          F.lead("snapshot_id").over(of_id).alias("valid_to"))


def table_as_of(history: DataFrame, snapshot_id: int) -> DataFrame:
    """The current table as it stood after a snapshot, from :func:`table_history`."""
    held = (F.col("valid_from") <= snapshot_id) & (F.col("valid_to").isNull() | (F.col("valid_to") > snapshot_id))
    return history.where(held).drop("valid_from", "valid_to")


# Measures whose typical values are watched from snapshot to snapshot.
WATCHED = ["area", "cost", "struct_destroyed", "struct_threatened", "fatalities_tot", "injuries_tot"]

# Keeps a quantile's rank within half a hundredth of the number of values.
SKETCH_SIZE = 800


def snapshot_sketches(records: DataFrame) -> DataFrame:
    """Per snapshot and watched measure, a mergeable sketch of its values above zero (null: none).

    ``passed`` tells whether the snapshot was applied; a rejected one has no values.
    """
    rows, checks = applied_latest_rows(records)
    sketches = rows.groupBy("snapshot_id").agg(*[
        F.kll_sketch_agg_double(F.when(F.col(f"ics_wildfire_{m}") > 0, F.col(f"ics_wildfire_{m}")), F.lit(SKETCH_SIZE))
        .alias(f"ics_wildfire_{m}") for m in WATCHED])
    wide = checks.select("snapshot_id", "passed").join(sketches, "snapshot_id", "left")
    return wide.unpivot(["snapshot_id", "passed"], [f"ics_wildfire_{m}" for m in WATCHED], "name", "sketch")


def drift_of_snapshots(sketches: DataFrame) -> DataFrame:
    """Each snapshot's median beside that of all earlier ones, from stored sketches alone.

    There is one small sketch for each snapshot and measure, however many reports these had.
    """
    before = Window.partitionBy("name").orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, -1)
    merged = sketches.where("passed").withColumn("_before", F.kll_merge_agg_double("sketch").over(before))

    def described(sketch: str) -> tuple:
        n = F.coalesce(F.kll_sketch_get_n_double(sketch), F.lit(0)).cast("bigint")
        return n, F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))

    (n, median), (n_before, median_before) = described("sketch"), described("_before")
    return merged.select("snapshot_id", "name", n.alias("n"), median.alias("median"),
                         n_before.alias("n_before"), median_before.alias("median_before"))


def snapshot_changes(records: DataFrame) -> DataFrame:
    """Per snapshot: status and how many ids it added, replaced or left untouched.

    An id never leaves the state, so the state before snapshot s is the set of ids
    first seen in an applied snapshot below s; the counts follow from each id's
    first applied snapshot and a running sum over the (few) snapshots.
    """
    rows, checks = applied_latest_rows(records)
    ids = rows.select("ics_id", "snapshot_id")
    first = ids.groupBy("ics_id").agg(F.min("snapshot_id").alias("_first"))
    per_snapshot = (ids.join(first, "ics_id")
                    .groupBy("snapshot_id")
                    .agg(F.count_if(F.col("_first") == F.col("snapshot_id")).alias("new_ids"),
                         F.count_if(F.col("_first") < F.col("snapshot_id")).alias("replaced_ids")))
    added = first.groupBy(F.col("_first").alias("snapshot_id")).agg(F.count(F.lit(1)).alias("_added"))
    # A running total over snapshot ids: one row per snapshot, a tiny single-partition window.
    w = Window.orderBy("snapshot_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (checks.select("snapshot_id", "passed")
           .join(per_snapshot, "snapshot_id", "left")
           .join(added, "snapshot_id", "left")
           .withColumn("total_ids", F.sum(F.coalesce("_added", F.lit(0))).over(w).cast("bigint")))
    new = F.coalesce("new_ids", F.lit(0)).cast("bigint")
    replaced = F.coalesce("replaced_ids", F.lit(0)).cast("bigint")
    before = F.col("total_ids") - new
    return out.select(
        "snapshot_id",
        F.when(F.col("passed"), "applied").otherwise("rejected").alias("status"),
        F.when(F.col("passed"), new).otherwise(F.lit(0).cast("bigint")).alias("new_ids"),
        F.when(F.col("passed"), replaced).otherwise(F.lit(0).cast("bigint")).alias("replaced_ids"),
        F.when(F.col("passed"), before - replaced).otherwise(before).alias("retained_ids"),
        "total_ids")


def retained_incidents(records: DataFrame) -> DataFrame:
    """Ids kept although the last applied snapshot no longer lists them."""
    rows, checks = applied_latest_rows(records)
    state = top_per_key(rows, ["ics_id"], [F.col("snapshot_id").desc()])
    # A passed snapshot may hold no readable report, so its id comes from the checks.
    last = checks.where("passed").agg(F.max("snapshot_id").alias("_last"))
    return (state.crossJoin(F.broadcast(last))
            .where(F.col("snapshot_id") < F.col("_last"))
            .select("ics_id", F.col("snapshot_id").alias("last_snapshot_id")))


def latest_across_snapshots(records: DataFrame) -> DataFrame:
    """Per incident id, the last submitted report in any snapshot, by report time."""
    keyed = with_feed_keys(flatten_feed_records(records))
    latest = latest_per_key(keyed, ["ics_id"], "submitted_date", ["snapshot_id", "record_pos"],
                            parsed=F.col("submitted_at"))
    return latest.select("ics_id", "snapshot_id", "record_pos", "submitted_at")


def distinct_records(records: DataFrame) -> DataFrame:
    """Flattened records, one per (snapshot, position)."""
    return flatten_feed_records(records).dropDuplicates(["snapshot_id", "record_pos"])


def numeric_fields(records: DataFrame) -> DataFrame:
    """Lenient numeric reading of the feed's number fields."""
    d = distinct_records(records)
    n = {c: lenient_number(c) for c in (
        "fatalities", "injuries_to_date", "injuries_this_rep_period", "disp_inc_area",
        "structures_destroyed_count", "structures_threatened_count", "projected_final_im_cost")}
    return d.select(
        "snapshot_id", "record_pos",
        truncate_toward_zero(n["fatalities"]).alias("fatalities"),
        n["injuries_to_date"].alias("injuries_to_date"),
        n["injuries_this_rep_period"].alias("injuries_this_rep_period"),
        greatest_present(n["injuries_to_date"], n["injuries_this_rep_period"]).alias("injuries_tot"),
        n["disp_inc_area"].alias("disp_inc_area"),
        n["structures_destroyed_count"].alias("structures_destroyed_count"),
        n["structures_threatened_count"].alias("structures_threatened_count"),
        n["projected_final_im_cost"].alias("projected_final_im_cost"))


def dms_coordinates(records: DataFrame) -> DataFrame:
    """Unsigned decimal degrees of each record's coordinate text."""
    return distinct_records(records).select(
        "snapshot_id", "record_pos",
        dms_text_to_degrees("poo_latitude").alias("lat"),
        dms_text_to_degrees("poo_longitude").alias("lon"))


def rejected_snapshot_reports(records: DataFrame) -> DataFrame:
    """Latest reports whose area unit made their snapshot fail the unit check."""
    latest = latest_feed_reports(records)
    bad = latest.where(~F.col("disp_inc_area_unit").eqNullSafe(F.lit(REQUIRED_AREA_UNIT)))
    return bad.select("snapshot_id", "ics_id", "record_pos",
                      F.col("disp_inc_area_unit").alias("area_unit"))
