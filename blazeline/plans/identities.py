"""Which incident ids and which rows of the series speak of the same fire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blazeline.functions import incident_id, parse_month_first_timestamp
from blazeline.functions.text import normalize_space
from blazeline.operators.components import connected_components
from blazeline.plans import current, era_b
from blazeline.sources.feed import flatten_feed_records

EARTH_RADIUS_KM = 6371.0


def _reports(df: DataFrame, day: Column, number: str, name: str, key: Column | None = None) -> DataFrame:
    """Distinct ids with what names their fire: by default year and number."""
    known = df.select(incident_id(day, number, name).alias("ics_id"), F.year(day).alias("_year"),
                      normalize_space(number).alias("_number"), (F.lit(None) if key is None else key).alias("_key"))
    named = known.where(F.col("_year").isNotNull() & (F.col("_number") != ""))
    if key is None:
        named = named.withColumn("_key", F.concat_ws("_", F.lit("number"), "_year", "_number"))
    return named.select("ics_id", "_key").distinct()


def _incident_key(column: str) -> Column:
    return F.concat(F.lit("incident_"), F.col(column).cast("string"))


def fire_identities(informations: DataFrame, incidents: DataFrame, sit_reports: DataFrame,
                    sit_incidents: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Every incident id with its fire, named by the smallest of the fire's ids, and their number.

    Reports of 1999-2013 and of the current feed share a fire if year and incident number
    agree. Numbers of the 2013+ layout are reused by other fires, so there the incident
    identifier counts, and identifiers that share an interagency id are one. Links chain.
    Each group of ids is linked to its smallest member, never pair by pair.
    """
    feed = current.with_feed_keys(flatten_feed_records(feed_records))
    era_b_reports = incidents.where(F.col("data_year").between(*era_b.YEARS))
    named = _reports(informations, parse_month_first_timestamp("startdate"), "event_id", "ename").unionByName(
        _reports(era_b_reports, parse_month_first_timestamp("start_date"), "incident_number", "incident_name")).unionByName(
        _reports(feed, F.col("_discovery"), "incident_number", "incident_name")).unionByName(
        _reports(sit_reports, parse_month_first_timestamp("discovery_date"), "incident_number", "incident_name",
                 _incident_key("inc_identifier")))
    lowest = named.groupBy("_key").agg(F.min("ics_id").alias("_low"))
    links = named.join(lowest, "_key").select(F.col("ics_id").alias("a"), F.col("_low").alias("b"))

    shared = (sit_incidents.where(normalize_space("irwin_identifier") != "")
              .select("irwin_identifier", _incident_key("incident_identifier").alias("_key")).distinct()
              .join(lowest, "_key"))
    agreed = shared.groupBy("irwin_identifier").agg(F.min("_low").alias("b"))
    links = links.unionByName(shared.join(agreed, "irwin_identifier").select(F.col("_low").alias("a"), "b"))

    fires = connected_components(links)
    sizes = fires.groupBy("component").agg(F.count("*").alias("n_ids"))
    return fires.join(sizes, "component").select(F.col("id").alias("ics_id"), F.col("component").alias("fire_id"), "n_ids")


def _sphere_cells(size_km: float) -> list[Column]:
    """A point's cell in a grid of cubes around the earth, the same size at every latitude."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return [F.floor(axis * (EARTH_RADIUS_KM / size_km)).cast("int") for axis in axes]


def complex_member_fires(series: DataFrame, within_km: float = 50.0, within_days: int = 14) -> DataFrame:
    """Single fires close to a fire complex in place and ignition date, listed with each such complex.

    Points at most ``within_km`` apart lie in the same or in neighbouring cells of a grid of that
    width, and likewise for dates. So the few complexes are copied to all cells around them and
    joined by cell; only fires near each other are ever compared. Rows without a usable date
    or place are left out, and all longitudes count as west.
    """
    usable = (F.col("ics_wildfire_ignition_date").isNotNull()
              & (F.abs("ics_wildfire_poo_lat") > 0) & (F.abs("ics_wildfire_poo_lat") <= 90)
              & (F.abs("ics_wildfire_poo_lon") > 0) & (F.abs("ics_wildfire_poo_lon") <= 180))
    points = series.where(usable).select(
        "ics_id", F.coalesce("ics_complex", F.lit(False)).alias("_complex"), F.col("ics_wildfire_area").alias("area"),
        F.unix_date("ics_wildfire_ignition_date").alias("day"), F.col("ics_wildfire_poo_lat").alias("lat"),
        (-F.abs("ics_wildfire_poo_lon")).alias("lon")).distinct()
    cells = [*_sphere_cells(within_km), F.floor(F.col("day") / (within_days or 1)).cast("int")]
    names = ["_x", "_y", "_z", "_t"]
    points = points.withColumns(dict(zip(names, cells)))

    complexes = points.where("_complex").select(*names, *[F.col(c).alias(f"c_{c}") for c in ("ics_id", "area", "day", "lat", "lon")])
    for name in names:
        complexes = complexes.withColumn(name, F.explode(F.array(*[F.col(name) + step for step in (-1, 0, 1)])))
    # Spark's size statistics miss the copies, so left alone it might broadcast far more than it expects.
    near = points.where("not _complex").join(complexes.hint("merge"), names).where(
        (F.col("ics_id") != F.col("c_ics_id")) & (F.abs(F.col("day") - F.col("c_day")) <= within_days))

    lat, lon, c_lat, c_lon = (F.radians(c) for c in ("lat", "lon", "c_lat", "c_lon"))
    half_chord = (F.pow(F.sin((lat - c_lat) / 2), 2) + F.cos(lat) * F.cos(c_lat) * F.pow(F.sin((lon - c_lon) / 2), 2))
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(half_chord), F.lit(1.0)))
    return (near.withColumn("distance_km", distance).where(F.col("distance_km") <= within_km)
            .groupBy(F.col("c_ics_id").alias("complex_id"), F.col("ics_id").alias("member_id"))
            .agg(F.min("distance_km").alias("distance_km"), F.max("c_area").alias("complex_area"),
                 F.max("area").alias("member_area")))
