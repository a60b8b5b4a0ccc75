"""Analyses over the full incident series (historical plus current)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions.text import normalize_name
from blazeline.operators.relational import top_per_key, union_by_name
from blazeline.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA

# Years whose approximate distinct count falls below this are recounted exactly.
EXACT_DISTINCT_BELOW = 1000


def all_incidents(historical: DataFrame, current: DataFrame) -> DataFrame:
    """Historical table plus current table; a fire in both appears twice."""
    return union_by_name([historical, current], INCIDENT_SCHEMA)


def _year() -> F.Column:
    return F.year("ics_wildfire_ignition_date").cast("int")


def state_year_losses(series: DataFrame) -> DataFrame:
    """Per (state, ignition year): incident rows and summed area, losses and deaths."""
    return (series.groupBy(F.col("ics_state"), _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("ics_wildfire_area").alias("area_km2"),
                 F.sum("ics_wildfire_struct_destroyed").alias("struct_destroyed"),
                 F.sum("ics_wildfire_fatalities_tot").alias("fatalities")))


def largest_fires_per_year(series: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest fires by area in each ignition year (a top-k report)."""
    rows = (series.withColumn("year", _year())
            .where(F.col("year").isNotNull() & F.col("ics_wildfire_area").isNotNull()))
    ranked = top_per_key(rows, ["year"],
                         [F.col("ics_wildfire_area").desc(), F.col("ics_id").asc()],
                         n=n, rank_col="rank")
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "ics_id", "ics_name",
                         "ics_state", F.col("ics_wildfire_area").alias("area_km2"))


def current_historical_overlap(historical: DataFrame, current: DataFrame) -> DataFrame:
    """Fires in both tables with their areas side by side."""
    hist = historical.groupBy("ics_id").agg(
        F.count(F.lit(1)).alias("historical_rows"),
        F.max("ics_wildfire_area").alias("historical_area"))
    cur = current.select("ics_id", F.col("ics_wildfire_area").alias("current_area"))
    return hist.join(cur, "ics_id").select("ics_id", "historical_rows", "historical_area",
                                          "current_area")


def sources_union(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows of each source with a ``source`` tag (kept if a part already carries one)."""
    parts = [df if "source" in df.columns else df.withColumn("source", F.lit(name))
             for name, df in sources.items()]
    schema = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("source", T.StringType())])
    return union_by_name(parts, schema)


def yearly_incident_counts(tagged: DataFrame) -> DataFrame:
    """Per source and ignition year: rows, distinct ids and rows with a known area."""
    area = F.col("ics_wildfire_area")
    return (tagged.groupBy("source", _year().alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ics_id").alias("distinct_ids"),
                 F.count_if(area.isNotNull() & (area != 0)).alias("with_area")))


def cross_source_overlap(tagged: DataFrame) -> DataFrame:
    """Ids found in two or more sources, with the sorted source list and row count."""
    return (tagged.groupBy("ics_id")
            .agg(F.sort_array(F.collect_set("source")).alias("sources"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.size("sources") >= 2))


def yearly_null_profile(series: DataFrame) -> DataFrame:
    """Per (ignition year, column): rows of the year and how many lack a value.

    One grouped pass computes every column's null count, then the wide row is
    unpivoted.
    """
    cols = [c for c in INCIDENT_COLUMNS if c != "ics_id"]
    wide = series.groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot(["year", "rows"], cols, "column_name", "nulls").select(
        "year", "column_name", "rows", "nulls")


def distinct_incidents_per_year(series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per ignition year; small years are counted exactly.

    HyperLogLog sketches are merged map-side, so no id-level shuffle happens for
    large years. Years whose estimate is below ``EXACT_DISTINCT_BELOW`` are few
    ids by construction and are recounted exactly with a small shuffle.
    """
    rows = series.select(_year().alias("year"), "ics_id").where(F.col("year").isNotNull())
    approx = rows.groupBy("year").agg(F.approx_count_distinct("ics_id", rsd).alias("_approx"))
    small = approx.where(F.col("_approx") < EXACT_DISTINCT_BELOW).select("year")
    # ``small`` has one row per calendar year (at most 10,000), a fixed bound.
    exact = (rows.join(F.broadcast(small), "year", "left_semi")
             .groupBy("year").agg(F.count_distinct("ics_id").alias("_exact")))
    return (approx.join(exact, "year", "left")
            .select("year", F.coalesce("_exact", "_approx").cast("bigint")
                    .alias("approx_incidents")))


def irwin_coverage_by_year(era_c_incidents: DataFrame) -> DataFrame:
    """Per ignition year of the 2013+ layout: incidents with and without an interagency id."""
    has = F.col("ics_irwin_id").isNotNull()
    return (era_c_incidents.groupBy(_year().alias("year"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.count_if(has).alias("with_irwin_id"),
                 F.count_if(~has).alias("without_irwin_id")))


def renamed_incidents(series: DataFrame) -> DataFrame:
    """Fires, known by ignition year and number, that the series lists under several ids.

    The id ends in the fire's name, so what stands before it is the same after a renaming.
    Fires without a year or a number are left out.
    """
    name = F.coalesce(normalize_name("ics_name"), F.lit("NA"))
    stem = F.substring("ics_id", F.lit(1), F.length("ics_id") - F.length(name) - 1)
    return (series.select(stem.alias("stem"), "ics_id")
            .where(~F.col("stem").startswith("NA_") & ~F.col("stem").endswith("_NA"))
            .groupBy("stem", "ics_id").agg(F.count("*").alias("n"))
            .groupBy("stem").agg(F.sort_array(F.collect_list("ics_id")).alias("ics_ids"),
                                 F.count("*").cast("int").alias("n_ids"), F.sum("n").alias("n_rows"))
            .where("n_ids >= 2"))


def county_matches(series: DataFrame, fips: DataFrame) -> DataFrame:
    """Every incident row with each county of its state and county name; codes are null where none matches."""
    counties = (fips.dropDuplicates(["state_code", "county_code"])
                .select("state_code", "county_code", normalize_name("state").alias("_state"), normalize_name("county").alias("_county")))
    keyed = series.withColumns({"_state": normalize_name("ics_state"), "_county": normalize_name("ics_county")})
    return keyed.join(counties, ["_state", "_county"], "left").drop("_state", "_county")


# Columns of the county panel and the measures that they sum.
PANEL_MEASURES = {"area_km2": "ics_wildfire_area", "struct_destroyed": "ics_wildfire_struct_destroyed",
                  "fatalities": "ics_wildfire_fatalities_tot", "evacuated": "ics_wildfire_evacuation_tot"}


def county_year_panel(matches: DataFrame, fips: DataFrame, years: tuple[int, int] = (1999, 2026)) -> DataFrame:
    """One row per county and year, also without a fire, from :func:`county_matches`.

    An id listed several times in a county and year counts once, with its largest values. A
    measure is 0 without incidents, but null if there were some and none gives a value.
    """
    keys = ["state_code", "county_code", "year"]
    fires = (matches.where("county_code is not null").withColumn("year", _year()).groupBy(*keys, "ics_id")
             .agg(*[F.max(c).alias(name) for name, c in PANEL_MEASURES.items()]))
    totals = fires.groupBy(*keys).agg(F.count("*").alias("incidents"), *[F.sum(c).alias(c) for c in PANEL_MEASURES])
    panel = (fips.dropDuplicates(["state_code", "county_code"])
             .withColumn("year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[1])))))
    none = F.col("incidents").isNull()
    return panel.join(totals, keys, "left").select(
        *keys, "state", "county", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        *[F.when(none, 0.0).otherwise(F.col(c)).alias(c) for c in PANEL_MEASURES])
