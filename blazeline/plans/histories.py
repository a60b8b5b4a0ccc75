"""Report-by-report histories of the historical fires.

The harmonized table keeps one report of every fire. These plans keep them all: how the
burned area grew, which fires burned on a day, and which losses the last report lacks.
Layouts stay apart, because 2002 and 2013 are reported in two of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blazeline.functions import acres_to_km2, area_to_km2, parse_month_first_timestamp
from blazeline.operators.casualties import (
    casualty_summary,
    resolve_casualty_rows,
    yearly_casualty_codes,
)
from blazeline.operators.relational import null_safe_join
from blazeline.plans import era_a, era_b, era_c


def _reports(df: DataFrame, layout: str, time_text: str, area: Column, *others: Column) -> DataFrame:
    return df.select(F.lit(layout).alias("layout"), "ics_id", "src_row", F.col(time_text).alias("time_text"),
                     parse_month_first_timestamp(time_text).alias("report_time"),
                     area.cast("double").alias("area_km2"), *others)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def growth(informations: DataFrame, incidents: DataFrame, sit_reports: DataFrame) -> DataFrame:
    """Every dated, non-zero area of a fire with its change since the report before.

    Reports of one fire with the same time count once, by the last row. The change and
    the days since the previous report are null on the first row.
    """
    reports = _union([
        _reports(era_a.with_incident_id(informations), "A", "repdate", acres_to_km2("acres")),
        _reports(era_b.reports(incidents), "B", "report_date", area_to_km2("area", "area_measurement")),
        _reports(era_c.reports(sit_reports).drop("report_time"), "C", "last_modified_date",
                 acres_to_km2("curr_incident_area")),
    ]).where("report_time is not null and area_km2 <> 0")
    known = reports.groupBy("layout", "ics_id", "report_time").agg(F.max_by("area_km2", "src_row").alias("area_km2"))
    fire = Window.partitionBy("layout", "ics_id").orderBy("report_time")
    since = (F.col("report_time") - F.lag("report_time").over(fire)).cast("interval second").cast("decimal(20,6)")
    return known.select("layout", "ics_id", "report_time", "area_km2",
                        (F.col("area_km2") - F.lag("area_km2").over(fire)).alias("growth_km2"),
                        (since.cast("double") / 86400).alias("days"))


def daily_active(history: DataFrame) -> DataFrame:
    """Fires burning on each calendar day of a layout, with their combined area.

    ``history`` comes from :func:`growth`. A fire burns from its first report's day to
    its last one's; between reports it keeps the area of the earlier one.
    """
    days = (history.groupBy("layout", "ics_id", F.col("report_time").cast("date").alias("reported"))
            .agg(F.max_by("area_km2", "report_time").alias("area_km2")))
    following = F.lead("reported").over(Window.partitionBy("layout", "ics_id").orderBy("reported"))
    until = F.coalesce(F.date_sub(following, 1), F.col("reported"))
    # The days of a fire are summed map-side, so they don't travel.
    burning = days.withColumn("until", until).withColumn("day", F.explode(F.sequence("reported", "until")))
    return burning.groupBy("layout", "day").agg(
        F.count("*").alias("active_fires"), F.count_if(F.col("day") == F.col("reported")).alias("reporting_fires"),
        F.sum("area_km2").alias("area_km2"))


def loss_peaks(informations: DataFrame, structures: DataFrame, incidents: DataFrame,
               incident_structures: DataFrame, sit_reports: DataFrame, sit_structures: DataFrame,
               casualties: DataFrame, codes: DataFrame) -> DataFrame:
    """Per fire, the losses of its last report beside the highest of all its reports."""
    a = era_a.with_incident_id(informations)
    keys = [("event_id", "incident_number"), ("repdate", "report_date")]
    a = null_safe_join(a, era_a.structure_maxima(structures), keys)
    a = null_safe_join(a, era_a.report_details(incidents).select("incident_number", "report_date", "fatalities"), keys)
    b = null_safe_join(era_b.reports(incidents), era_b.structure_maxima(incident_structures),
                       [("incident_number", "incident_number"), ("report_date", "report_date")])
    top = era_c.top_structure_rows(sit_structures).select("inc209r_identifier", "qty_destroyed")
    summary = casualty_summary(resolve_casualty_rows(casualties, yearly_casualty_codes(codes)))
    c = (era_c.reports(sit_reports).drop("report_time").join(top, "inc209r_identifier", "left")
         .join(summary.select("inc209r_identifier", "fatalities_total"), "inc209r_identifier", "left"))

    def losses(destroyed: str, fatalities: str) -> list[Column]:
        return [F.col(destroyed).cast("double").alias("destroyed"), F.col(fatalities).cast("double").alias("fatalities")]

    reports = _union([
        _reports(a, "A", "repdate", acres_to_km2("acres"), *losses("dcount", "fatalities")),
        _reports(b, "B", "report_date", area_to_km2("area", "area_measurement"), *losses("destroyed", "fatalities")),
        _reports(c, "C", "last_modified_date", acres_to_km2("curr_incident_area"),
                 *losses("qty_destroyed", "fatalities_total")),
    ])
    # The largest rank is the last report, as latest_per_key orders them.
    rank = F.struct(F.col("time_text").isNull(), "report_time",
                    F.when(F.col("report_time").isNull(), F.col("time_text")), "src_row")
    measures = ["area_km2", "destroyed", "fatalities"]
    fires = reports.groupBy("layout", "ics_id").agg(
        F.max_by(F.struct(*measures), rank).alias("last"), *[F.max(m).alias(m) for m in measures])
    return fires.select("layout", "ics_id", *[
        column for m in measures for column in (F.col(f"last.{m}").alias(f"last_{m}"), F.col(m).alias(f"peak_{m}"))])
