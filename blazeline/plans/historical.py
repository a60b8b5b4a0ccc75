"""Union of the three historical layouts into the written historical table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.functions import clean_coordinate_pair, zero_to_null
from blazeline.operators.relational import union_by_name
from blazeline.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA

LAYOUTS = ("A", "B", "C")


def clean_series(df: DataFrame) -> DataFrame:
    """Null coordinate pairs unless both are usable, null zero areas, drop empty ids."""
    lat, lon = clean_coordinate_pair("ics_wildfire_poo_lat", "ics_wildfire_poo_lon")
    cleaned = df.withColumns({
        "ics_wildfire_poo_lat": lat,
        "ics_wildfire_poo_lon": lon,
        "ics_wildfire_area": zero_to_null("ics_wildfire_area"),
    })
    return cleaned.where(F.col("ics_id").isNotNull() & (F.col("ics_id") != ""))


def tagged_union(eras: dict[str, DataFrame]) -> DataFrame:
    """Bag union of the layouts with a ``layout`` column ('A', 'B', 'C')."""
    parts = [df.withColumn("layout", F.lit(name)) for name, df in eras.items()]
    schema = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("layout", T.StringType())])
    return union_by_name(parts, schema)


def build(era_a: DataFrame, era_b: DataFrame, era_c: DataFrame) -> DataFrame:
    """The historical incident table: nothing is de-duplicated across layouts."""
    return clean_series(union_by_name([era_a, era_b, era_c], INCIDENT_SCHEMA))


def build_tagged(era_a: DataFrame, era_b: DataFrame, era_c: DataFrame) -> DataFrame:
    """As :func:`build`, with the source layout of every row in ``layout``."""
    return clean_series(tagged_union({"A": era_a, "B": era_b, "C": era_c}))


def dedupe_across_layouts(tagged: DataFrame) -> DataFrame:
    """Keep each id only from the newest layout that reports it (all its rows there).

    A grouped maximum of the layout per id, joined back: one aggregation with
    map-side combine instead of a window that would gather every row of an id.
    """
    newest = tagged.groupBy("ics_id").agg(F.max("layout").alias("_newest"))
    kept = tagged.join(newest, "ics_id").where(F.col("layout") == F.col("_newest"))
    return kept.select(*INCIDENT_COLUMNS)
