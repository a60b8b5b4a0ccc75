"""Keep, per incident id, the last submitted report seen in any landed snapshot.

The same rule as :func:`blazeline.plans.current.latest_across_snapshots`, kept
incrementally: each micro-batch's candidates (its own last report per incident id)
are merged with the previous state by the same ordering, and the result is written
as a new version named by the batch id. Because the rule is a maximum under a
fixed order, merging batch by batch gives the same final table as one pass over
all snapshots, whatever order the files land in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.operators.relational import latest_per_key
from blazeline.plans import current
from blazeline.schemas import FEED_RECORD_SCHEMA
from blazeline.sources import sinks
from blazeline.sources.feed import flatten_feed_records
from blazeline.streaming.landing import landing_schema

STATE_COLUMNS = ["ics_id", "snapshot_id", "record_pos", "submitted_date", "submitted_at"]


def _candidates(records: DataFrame) -> DataFrame:
    keyed = current.with_feed_keys(flatten_feed_records(records))
    return latest_per_key(keyed, ["ics_id"], "submitted_date", ["snapshot_id", "record_pos"],
                          parsed=F.col("submitted_at")).select(*STATE_COLUMNS)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_root: str) -> None:
    """Merge one micro-batch into the state and write it as version ``batch_id``."""
    rows = _candidates(batch)
    prev = sinks.read_current(spark, table_root)
    if prev is not None:
        rows = prev.select(*STATE_COLUMNS).unionByName(rows)
    merged = latest_per_key(rows, ["ics_id"], "submitted_date", ["snapshot_id", "record_pos"],
                            parsed=F.col("submitted_at"))
    sinks.write_version(merged, table_root, version=batch_id)


def run_latest_reports(spark: SparkSession, landing_dir: str, table_root: str,
                       checkpoint_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet consumed, then stop (``availableNow``)."""
    reader = spark.readStream.schema(landing_schema(spark, landing_dir, glob, FEED_RECORD_SCHEMA))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, table_root))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_reports(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The current state: one row per incident id (ics_id, snapshot_id, record_pos, submitted_at)."""
    df = sinks.read_current(spark, table_root)
    return None if df is None else df.select("ics_id", "snapshot_id", "record_pos", "submitted_at")
