"""Fold landed feed snapshots into the current incident table as they arrive.

The landing folder receives Parquet files of feed records (one row per record,
with ``snapshot_id``). A file-source stream picks up new files. The latest report per
snapshot and incident id is kept for every snapshot ever landed, so a snapshot that
comes late, in several files or again is judged and applied as a whole. Every
micro-batch then applies its snapshots in increasing order:

* a snapshot whose latest reports fail the check of area units is recorded as
  rejected and leaves the table unchanged;
* otherwise a new table version takes its rows, except those of incidents that a newer
  snapshot already supplied;
* a snapshot that was applied before and now fails, because more of it landed, is taken
  out again: a new version first restores what the other snapshots say.

A batch reads its own snapshots and the last version; only taking a snapshot out needs
the reports of the others. All versions of a batch are written by one job: each row goes
to the versions between its arrival and its replacement. Versions are numbered by batch
and place in the batch, so a repeated batch replaces its own. All state lives under the
given folders, which should sit in the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blazeline.operators.relational import latest_per_key, top_per_key
from blazeline.plans import current
from blazeline.schemas import BASE_INCIDENT_SCHEMA, FEED_RECORD_SCHEMA
from blazeline.sources import sinks
from blazeline.streaming.landing import landing_schema

AUDIT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("latest_reports", T.LongType()),
    T.StructField("bad_units", T.LongType()),
])

# Each row of the table says which snapshot supplied it.
TABLE_SCHEMA = T.StructType([*BASE_INCIDENT_SCHEMA.fields, T.StructField("snapshot_id", T.LongType())])

# Leaves room for the versions of one batch, one per snapshot, below those of the next.
VERSIONS_PER_BATCH = 1_000_000


def _audit_root(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/_audit"


def read_audit(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame:
    """The last verdict on every snapshot, optionally as it stood before a batch."""
    root = _audit_root(table_root)
    if not sinks.path_exists(spark, root):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    rows = spark.read.parquet(root)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    return top_per_key(rows, ["snapshot_id"], [F.col("batch_id").desc()]).select(*AUDIT_SCHEMA.names)


def _reports(latest: DataFrame, root: str, batch_id: int, snapshots: list[int]) -> DataFrame:
    """The latest reports of some snapshots over all batches up to one; those of others are not read."""
    schema = T.StructType([*latest.schema.fields, T.StructField("batch_id", T.LongType())])
    kept = (latest.sparkSession.read.schema(schema).parquet(root)
            .where(F.col("snapshot_id").isin(snapshots) & (F.col("batch_id") <= batch_id)))
    return latest_per_key(kept, ["snapshot_id", "ics_id"], "submitted_date", ["record_pos"],
                          parsed=F.col("submitted_at"))


def _versions(base: DataFrame, rows: DataFrame, snapshots: list[int], first: int) -> DataFrame:
    """Every row of ``base`` and ``rows`` in each ``place`` (from ``first`` on) at which it is current.

    ``base`` is the table at place 0; the rows of ``snapshots[i]`` arrive at place ``i + 1``.
    """
    order = F.array(*map(F.lit, snapshots)).cast("array<bigint>")
    both = base.withColumn("_place", F.lit(0)).unionByName(
        rows.withColumn("_place", F.array_position(order, F.col("snapshot_id")).cast("int")))
    of_id = Window.partitionBy("ics_id")
    held = F.max(F.when(F.col("_place") == 0, F.col("snapshot_id"))).over(of_id)
    # What a newer snapshot had supplied before the batch stays.
    alive = both.withColumn("_held", held).where((F.col("_place") == 0) | F.col("_held").isNull()
                                                 | (F.col("snapshot_id") >= F.col("_held")))
    until = F.coalesce(F.lead("_place").over(of_id.orderBy("_place")), F.lit(len(snapshots) + 1)) - 1
    since = F.greatest("_place", F.lit(first))
    spans = alive.withColumn("_until", until).withColumn("_since", since).where("_since <= _until")
    return spans.withColumn("place", F.explode(F.sequence("_since", "_until"))).drop(
        "_place", "_held", "_until", "_since")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_root: str) -> list:
    """Apply the snapshots of one micro-batch in increasing id order.

    One row per snapshot is collected. Returns the batch's audit rows.
    """
    touched = sorted(r[0] for r in batch.select("snapshot_id").distinct().collect())
    if not touched:
        return []
    kept = f"{table_root}/_reports"
    # The folder of a batch holds one folder for each of its snapshots.
    new = current.latest_feed_reports(batch)
    (new.write.mode("overwrite").partitionBy("snapshot_id")
     .parquet(f"{kept}/batch_id={batch_id}"))
    latest = _reports(new, kept, batch_id, touched)
    landed = spark.createDataFrame([(i,) for i in touched], "snapshot_id bigint")
    checks = {r["snapshot_id"]: r for r in current.unit_checks(landed, latest).collect()}
    passed = [i for i in touched if checks[i]["passed"]]

    verdicts = read_audit(spark, table_root, before=batch_id).where("status = 'applied'")
    applied = {r[0] for r in verdicts.select("snapshot_id").collect()}
    taken_out = applied.intersection(touched).difference(passed)
    if taken_out:
        others = _reports(new, kept, batch_id, sorted(applied.difference(touched)))
        base = top_per_key(current.harmonize_rows(others), ["ics_id"], [F.col("snapshot_id").desc()])
    else:
        earlier = [v for v in sinks.committed_versions(spark, table_root) if v < batch_id * VERSIONS_PER_BATCH]
        base = (spark.read.schema(TABLE_SCHEMA).parquet(f"{table_root}/{sinks.version_name(earlier[-1])}")
                if earlier else spark.createDataFrame([], TABLE_SCHEMA))
    first = 0 if taken_out else 1
    if first <= len(passed):
        rows = current.harmonize_rows(latest.where(F.col("snapshot_id").isin(passed)))
        versions = _versions(base, rows, passed, first)
        start = batch_id * VERSIONS_PER_BATCH
        sinks.write_versions(versions.withColumn("version", F.col("place") + F.lit(start)).drop("place"),
                             table_root, range(start + first, start + len(passed) + 1))

    audit = [(i, "applied" if checks[i]["passed"] else "rejected", checks[i]["latest_reports"],
              checks[i]["bad_units"]) for i in touched]
    (spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1).write.mode("overwrite")
     .parquet(f"{_audit_root(table_root)}/batch_id={batch_id}"))
    return audit


def run_refresh(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet consumed, then stop (``availableNow``)."""
    reader = spark.readStream.schema(landing_schema(spark, landing_dir, glob, FEED_RECORD_SCHEMA))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, table_root))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def current_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest committed table version, without the supplying snapshot id."""
    df = sinks.read_current(spark, table_root, TABLE_SCHEMA)
    return None if df is None else df.drop("snapshot_id")
