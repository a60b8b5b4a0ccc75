"""Convert raw export files as they land, each exactly once.

The landing folder receives Parquet files whose rows describe export files
(``path, modified_at, length, content``). A file-source stream consumes new landing
files; each micro-batch parses its exports and appends:

* converted rows to ``<out>/tables/<TABLE>/batch_id=<n>/data_year=<year>/``;
* one status row per export to ``<out>/status/batch_id=<n>/``.

Writing into a folder named by the batch id makes a replayed batch (after a crash
between the write and the checkpoint commit) overwrite its own output instead of
adding rows, and exports whose path already has a status row are skipped, so a
restart neither skips nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.schemas import EXPORT_FILE_SCHEMA
from blazeline.sources import exports as ex
from blazeline.sources import sinks
from blazeline.streaming.landing import landing_schema


def _status_root(out_root: str) -> str:
    return f"{out_root.rstrip('/')}/status"


def read_status(spark: SparkSession, out_root: str) -> DataFrame | None:
    root = _status_root(out_root)
    if not sinks.path_exists(spark, root):
        return None
    return spark.read.parquet(root)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Convert the exports of one micro-batch that have not been converted before."""
    done = read_status(spark, out_root)
    files = batch.select("modified_at", "path", "content")
    if done is not None:
        # A replayed batch converts its own files again and overwrites their rows.
        earlier = done.where(F.col("batch_id") != batch_id).select("path")
        files = files.join(earlier, "path", "left_anti")
    staged = f"{out_root.rstrip('/')}/_parsed/batch_id={batch_id}"
    # Files are converted from the oldest on, spread over all tasks.
    dealt = files.repartitionByRange("modified_at", "path").sortWithinPartitions("modified_at", "path")
    ex.parse_exports(dealt).write.mode("overwrite").parquet(staged)
    parsed = spark.read.parquet(staged)
    for table, cols in ex.table_columns(parsed).items():
        (ex.records_as_text(parsed, table, cols).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "data_year").parquet(f"{out_root.rstrip('/')}/tables/{table}"))
    (ex.file_status(parsed).coalesce(1).write.mode("overwrite")
     .parquet(f"{_status_root(out_root)}/batch_id={batch_id}"))


def run_ingest(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
               glob: str | None = None, max_files_per_trigger: int | None = None) -> None:
    """Process every landed file not yet consumed, then stop (``availableNow``)."""
    reader = spark.readStream.schema(landing_schema(spark, landing_dir, glob, EXPORT_FILE_SCHEMA))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing_dir).writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, df, batch_id, out_root))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def ingested_status(spark: SparkSession, out_root: str) -> DataFrame:
    """One status row per converted export file."""
    done = read_status(spark, out_root)
    if done is None:
        return spark.createDataFrame([], "path string, data_year int, table_name string, "
                                         "rows bigint, status string")
    return done.select("path", "data_year", "table_name", "rows", "status")
