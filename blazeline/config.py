"""Where jobs put the tables and streaming checkpoints they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so written state survives the loss of any executor
and is visible to all of them. The setting is read from the session; it is never
replaced here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/blazeline/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Intermediate tables of one job, written to cut the lineage and removed when outdated.

    A lost executor then costs a re-read, not the work that led to the table. Only folders
    that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.paths: dict[int, str] = {}

    def write(self, df: DataFrame) -> DataFrame:
        path = new_work_dir(self.spark, self.name)
        df.write.option("compression", "zstd").parquet(path)
        written = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(written)] = path
        return written

    def remove(self, written: DataFrame) -> None:
        """Remove a table that no later step reads."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(id(written)))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
