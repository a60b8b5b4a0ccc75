"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.config import new_work_dir
from blazeline.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor later costs a re-read, not the work that
    led here, and a table used twice is computed once.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, size: Column | None = None, most: int = 2_000_000) -> DataFrame:
    """Hint a broadcast of ``df`` if it holds at most ``most`` small rows, counted now.

    ``size`` replaces the row count where rows hold arrays. Beyond the bound Spark
    shuffles both sides. ``df`` should be a written table, which is cheap to count.
    """
    held = df.agg(F.count("*") if size is None else size).first()[0] or 0
    return F.broadcast(df) if held <= most else df
