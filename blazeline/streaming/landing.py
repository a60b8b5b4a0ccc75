"""Landing folders watched by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import types as T


def landing_schema(spark: SparkSession, landing_dir: str, glob: str | None,
                   default: T.StructType) -> T.StructType:
    """Schema of the landed Parquet files (read from their footers), or ``default``.

    Streaming file sources need a schema up front; taking it from the files keeps
    timestamp flavours and integer widths exactly as written.
    """
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    try:
        return reader.parquet(landing_dir).schema
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing landed yet
            return default
        raise
