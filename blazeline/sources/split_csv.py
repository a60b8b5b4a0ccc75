"""Large CSV exports parsed by many tasks, although their quoted fields hold line breaks.

Spark cuts a text file into blocks at line breaks, and cannot know which of them lie
inside quotes. So the quotes of every block are counted first; whether a block begins
inside a quoted field follows from the sum of those before it. Then each task parses
the records that begin and end in its blocks. What is left, at most one piece at either
edge of a block, is put together and parsed at the end.

The result has the rows of :func:`blazeline.sources.exports.parse_exports`, which reads
each file whole and suits small files and tables of them. Quotes are expected around
whole fields: a stray one inside an unquoted field is kept as text, as long as
no quoted line break follows in the same record.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blazeline.sources import csv_records
from blazeline.sources.csv_records import BATCH_ROWS, STATUS_EMPTY, STATUS_FAILED, STATUS_OK

PIECES_SQL = "path string, block long, place long, fields array<string>, piece string"


def _records(text: str) -> list[list[str]]:
    csv.field_size_limit(sys.maxsize)
    return [[value.strip() for value in row] for row in csv.reader(io.StringIO(text, newline="")) if row]


def _parse_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records within blocks, in order; a record's part at an edge comes out as a ``piece`` of text."""
    columns = ["path", "block", "place", "fields", "piece"]
    rows: list[tuple] = []
    key, inside, held, place = None, False, [], 0

    def close(as_piece: bool) -> None:
        nonlocal held, place
        if held:
            text = "".join(held)
            found = [(None, text)] if as_piece else [(fields, None) for fields in _records(text)]
            for fields, piece in found:
                rows.append((*key, place, fields, piece))
                place += 1
            held = []

    edge = False                                        # whether the lines held began in an earlier block
    for batch in batches:
        for path, block, begins_inside, line in zip(*[batch[c] for c in ("path", "block", "inside", "line")]):
            if (path, block) != key:
                close(as_piece=True)
                key, inside, edge, place = (path, block), bool(begins_inside), bool(begins_inside), 0
            held.append(line + "\n")
            inside ^= line.count('"') % 2 == 1
            if not inside:
                close(as_piece=edge)
                edge = False
            if len(rows) >= BATCH_ROWS:
                yield pd.DataFrame(rows, columns=columns)
                rows.clear()
    close(as_piece=True)
    yield pd.DataFrame(rows, columns=columns)


def _parse_joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records that several blocks hold together."""
    for batch in batches:
        rows = [(path, block, place, fields, None)
                for path, block, place, text in zip(*[batch[c] for c in ("path", "block", "place", "piece")])
                for fields in _records(text)]
        yield pd.DataFrame(rows, columns=["path", "block", "place", "fields", "piece"])


def parse_large_exports(spark: SparkSession, folder: str, work_dir: str, glob: str = "*.csv") -> DataFrame:
    """Parse all CSV files under ``folder``, each by as many tasks as it has blocks.

    Returns one header row (``record_no`` 0) per file, then its records, as a plan over
    tables written under ``work_dir``. Paths are relative to ``folder``. An empty file has no line to read and gives no row.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(folder).select(F.substring_index("_metadata.file_path", f"{folder.rstrip('/')}/", -1).alias("path"),
                                  F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    quotes = lines.groupBy("path", "block").agg(F.sum(F.length("line") - F.length(F.replace("line", F.lit('"')))).alias("n"))
    quotes.withColumn("inside", F.coalesce(F.sum("n").over(before), F.lit(0)) % 2 == 1).write.parquet(f"{work_dir}/blocks")
    blocks = spark.read.parquet(f"{work_dir}/blocks")
    # One small row for each block of 128 MB or so that begins inside quotes; the lines keep their order.
    begun = F.broadcast(blocks.where("inside").select("path", "block", "inside"))
    (lines.join(begun, ["path", "block"], "left").select("path", "block", F.coalesce("inside", F.lit(False)).alias("inside"), "line")
     .mapInPandas(_parse_blocks, PIECES_SQL).write.parquet(f"{work_dir}/pieces"))
    parsed = spark.read.parquet(f"{work_dir}/pieces")

    # A piece that begins a record starts a group; those that continue it follow in later blocks.
    pieces = parsed.where("piece is not null").join(blocks.select("path", "block", "inside"), ["path", "block"])
    order = Window.partitionBy("path").orderBy("block", "place")
    begins = (~F.col("inside") | (F.col("place") > 0)).cast("int")
    joined = (pieces.withColumn("_record", F.sum(begins).over(order)).groupBy("path", "_record")
              .agg(F.sort_array(F.collect_list(F.struct("block", "place", "piece"))).alias("_parts"))
              .select("path", F.col("_parts")[0]["block"].alias("block"), F.col("_parts")[0]["place"].alias("place"),
                      F.array_join("_parts.piece", "").alias("piece"))
              .mapInPandas(_parse_joined, PIECES_SQL))
    (parsed.where("piece is null").unionByName(joined).drop("piece").write.parquet(f"{work_dir}/records"))
    return _numbered(spark.read.parquet(f"{work_dir}/records"), blocks)


def _numbered(records: DataFrame, blocks: DataFrame) -> DataFrame:
    """Number the records of each file, and judge the file as a whole."""
    in_block = Window.partitionBy("path", "block").orderBy("place")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("path", "block").agg(F.count("*").alias("n"))
              .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start")))
    numbered = records.join(starts, ["path", "block"]).select(
        "path", (F.col("_start") + F.row_number().over(in_block) - 1).alias("record_no"), "fields")
    heads = numbered.where("record_no = 0").select("path", F.col("fields").alias("_header"))
    closed = blocks.groupBy("path").agg((F.sum("n") % 2 == 0).alias("_closed"))
    judged = (numbered.join(heads, "path")
              .groupBy("path", "_header").agg(F.max("record_no").alias("_rows"),
                                              F.bool_and(F.size("fields") == F.size("_header")).alias("_even"))
              .join(closed, "path"))
    status = (F.when(~F.col("_closed") | ~F.col("_even"), STATUS_FAILED)
              .when(F.col("_rows") == 0, STATUS_EMPTY).otherwise(STATUS_OK))
    judged = judged.withColumn("status", status)
    ok = judged.where(F.col("status") == STATUS_OK).select("path")
    unique = F.udf(csv_records.unique_lower, "array<string>", useArrow=False)
    nothing = F.lit(None)
    top = judged.select("path", F.lit(0).cast("long").alias("record_no"), "status",
                        F.when(F.col("status") == STATUS_OK, F.col("_rows")).otherwise(0).cast("long").alias("rows"),
                        F.when(F.col("_closed"), unique("_header")).alias("names"), nothing.cast("array<string>").alias("fields"))
    cleaned = F.transform("fields", lambda v: F.when(~v.isin("", "NA"), v))
    rest = numbered.where("record_no > 0").join(ok, "path", "left_semi").select(
        "path", "record_no", nothing.cast("string").alias("status"), nothing.cast("long").alias("rows"),
        nothing.cast("array<string>").alias("names"), cleaned.alias("fields"))
    return top.unionByName(rest)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
