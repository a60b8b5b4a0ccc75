"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, works on all that its predecessor kept and
returns a DataFrame, which ``run`` writes and reads again before the next stage. All but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blazeline.llm import line_dedup, mixing, near_dedup, packing, quality
from blazeline.llm.common import materialize, read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A document whose every line stays elsewhere goes."""
    left = line_dedup.drop_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    length = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return left.withColumns(length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return near_dedup.keep_one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """A document is repeated where the mixture passes over its source several times."""
    return mixing.mix_table(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return packing.pack_table(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
