"""From raw documents to packed training sequences.

    python corpus_pipeline.py TABLES_DIR OUTPUT

Each stage works on all that the stage before it kept; its result is written
as Parquet and read again, so a later failure repeats no earlier stage.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm import exact_dedup, mixing, packing, simhash, toxicity
from roomscope.session import build_session, run_folder
from roomscope.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are toxic by a model of the labelled ones, at a score of 0.7."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, sf_dir, "labels")), limit=0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal text, keep the one with the smallest id."""
    return exact_dedup.first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, keep the document with the smallest id."""
    first = simhash.near_copy_groups(docs, shingle=3, distance=3).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weight; a document that the mix repeats comes out as several rows."""
    mix = mixing.mixture(docs.withColumn("sources", F.array("source")), "sources", weights=(3, 1, 2), share=1.5, repeats=2)
    copies = mix.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0")
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"])).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return packing.packed(docs, length=2048, end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored in the shared work folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
