"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.session import run_folder


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("low"))


def _star_round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (node, root) with root < node."""
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    low = _lowest(both).select("node", F.least("node", "low").alias("low"))
    # Large star: each larger neighbour of a node links to the node's smallest neighbour.
    large = (
        both.where(F.col("root") > F.col("node")).join(low, "node")
        .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
    )
    # Small star: a node and its smaller neighbours link to the smallest of them.
    low = _lowest(large)
    moved = large.join(low, "node").where(F.col("root") != F.col("low")).select(
        F.col("root").alias("node"), F.col("low").alias("root"))
    return moved.union(low.select("node", F.col("low").alias("root"))).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every node of an edge with the smallest node it can reach.

    ``left`` and ``right`` are columns of one orderable type; rows with a NULL
    end are ignored and a row with equal ends is a component of its own.  The
    links shrink towards one star per component in a number of rounds that
    grows with the logarithm of the longest path, so there is no round limit.
    No step pairs the neighbours of a node with each other: a node with very
    many neighbours costs one partially aggregated minimum and one row per
    link.  Each round is written to the shared work folder, which keeps the
    lineage short and lets a lost executor recompute one round only.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna()
    alone = ends.select(F.col("a").alias("node")).union(ends.select(F.col("b").alias("node"))).distinct()
    links = ends.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()

    def store(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    def content(frame: DataFrame):
        return frame.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    links = store(links, "links")
    before, after, turn = None, content(links), 0
    while after[0] and before != after:
        turn += 1
        links = store(_star_round(links), f"round-{turn}")
        before, after = after, content(links)
    return alone.join(links, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
