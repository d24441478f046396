"""Exact de-duplication of texts with a split between frequent and other texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope.llm.common import SPACES, stored

#: Frequent texts looked for.  A text that over one row in FREQUENT holds is always among them.
FREQUENT = 1024
#: Counters of the frequency summary; its counts are off by less than 3.5 rows in COUNTERS.
COUNTERS = 8 * FREQUENT


def text_digest(text: str = "text") -> Column:
    """SHA-256 (hex) of a text with each run of white space turned into one space; NULL counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ").cast("binary"), 256)


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the smallest key stays; a NULL key comes after
    all others, and of rows equal in key and text exactly one stays.  Empty and
    NULL texts are equal to each other.  Other columns of ``docs`` play no part.

    Texts are read once, into a stored table of digests.  A Misra-Gries style
    summary of it names the frequent digests; their groups are counted exactly
    and, being at most FREQUENT rows, sent to every task, so that copies of a
    frequent text are settled where they are read.  All other groups hold less
    than one row in FREQUENT each and meet in an ordinary shuffle by digest.
    """
    rows = stored(
        docs.select(F.col(key).alias("id"), F.unhex(text_digest(text)).alias("digest"),
                    F.monotonically_increasing_id().alias("row")),
        "text-digests",
    ).withColumn("short", F.xxhash64("digest"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row")

    summary = rows.agg(F.expr(f"approx_top_k(short, {FREQUENT}, {COUNTERS})").alias("top")).first()["top"] or []
    frequent = rows.sparkSession.createDataFrame([(item["item"],) for item in summary], "short long")
    winners = (
        rows.join(F.broadcast(frequent), "short", "left_semi")
        .groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("group_size"))
        .orderBy(F.desc("group_size"), "digest").limit(FREQUENT)
    )
    winners = stored(winners, "frequent-texts")

    settled = rows.join(F.broadcast(winners), "digest").select("id", "row", "digest", "first", "group_size")
    group = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti").select(
        "id", "row", "digest", F.min(place).over(group).alias("first"), F.count("*").over(group).alias("group_size"))
    return settled.unionByName(others).select(
        F.col("id").alias(key), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def first_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    kept = copy_groups(docs, key, text).where("kept").select(
        F.col(key).alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    marked = docs.withColumn("_digest", text_digest(text))
    rows = marked.join(
        kept, marked[key].eqNullSafe(kept["_kept_id"]) & (marked["_digest"] == kept["_kept_digest"]), "left_semi")
    # Rows equal in key and text match alike; one of them stays.
    same = Window.partitionBy(key, "_digest").orderBy(F.lit(0))
    return rows.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy", "_digest")


#: What :func:`copy_groups` returns for ``documents``, as SQL.
COPY_GROUPS_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size, text_sha256
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM g
"""
