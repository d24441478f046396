"""What the feed stream tells about single events: deleted listings that return, and bursts of messages.

Both start from stored results of streams: valid messages of the ingest,
and message counts per source and ten minutes.  They are resolved when read,
so that order of arrival, however late, and restarts don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomscope.operators.running import max_before
from roomscope.plans import feed
from roomscope.sources.store import read_published
from roomscope.streaming.feed_stream import ALL_AVAILABLE, _start, _upsert_result

MICROS_PER_DAY = 86_400_000_000


def relisted_after_delete(valid: DataFrame, days: int = 30) -> DataFrame:
    """One row per delete: (feed_id, id, deleted_at, relisted_at), the first later upsert within ``days`` days.

    Messages of a listing are taken from the latest back, so the next upsert
    is the greatest negative time met before.  Busy listings are cut into
    spans of ``days`` days, so no pairs are formed and none is one task's work.
    """
    at = F.unix_micros("updated_at")
    upsert = F.col("op") == "upsert"
    # At equal times a delete comes first, so that only later upserts are seen.
    timed = valid.select("feed_id", "id", "updated_at", "op", (-2 * at + upsert.cast("long")).alias("order"), F.when(upsert, -at).alias("next"))
    seen = max_before(timed, "id", "order", "next", "soonest", bucket_width=2 * days * MICROS_PER_DAY)
    back = -F.col("soonest")
    return seen.where("op = 'delete'").select(
        "feed_id", "id", F.col("updated_at").alias("deleted_at"),
        F.when(back - at <= days * MICROS_PER_DAY, F.timestamp_micros(back)).alias("relisted_at"))


RELISTED_AFTER_DELETE_SQL = "WITH" + feed.PARSED_CTE + """
SELECT d.feed_id, d.id, d.updated_at AS deleted_at, min(u.updated_at) AS relisted_at
FROM parsed d LEFT JOIN parsed u ON u.id = d.id AND u.status = 'valid' AND u.op = 'upsert'
  AND u.updated_at > d.updated_at AND u.updated_at <= d.updated_at + INTERVAL 720 HOUR
WHERE d.status = 'valid' AND d.op = 'delete'
GROUP BY ALL
"""


def _slot(minutes: int):
    return F.window("received_at", f"{minutes} minutes").start.alias("slot")


def start_message_slots(raw: DataFrame, location: str, checkpoint: str, trigger: dict = ALL_AVAILABLE, quiet_minutes: int = 10) -> StreamingQuery:
    """Keep the first and last arrival and the number of messages per source and ``quiet_minutes`` minutes."""
    slots = raw.groupBy("source", _slot(quiet_minutes)).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("messages"))

    def save(batch: DataFrame, batch_id: int) -> None:
        _upsert_result(batch, location, ["source", "slot"], batch_id)

    return _start(slots, None, checkpoint, trigger, mode="update", batch_fn=save)


def read_bursts(spark: SparkSession, location: str, valid: DataFrame, quiet_minutes: int = 10) -> DataFrame:
    """Bursts of messages per source, each ended by ``quiet_minutes`` minutes without one.

    Messages of one slot are less than that apart, so a burst is a run of
    slots.  A source has as many slots as there is time, whatever its messages.
    """
    in_turn = Window.partitionBy("source").orderBy("slot")
    before = F.lag("last").over(in_turn)
    new = F.coalesce(F.unix_micros("first") - F.unix_micros(before) >= quiet_minutes * 60_000_000, F.lit(True))
    slots = read_published(spark, location).withColumn("_new", new).withColumn("burst", F.sum(F.col("_new").cast("int")).over(in_turn))
    bursts = slots.groupBy("source", "burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("messages").alias("messages"))
    per_listing = valid.groupBy("source", _slot(quiet_minutes), "id").agg(F.count(F.lit(1)).alias("valid"))
    touched = per_listing.join(slots.select("source", "slot", "burst"), ["source", "slot"]).groupBy("source", "burst", "id").agg(
        F.sum("valid").alias("valid")).groupBy("source", "burst").agg(F.sum("valid").alias("valid"), F.count("id").alias("listings"))
    return bursts.join(touched, ["source", "burst"], "left").select(
        "source", "burst_start", "burst_end", "messages", *[F.coalesce(x, F.lit(0)).alias(x) for x in ("valid", "listings")])


FEED_BURSTS_SQL = "WITH" + feed.PARSED_CTE + """,
m AS (
  SELECT feed_id, source, received_at, coalesce(received_at - lag(received_at) OVER w >= INTERVAL 10 MINUTE, true) AS fresh
  FROM listing_feed WINDOW w AS (PARTITION BY source ORDER BY received_at, feed_id)
), b AS (
  SELECT *, sum(CAST(fresh AS INTEGER)) OVER (PARTITION BY source ORDER BY received_at, feed_id) AS burst FROM m
)
SELECT b.source, min(b.received_at) AS burst_start, max(b.received_at) AS burst_end, count(*) AS messages,
       count(*) FILTER (p.status = 'valid') AS valid, count(DISTINCT p.id) FILTER (p.status = 'valid') AS listings
FROM b LEFT JOIN parsed p USING (feed_id)
GROUP BY b.source, b.burst
"""
