"""The listing records as they stood at the end of each month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope.operators.latest import latest_per_key
from roomscope.plans.feed import PARSED_CTE, base_revisions

#: Months of the records before any message, and after the last one.
_EVER, _NEVER = -1, 1_000_000


def month_number(time: Column) -> Column:
    """Calendar months since the year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def monthly_record_state(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Per month and property type: listings present at the month's end, those new since its start, and their mean price.

    ``messages`` are valid feed messages.  Only a listing's last revision in a
    month can be its state at a month's end, and it stays so until the month
    of the next one.  Listings are therefore summed per property type and span
    of months first, and only these sums are repeated for every month of their
    span; their number depends on the calendar, not on the listings.  The
    months with messages are collected: at most 12 for each year of a
    four-digit calendar.
    """
    columns = ["id", "month", "op", "property_type", "price", "updated_at", "feed_id"]
    month = month_number(F.col("updated_at"))
    months = sorted(r[0] for r in messages.select(month).distinct().collect())
    revisions = base_revisions(records).withColumn("month", F.lit(_EVER)).select(*columns).unionByName(
        messages.withColumn("month", month).select(*columns))
    states = latest_per_key(revisions, ["id", "month"], [F.col("updated_at").desc_nulls_last(), F.col("feed_id").desc_nulls_last()])
    by_month = Window.partitionBy("id").orderBy("month")
    spans = states.select(
        "op", "property_type", "price", "month", F.lead("month", 1, _NEVER).over(by_month).alias("until"),
        (F.lag("op", 1, "delete").over(by_month) == "delete").cast("long").alias("absent_before"),
    ).where(F.col("op") == "upsert")
    sums = spans.groupBy("property_type", "month", "until").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("absent_before").alias("added"),
        F.sum("price").alias("price"), F.count("price").alias("priced"))
    covered = F.filter(F.array(*map(F.lit, months)).cast("array<int>"), lambda m: (m >= F.col("month")) & (m < F.col("until")))
    per_month = sums.withColumn("at", F.explode(covered)).groupBy("at", "property_type").agg(
        F.sum("listings").alias("listings"), F.sum(F.when(F.col("at") == F.col("month"), F.col("added")).otherwise(0)).alias("added"),
        (F.sum("price") / F.nullif(F.sum("priced"), F.lit(0))).alias("average_price"))
    return per_month.select(
        F.make_date((F.col("at") / 12).cast("int"), F.col("at") % 12 + 1, F.lit(1)).alias("month"),
        "property_type", "listings", "added", "average_price")


#: Looks the state of every listing up anew for both ends of each month.
MONTHLY_RECORD_STATE_SQL = "WITH" + PARSED_CTE + """,
revisions AS (
  SELECT id, json_extract_string(j, '$.property_type') AS property_type, price, op, updated_at, feed_id FROM parsed WHERE status = 'valid'
  UNION ALL
  SELECT DISTINCT ON (id) id, property_type, price, 'upsert', NULL, NULL FROM listing_records
), months AS (
  SELECT DISTINCT date_trunc('month', updated_at) AS month FROM parsed WHERE status = 'valid'
), moments AS (
  SELECT month, month AS moment, false AS at_end FROM months UNION ALL SELECT month, month + INTERVAL 1 MONTH, true FROM months
), states AS (
  SELECT * FROM (
    SELECT month, at_end, r.* FROM moments JOIN revisions r ON r.updated_at IS NULL OR r.updated_at < moment
    QUALIFY row_number() OVER (PARTITION BY month, at_end, id ORDER BY updated_at DESC NULLS LAST, feed_id DESC NULLS LAST) = 1
  ) WHERE op = 'upsert'
)
SELECT CAST(month AS DATE) AS month, property_type, count(*) AS listings,
       count(*) FILTER ((month, id) NOT IN (SELECT (month, id) FROM states WHERE NOT at_end)) AS added,
       avg(price) AS average_price
FROM states WHERE at_end GROUP BY month, property_type
"""
