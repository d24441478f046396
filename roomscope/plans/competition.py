"""How current listings compare with others: neighbours, best value in their city, and hosts' busiest days."""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope.operators.nearby import sums_within
from roomscope.plans.reports import LATEST_SNAPSHOT_CTE, exact_price, latest_listing_snapshot, mean_of_total

EARTH_RADIUS_KM = 6_371.0


def nearby_competition(listings: DataFrame, distance_km: float = 1.0) -> DataFrame:
    """For each current listing: the other current listings within ``distance_km`` and their mean price.

    Both are NULL for a listing without a valid position.  Means come from
    exact sums, so that taking out the listing's own price loses nothing;
    where a price is too large for that, sums are ordinary doubles.
    """
    current = latest_listing_snapshot(listings.select("id", "scrape_id", "latitude", "longitude", "price")).drop("scrape_id")
    placed = F.coalesce(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180), F.lit(False))
    exact, price = exact_price(F.col("price")), F.col("price").cast("double")
    own = {"nearby": F.lit(1).cast("long"), "priced": F.col("price").isNotNull().cast("long"),
           "total": F.coalesce(exact, F.lit(0)).cast("decimal(38,10)"), "large": F.when(exact.isNull(), price),
           "larger": (exact.isNull() & price.isNotNull()).cast("long")}
    points = current.where(placed).withColumns(own)
    around = sums_within(points, "latitude", "longitude", list(own), distance_km, EARTH_RADIUS_KM)
    others = F.col("priced") - own["priced"]
    mean = F.when(F.col("larger") == own["larger"], mean_of_total(F.col("total") - own["total"], others)).otherwise(
        (F.col("total").cast("double") + F.coalesce("large", F.lit(0.0)) - F.coalesce(price, F.lit(0.0))) / others)
    return around.select("id", (F.col("nearby") - 1).alias("nearby"), F.when(others > 0, mean).alias("average_price")).union(
        current.where(~placed).select("id", F.lit(None).cast("long"), F.lit(None).cast("double")))


NEARBY_COMPETITION_SQL = "WITH" + LATEST_SNAPSHOT_CTE + """,
p AS (
  SELECT id, price, radians(CAST(latitude AS DOUBLE)) AS lat, radians(CAST(longitude AS DOUBLE)) AS lon FROM latest
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT l.id, CASE WHEN a.id IS NOT NULL THEN count(b.id) END AS nearby, avg(CAST(b.price AS DOUBLE)) AS average_price
FROM latest l LEFT JOIN p a ON a.id = l.id LEFT JOIN p b ON b.id <> a.id
  AND 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) <= 1
GROUP BY l.id, a.id
"""

_OFFER = ["price", "review_scores_rating", "accommodates"]


def unbeaten(offers: pd.DataFrame) -> pd.DataFrame:
    """The distinct offers of one city that no other beats in price, rating and capacity together.

    Offers come by falling capacity, then rating, then rising price, so only
    earlier ones can beat a later one: if their rating is no lower and their
    price no higher.  Of the earlier ones, those are kept that are cheaper
    than all with a higher rating.
    """
    ordered = offers.drop_duplicates().sort_values(["accommodates", "review_scores_rating", "price"], ascending=[False, False, True])
    ratings, prices, kept = [], [], []  # negative ratings rise, prices fall
    for price, rating in zip(ordered["price"], ordered["review_scores_rating"]):
        at = bisect_right(ratings, -rating)
        kept.append(not at or prices[at - 1] > price)
        if kept[-1]:
            stop = at
            while stop < len(prices) and prices[stop] >= price:
                stop += 1
            ratings[at:stop], prices[at:stop] = [-rating], [price]
    return ordered[kept]


def best_value_listings(listings: DataFrame, parts: int = 64) -> DataFrame:
    """Per city, the current listings that no other beats in price, rating and capacity together.

    Only the cheapest price of each rating and capacity can be unbeaten.  These
    few offers are thinned out in ``parts`` parts of each city, then per city.
    """
    current = latest_listing_snapshot(listings.select("id", "scrape_id", "city", *_OFFER)).where(
        F.col("city").isNotNull() & (F.col("price") > 0) & ~F.isnan("price") & ~F.isnan("review_scores_rating")
        & F.col("accommodates").isNotNull()).drop("scrape_id")
    cheapest = current.groupBy("city", "review_scores_rating", "accommodates").agg(F.min("price").alias("price"))
    offers = cheapest.select("city", *_OFFER).where(F.col("review_scores_rating").isNotNull())
    schema = offers.schema
    for keys in (["city", F.pmod(F.xxhash64(*_OFFER), F.lit(parts))], ["city"]):
        offers = offers.groupBy(*keys).applyInPandas(unbeaten, schema)
    return current.join(offers, ["city", *_OFFER], "left_semi").select("city", "id", *_OFFER)


BEST_VALUE_LISTINGS_SQL = "WITH" + LATEST_SNAPSHOT_CTE + """,
c AS (
  SELECT city, id, price, review_scores_rating, accommodates FROM latest
  WHERE city IS NOT NULL AND price > 0 AND review_scores_rating IS NOT NULL AND accommodates IS NOT NULL
)
SELECT * FROM c a WHERE NOT EXISTS (
  SELECT 1 FROM c b WHERE b.city = a.city AND b.price <= a.price AND b.review_scores_rating >= a.review_scores_rating
  AND b.accommodates >= a.accommodates
  AND (b.price < a.price OR b.review_scores_rating > a.review_scores_rating OR b.accommodates > a.accommodates))
"""


def peak_active_listings(listings: DataFrame) -> DataFrame:
    """Per host: listings with reviews, the most of them active on one day, and the earliest such day.

    A listing is active from its first to its last review.  Starts and ends
    are added up per host and day before they are put in order, so a host has
    at most as many rows as there are days.
    """
    used = latest_listing_snapshot(listings.select("id", "scrape_id", "host_id", "first_review", "last_review")).where(
        "first_review <= last_review")
    changes = F.array(F.struct(F.col("first_review").alias("day"), F.lit(1).alias("change")),
                      F.struct(F.date_add("last_review", 1).alias("day"), F.lit(-1).alias("change")))
    days = used.select("host_id", F.inline(changes)).groupBy("host_id", "day").agg(
        F.sum("change").alias("change"), F.sum(F.greatest("change", F.lit(0))).alias("started"))
    active = days.withColumn("active", F.sum("change").over(Window.partitionBy("host_id").orderBy("day")))
    return active.groupBy("host_id").agg(
        F.sum("started").alias("listings"), F.max("active").alias("peak_listings"),
        F.min_by("day", F.struct(-F.col("active"), "day")).alias("peak_date"))


PEAK_ACTIVE_LISTINGS_SQL = "WITH" + LATEST_SNAPSHOT_CTE + """,
u AS (SELECT host_id, id, first_review, last_review FROM latest WHERE first_review <= last_review),
d AS (
  SELECT a.host_id, a.first_review AS day, count(DISTINCT b.id) AS active
  FROM u a JOIN u b ON a.host_id = b.host_id AND a.first_review BETWEEN b.first_review AND b.last_review
  GROUP BY a.host_id, a.first_review
)
SELECT host_id, (SELECT count(*) FROM u WHERE u.host_id = d.host_id) AS listings, max(active) AS peak_listings,
       arg_min(day, (-active, day)) AS peak_date
FROM d GROUP BY host_id
"""
