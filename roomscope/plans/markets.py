"""Markets: groups of cities connected through hosts who list in several of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.operators.components import connected_components


def host_market_components(listings: DataFrame) -> DataFrame:
    """One row per distinct non-NULL city: its market (smallest city of the component) and size.

    Each city is linked to the smallest city of each of its hosts, which joins
    the same cities as their hosts do.  Hosts, of which there are far more,
    thus take no part in the rounds that find the components.
    """
    places = listings.where(F.col("city").isNotNull()).select("city", "host_id").distinct()
    first = places.groupBy("host_id").agg(F.min("city").alias("first"))
    links = places.join(first, "host_id").select("city", "first").distinct()
    labels = connected_components(links, "city", "first").select(F.col("node").alias("city"), F.col("component").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cities"))
    return (
        labels.join(sizes, "label")
        .select("city", F.col("label").alias("market"), "cities")
        .orderBy("market", "city")
    )


HOST_MARKET_COMPONENTS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT city, host_id FROM rental_listings WHERE city IS NOT NULL
), reach(city, other) AS (
  SELECT city, city FROM edges
  UNION
  SELECT r.city, e2.city
  FROM reach r JOIN edges e1 ON e1.city = r.other JOIN edges e2 ON e2.host_id = e1.host_id
), comp AS (
  SELECT city, min(other) AS market FROM reach GROUP BY city
)
SELECT city, market, count(*) OVER (PARTITION BY market) AS cities FROM comp ORDER BY market, city
"""
