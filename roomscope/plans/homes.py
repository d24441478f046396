"""Homes that may be listed under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.operators.similar_sets import similar_groups
from roomscope.plans.reports import latest_listing_snapshot


def same_home_listings(listings: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Current listings whose descriptions share most of their words with another's: (id, home, listings).

    Words are runs of letters and digits in lower case, each counted once.
    ``home`` is the smallest id of the group.
    """
    current = latest_listing_snapshot(listings.select("id", "scrape_id", "description"))
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    groups = similar_groups(current.where("description is not null").select("id", words.alias("words")), "id", "words", similarity)
    sizes = groups.groupBy("group").agg(F.count(F.lit(1)).alias("listings"))
    return groups.join(sizes, "group").select("id", F.col("group").alias("home"), "listings")
