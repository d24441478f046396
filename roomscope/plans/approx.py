"""Approximate reports: bounded-error answers with bounded memory and shuffle.

Each keeps the exact set of groups and trades a stated error in the values
for per-group state of fixed size (HyperLogLog++ registers, quantile
summaries) or a shuffle of fixed size per partition (frequency summaries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.operators.sketches import frequent_items
from roomscope.plans.reports import city_price_rows

# HyperLogLog++ relative standard deviation: 1% puts the 5% allowance at five deviations.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10_000, far inside 1% of n.
QUANTILE_ACCURACY = 10_000
# Frequency summary counters per partition: undercount at most N / 2001, inside 0.1% of N.
TOP_ITEMS_CAPACITY = 2_000


def approx_distinct_hosts_by_city(listings: DataFrame) -> DataFrame:
    """Estimated distinct host_id per city (NULL city a group), at least 1 for every city."""
    return (
        listings.groupBy("city")
        .agg(F.greatest(F.approx_count_distinct("host_id", DISTINCT_RSD), F.lit(1)).alias("hosts"))
        .orderBy(F.col("hosts").desc(), F.col("city").asc_nulls_last())
    )


def approx_price_quantiles(listings: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile price per property type (NULL type a group)."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        listings.where(F.col("price").isNotNull())
        .groupBy("property_type")
        .agg(q.alias("q"))
        .select("property_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
        .orderBy(F.col("property_type").asc_nulls_last())
    )


def approx_top_amenity_strings(listings: DataFrame, k: int = 20) -> DataFrame:
    """Estimated ``k`` most frequent whole amenities strings with estimated listing counts."""
    estimates = frequent_items(listings.select("amenities"), "amenities", TOP_ITEMS_CAPACITY)
    return (
        estimates.orderBy(F.col("estimate").desc(), F.col("amenities").asc())
        .limit(k)
        .select("amenities", F.col("estimate").alias("listings"))
    )


def sampled_city_prices(listings: DataFrame, fraction: float = 0.1, seed: int = 7,
                        min_listings: int = 100, limit: int = 20) -> DataFrame:
    """The city price report estimated from a Bernoulli sample of listings, for fast previews.

    A row is sampled when a hash of ``seed`` and its (id, scrape_id) falls into
    the lowest ``fraction``, so the same seed picks the same rows on any cluster
    layout.  Rows are drawn before their city names are checked.
    The listing threshold applies to the estimated city size (sampled rows
    divided by ``fraction``); ``sampled_rows`` shows how many rows support
    each estimate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "id", "scrape_id"), F.lit(1_000_000))
    sample = city_price_rows(listings.where(draw < F.lit(round(fraction * 1_000_000))))
    per_city = sample.groupBy("city").agg(
        F.avg("price").alias("average_price"),
        F.round(F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("number_of_listings"),
        F.count(F.lit(1)).alias("sampled_rows"),
    )
    return (
        per_city.where(F.col("number_of_listings") >= min_listings)
        .orderBy(F.col("average_price").desc(), F.col("city").asc())
        .limit(limit)
    )
