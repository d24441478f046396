"""Amenities that tend to come together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_items
from roomscope.plans.reports import latest_listing_snapshot

#: Spark's limits are set this much lower, as its products and quotients are rounded; the exact test follows.
ROUNDING = 1e-9


def amenity_rules(listings: DataFrame, support: float = 0.2, confidence: float = 0.6) -> DataFrame:
    """Rules "listings with all these amenities also offer that one" over the current listings.

    Frequent sets are found by parallel FP-growth, which deals listings to
    tasks by their frequent amenities.  At most 1 / ``support`` times the mean
    number of amenities can be frequent, however many there are.
    """
    baskets = latest_listing_snapshot(listings.select("id", "scrape_id", "amenities")).where("amenities is not null").select(
        F.array_distinct(amenity_items(F.col("amenities"))).alias("items"))
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame(
            [], "amenities string, also_offered string, listings long, support double, confidence double, lift double")
    model = FPGrowth(minSupport=support - ROUNDING, minConfidence=confidence - ROUNDING).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").where(F.col("freq") / total >= support)
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_offered"), F.col("freq").alias("alone"))
    rules = model.associationRules.select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("also_offered"))
    rules = rules.withColumn("items", F.array_sort(F.array_append("antecedent", F.col("also_offered"))))
    counted = rules.join(sets, "items").join(
        sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("given")), "antecedent").join(single, "also_offered")
    share = F.col("freq") / F.col("given")
    return counted.where(share >= confidence).select(
        F.array_join("antecedent", ",").alias("amenities"), "also_offered", F.col("freq").alias("listings"),
        (F.col("freq") / total).alias("support"), share.alias("confidence"), (share / (F.col("alone") / total)).alias("lift"))
