"""Models beat their baselines on held-out listings; clusters and anomaly scores are well formed."""

import math
import os

import pytest
from pyspark.sql import functions as F

from roomscope.plans import models
from roomscope.plans.reports import latest_listing_snapshot
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def listings(spark, request):
    return spark.read.parquet(os.path.join(data_root(), request.param, "rental_listings.parquet"))


def test_price_model_beats_mean(listings):
    current = latest_listing_snapshot(listings).where("price > 0")
    holdout = current.where(models.is_holdout(F.col("id"), 17))
    train_mean = current.where(~models.is_holdout(F.col("id"), 17)).agg(F.avg(F.log("price"))).first()[0]
    got = models.price_model(listings)
    assert got.columns == ["id", "price", "predicted_price"]
    assert got.count() == holdout.count()
    assert got.where(F.col("predicted_price") <= 0).isEmpty()
    r = got.agg(
        F.sqrt(F.avg((F.log("predicted_price") - F.log("price")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - F.log("price")) ** 2)).alias("mean"),
    ).first()
    assert r["model"] <= 0.92 * r["mean"]


def test_holdout_is_a_fixed_fifth(spark, listings):
    ids = latest_listing_snapshot(listings).select("id")
    n, held = ids.count(), ids.where(models.is_holdout(F.col("id"), 17)).count()
    assert abs(held - n / 5) < 4 * math.sqrt(n / 5)
    again = ids.repartition(3).where(models.is_holdout(F.col("id"), 17)).count()
    assert again == held


def test_review_model_beats_mean(listings):
    current = latest_listing_snapshot(listings)
    for c in ["review_scores_rating"] + models.SUB_SCORES:
        current = current.where(F.col(c).isNotNull())
    train_mean = current.where(~models.is_holdout(F.col("id"), 17)).agg(F.avg("review_scores_rating")).first()[0]
    got = models.review_score_model(listings)
    assert got.columns == ["id", "rating", "predicted_rating"]
    r = got.agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model"),
        F.avg(F.abs(F.lit(train_mean) - F.col("rating"))).alias("mean"),
    ).first()
    assert r["model"] <= 0.7 * r["mean"]


def test_location_clusters_cover_listings(listings):
    current = latest_listing_snapshot(listings).where("latitude IS NOT NULL AND longitude IS NOT NULL")
    got = models.location_clusters(listings, k=5)
    rows = got.collect()
    assert len(rows) <= 5 and sum(r["listings"] for r in rows) == current.count()
    bounds = current.agg(F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")).first()
    for r in rows:
        assert bounds[0] - 1 <= r["centre_latitude"] <= bounds[1] + 1
        assert bounds[2] - 1 <= r["centre_longitude"] <= bounds[3] + 1


def test_anomaly_scores(spark):
    # Made-up scrape: one peer group of six listings, one priced ten times its peers.
    rows = [(str(i), "s1", 100.0 + i, "Town", "House", "Entire home/apt", 2) for i in range(5)]
    rows.append(("9", "s1", 1000.0, "Town", "House", "Entire home/apt", 2))
    df = spark.createDataFrame(
        rows, "id string, scrape_id string, price float, city string, property_type string, room_type string, "
              "bedrooms int")
    got = {r["id"]: r for r in models.price_anomaly_scores(df).collect()}
    assert got["9"]["is_anomaly"] and not any(got[str(i)]["is_anomaly"] for i in range(5))
    assert got["9"]["score"] == max(r["score"] for r in got.values())


def lower_median(values):
    values = sorted(values)
    return values[math.ceil(0.5 * len(values)) - 1]


def test_anomaly_scores_match_brute_force(spark, listings):
    current = latest_listing_snapshot(listings).where("price > 0").select(
        "id", "price", *models.PEER_KEYS).collect()
    groups, broad = {}, {}
    for r in current:
        lp = math.log(r["price"])
        groups.setdefault(tuple(r[k] for k in models.PEER_KEYS), []).append(lp)
        broad.setdefault((r["property_type"], r["room_type"]), []).append(lp)

    def stats(values):
        med = lower_median(values)
        return med, lower_median([abs(v - med) for v in values]), len(values)

    fine_stats = {k: stats(v) for k, v in groups.items()}
    broad_stats = {k: stats(v) for k, v in broad.items()}
    want = {}
    for r in current:
        med, mad, n = fine_stats[tuple(r[k] for k in models.PEER_KEYS)]
        if n < models.MIN_PEERS or mad <= 0:
            med, mad, _ = broad_stats[(r["property_type"], r["room_type"])]
        want[r["id"]] = abs(math.log(r["price"]) - med) / max(1.4826 * mad, models.MIN_LOG_SPREAD)
    got = {r["id"]: r["score"] for r in models.price_anomaly_scores(listings).collect()}
    assert set(got) == set(want)
    for key, score in want.items():
        assert got[key] == pytest.approx(score, rel=1e-6, abs=1e-9)
