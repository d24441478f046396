"""Learned listing models: price, overall rating, location areas and price anomalies.

All training runs as Spark ML estimators on DataFrames (distributed passes
over the data); nothing is collected to the driver but model coefficients.
Evaluation rows are a fixed fifth of listings chosen by a hash of the id and
a seed, so the split is the same on every run and every cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_items
from roomscope.plans.reports import latest_listing_snapshot

HOLDOUT_BUCKETS = 5
PRICE_RIDGE = 0.05

PRICE_NUMERIC = ["bedrooms", "accommodates", "bathrooms", "beds", "amenity_count",
                 "review_scores_rating", "number_of_reviews", "minimum_nights"]
PRICE_CATEGORIES = ["property_type", "room_type", "city", "bed_type", "cancellation_policy"]
SUB_SCORES = ["review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
              "review_scores_communication", "review_scores_location", "review_scores_value"]


def is_holdout(id_col: Column, seed: int) -> Column:
    """True for the fifth of listings held out from training (by a seeded hash of the id)."""
    return F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(HOLDOUT_BUCKETS)) == 0


def _price_features(listings: DataFrame) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in PRICE_NUMERIC if c != "amenity_count"]
    cats = [F.when(F.trim(F.col(c)) != "", F.col(c)).otherwise(F.lit("(none)")).alias(c) for c in PRICE_CATEGORIES]
    amenities = F.coalesce(F.size(amenity_items(F.col("amenities"))), F.lit(0)).cast("double")
    return listings.select("id", "price", *cols, amenities.alias("amenity_count"), *cats)


def price_model(listings: DataFrame, seed: int = 17) -> DataFrame:
    """Predict nightly price for the held-out current listings; train on the rest.

    Learns ln(price) by ridge-regularised linear regression over size, review
    and stay fields and one-hot categories (type, room, city, bed,
    cancellation policy); missing numbers take the training median and blank
    or unseen categories get their own slot.  Each optimiser step is one
    distributed pass, so training cost grows linearly with the data.
    Returns id, price, predicted_price (exp of the prediction, so positive).
    """
    current = latest_listing_snapshot(listings).where(F.col("price") > 0)
    data = _price_features(current).withColumn("label", F.log(F.col("price").cast("double")))
    data = data.withColumn("holdout", is_holdout(F.col("id"), seed))
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    imputed = [f"{c}_filled" for c in PRICE_NUMERIC]
    indexed = [f"{c}_index" for c in PRICE_CATEGORIES]
    encoded = [f"{c}_onehot" for c in PRICE_CATEGORIES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=PRICE_NUMERIC, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=PRICE_CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + encoded, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=PRICE_RIDGE),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select(
        "id", "price", F.exp(F.col("prediction")).alias("predicted_price")
    )


def review_score_model(listings: DataFrame, seed: int = 17) -> DataFrame:
    """Predict the overall rating from the six sub-scores for held-out current listings.

    A linear regression on the sub-scores, trained on the other listings.
    Returns id, rating, predicted_rating.
    """
    current = latest_listing_snapshot(listings)
    complete = current.where(F.col("review_scores_rating").isNotNull())
    for c in SUB_SCORES:
        complete = complete.where(F.col(c).isNotNull())
    data = complete.select(
        "id", F.col("review_scores_rating").alias("rating"),
        F.col("review_scores_rating").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in SUB_SCORES],
    ).withColumn("holdout", is_holdout(F.col("id"), seed))
    train, test = data.where(~F.col("holdout")), data.where(F.col("holdout"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=SUB_SCORES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.0),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select("id", "rating", F.col("prediction").alias("predicted_rating"))


def location_clusters(listings: DataFrame, k: int = 8, seed: int = 3) -> DataFrame:
    """Cluster current listings by location into ``k`` areas: centre, size and mean price per area.

    Points are placed on the unit sphere (x, y, z) so distances do not warp
    with latitude or wrap at the antimeridian; centres are mapped back to
    latitude and longitude.
    """
    current = latest_listing_snapshot(listings).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    lat, lon = F.radians("latitude"), F.radians("longitude")
    points = current.select(
        "price",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    assembled = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="area").fit(assembled)
    areas = model.transform(assembled).groupBy("area").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("price").alias("average_price"),
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.avg("z").alias("z"),
    )
    return areas.select(
        "area",
        F.degrees(F.atan2("z", F.sqrt(F.col("x") ** 2 + F.col("y") ** 2))).alias("centre_latitude"),
        F.degrees(F.atan2("y", "x")).alias("centre_longitude"),
        "listings", "average_price",
    ).orderBy("area")


PEER_KEYS = ["city", "property_type", "room_type", "bedrooms"]
ANOMALY_THRESHOLD = 3.5
MIN_PEERS = 5
# Smallest spread of ln(price) used in the score (about a 5% price difference),
# so a peer group of identical prices does not turn every difference into an outlier.
MIN_LOG_SPREAD = 0.05


def price_anomaly_scores(listings: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score each current priced listing by how far its price sits from its peers'.

    Peers share city, property type, room type and bedrooms.  The score is the
    robust z-score of ln(price): distance from the peer median over 1.4826
    times the peer median absolute deviation (from quantile summaries, so a
    huge peer group costs fixed memory).  Groups with fewer than
    ``MIN_PEERS`` priced listings, or no spread at all, fall back to peers of
    the same property type and room type.  ``is_anomaly`` flags scores of at least ``threshold``.
    """
    current = latest_listing_snapshot(listings).where(F.col("price") > 0).select(
        "id", "price", *PEER_KEYS, F.log(F.col("price").cast("double")).alias("lp"))
    fine = _peer_stats(current, PEER_KEYS, "fine")
    broad = _peer_stats(current, BROAD_KEYS, "broad")
    scored = _attach(_attach(current, fine, PEER_KEYS), broad, BROAD_KEYS)
    use_fine = (F.col("fine_n") >= MIN_PEERS) & (F.col("fine_mad") > 0)
    median = F.when(use_fine, F.col("fine_median")).otherwise(F.col("broad_median"))
    mad = F.when(use_fine, F.col("fine_mad")).otherwise(F.col("broad_mad"))
    spread = F.greatest(F.lit(1.4826) * mad, F.lit(MIN_LOG_SPREAD))
    score = F.abs(F.col("lp") - median) / spread
    return scored.select(
        "id", "price", *PEER_KEYS,
        F.exp(median).alias("peer_median_price"),
        score.alias("score"),
        (score >= F.lit(threshold)).alias("is_anomaly"),
    )


BROAD_KEYS = ["property_type", "room_type"]


def _attach(rows: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-group statistics onto rows by ``keys``, NULL keys matching NULL keys."""
    r, s = rows.alias("r"), stats.alias("s")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    extra = [c for c in stats.columns if c not in keys]
    return r.join(s, cond).select("r.*", *[F.col(f"s.{c}") for c in extra])


def _peer_stats(rows: DataFrame, keys: list[str], tag: str) -> DataFrame:
    """Per peer group: median ln(price), size and median absolute deviation (two grouped passes)."""
    med = rows.groupBy(*keys).agg(
        F.percentile_approx("lp", 0.5, 10_000).alias(f"{tag}_median"), F.count(F.lit(1)).alias(f"{tag}_n"))
    dev = _attach(rows, med, keys).select(*keys, F.abs(F.col("lp") - F.col(f"{tag}_median")).alias("d"))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("d", 0.5, 10_000).alias(f"{tag}_mad"))
    return _attach(med, mad, keys)
