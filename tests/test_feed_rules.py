"""Edge cases of message validation, exact means and price bounds, on rows made up for the test."""

from pyspark.sql import functions as F

from roomscope.operators.components import connected_components
from roomscope.operators.sketches import frequent_items
from roomscope.plans.feed import classify
from roomscope.plans.generate import domain_failures
from roomscope.plans.reports import exact_mean, latest_listing_snapshot

HEAD = '{"id":"a","op":"upsert","updated_at":"2025-06-01T03:08:44Z"'


def test_only_one_plain_object_is_valid(spark):
    cases = {
        HEAD + "}": None, HEAD + '} {"x":1}': "malformed", HEAD + "} oops": "malformed", HEAD + "}}": "malformed",
        HEAD + '}, {"x":1}': "malformed", "[]": "malformed", HEAD + ',"bedrooms":99999999999999999999}': "bad_bedrooms",
        HEAD + ',"bedrooms":"99999999999999999999999999999999999999999999"}': "bad_bedrooms",
        HEAD + ',"bedrooms":"3\\n"}': "bad_bedrooms", HEAD + ',"price":"3.5\\n"}': "bad_price", HEAD + ',"bedrooms":"3"}': None,
    }
    rows = spark.createDataFrame([(k, p) for k, p in enumerate(cases)], "feed_id long, payload string")
    found = {r["payload"]: r["reason"] for r in classify(rows).select("payload", "reason").collect()}
    assert found == cases


def test_equal_means_tie_in_any_order(spark):
    rows = [("x", p) for p in (0.1, 0.2, 0.3)] + [("y", p) for p in (0.3, 0.2, 0.1)] + [("z", 1e300), ("z", None)]
    prices = spark.createDataFrame(rows, "town string, price double").coalesce(1)
    means = {r["town"]: r["mean"] for r in prices.groupBy("town").agg(exact_mean(F.col("price")).alias("mean")).collect()}
    assert means["x"] == means["y"] == 0.2 and means["z"] == 1e300


def test_prices_on_the_bounds_of_their_band_pass(spark):
    bands = [("Apartment", 50.0, 200.0), ("House", 80.0, 300.0), ("Loft", 70.0, 250.0), ("Villa", 150.0, 500.0), ("Condo", 60.0, 220.0)]
    rows = [(t, round(p, 2)) for t, low, high in bands for p in (low * 72 / 100, high * 132 / 100)]
    records = spark.createDataFrame(rows, "property_type string, price double").select(
        "*", F.lit("x").alias("id"), F.lit("n").alias("name"), F.lit("Private room").alias("room_type"), F.lit(1).alias("bedrooms"), F.array(F.lit("TV")).alias("amenities"),
        F.struct(F.lit("x").alias("id"), F.lit(0.6).alias("response_rate")).alias("host"), F.struct(F.lit("n").alias("name")).alias("city"))
    failures = domain_failures(records, spark.createDataFrame(bands, "property_type string, low_price double, high_price double"))
    assert failures.where("fails_price").count() == 0


def test_equally_rare_items_give_an_answer(spark):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("item")).coalesce(1)
    assert frequent_items(rows, "item", 2000).count() == 2000


def test_a_long_chain_is_one_component(spark):
    links = spark.range(2000).select("id", (F.col("id") + 1).alias("next")).union(spark.createDataFrame([(5000, 5000), (6000, None)], "id long, next long"))
    found = {r["node"]: r["component"] for r in connected_components(links, "id", "next").collect()}
    assert found == {**{k: 0 for k in range(2001)}, 5000: 5000}


def test_snapshot_takes_each_listing_from_its_latest_scrape(spark):
    rows = [("1", "20250101000000", 5.0), ("1", "20250201000000", 6.0), ("1", "20250201000000", 6.0), ("2", "20250101000000", None)]
    got = latest_listing_snapshot(spark.createDataFrame(rows, "id string, scrape_id string, price double")).select("id", "price").collect()
    assert sorted(map(tuple, got)) == [("1", 6.0), ("2", None)]
