"""City prices, relisted listings and bursts from streams equal the batch answers for any split, order and restart."""

import os
import random
import tempfile

import pytest

from roomscope import jobs
from roomscope.plans import reports
from roomscope.streaming import city_price_stream, feed_events, feed_stream
from tests.conftest import data_root
from tests.oracle import assert_same, duck

STREAMS = {
    "stream_city_prices": city_price_stream.STREAM_CITY_PRICES_SQL,
    "relisted_after_delete": feed_events.RELISTED_AFTER_DELETE_SQL,
    "feed_bursts": feed_events.FEED_BURSTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STREAMS))
def test_stream_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), STREAMS[name])


def dealt(rows, parts, seed):
    """``rows`` in shuffled order as one-file folders to move into a landing folder."""
    folder = tempfile.mkdtemp(prefix="dealt-")
    for k, part in enumerate(rows.randomSplit([1.0] * parts, seed)):
        part.coalesce(1).write.parquet(f"{folder}/{k}")
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    return [next(os.path.join(f"{folder}/{k}", f) for f in os.listdir(f"{folder}/{k}") if f.startswith("part-")) for k in order]


def arrive(landing, files):
    for f in files:
        os.rename(f, os.path.join(landing, f"{len(os.listdir(landing)):03}-{os.path.basename(f)}"))


def test_city_prices_after_each_stop(spark):
    """Made-up scrapes: listings move between cities, lose their price, and come in any order."""
    rng, rows = random.Random(3), []
    for k in range(400):
        for scrape in rng.sample(range(6), 3):
            rows.append((str(k), str(scrape), rng.choice(["Aa", "Bb", "Cc", "D1", None]), rng.choice([None, 10.5, 20.0, 99.25, 1e25 if k == 7 else 3.0]), 1))
    table = spark.createDataFrame(rows, city_price_stream.ROW)
    files, landing, root = dealt(table, 7, 5), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="prices-")
    for stop in (2, 3, 7):
        arrive(landing, files[len(os.listdir(landing)): stop])
        stream = spark.readStream.schema(city_price_stream.ROW).option("maxFilesPerTrigger", "1").parquet(landing)
        city_price_stream.start_city_prices(stream, f"{root}/out", f"{root}/checkpoint", min_listings=5, compact_every=2).awaitTermination()
        wanted = reports.current_city_prices(spark.read.schema(city_price_stream.ROW).parquet(landing), min_listings=5).collect()
        found = city_price_stream.read_city_prices(spark, f"{root}/out").collect()
        assert [(r[0], r[2]) for r in found] == [(r[0], r[2]) for r in wanted] and wanted
        assert [r[1] for r in found] == pytest.approx([r[1] for r in wanted])


def test_a_batch_that_runs_again_changes_nothing(spark):
    rows = spark.createDataFrame([(str(k), "1", "Aa", 4.0, 1) for k in range(9)], city_price_stream.ROW)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="prices-")
    arrive(landing, dealt(rows, 1, 1))
    for run in ("first", "again"):  # a new checkpoint repeats batch 0, as a stop before its commit does
        stream = spark.readStream.schema(city_price_stream.ROW).parquet(landing)
        city_price_stream.start_city_prices(stream, f"{root}/out", f"{root}/{run}", min_listings=1).awaitTermination()
        assert [tuple(r) for r in city_price_stream.read_city_prices(spark, f"{root}/out").collect()] == [("Aa", 4.0, 9)]


def test_bursts_in_any_order_with_a_restart(spark):
    tables = os.path.join(data_root(), "sf0.01")
    files, landing, root = dealt(spark.read.parquet(f"{tables}/listing_feed.parquet"), 5, 2), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="slots-")
    for stop in (2, 5):
        arrive(landing, files[len(os.listdir(landing)): stop])
        raw = feed_stream.read_feed_stream(spark, landing, pattern="*", max_files_per_trigger=1)
        feed_events.start_message_slots(raw, f"{root}/slots", f"{root}/checkpoint").awaitTermination()
    valid = feed_stream.read_valid(spark, jobs._ingest(spark, tables, f"{root}/ingest"))
    assert_same(feed_events.read_bursts(spark, f"{root}/slots", valid), duck(tables), feed_events.FEED_BURSTS_SQL)


def test_relisting_within_thirty_days_only(spark):
    rows = [(1, "a", "delete", "2025-01-01"), (2, "a", "delete", "2025-01-05"), (3, "a", "upsert", "2025-01-31"), (4, "a", "upsert", "2025-03-01"),
            (5, "b", "upsert", "2025-01-01"), (6, "b", "delete", "2025-01-01"), (7, "b", "delete", "2024-11-30"), (8, "c", "delete", "2025-01-01")]
    valid = spark.createDataFrame(rows, "feed_id long, id string, op string, t string").selectExpr("feed_id", "id", "op", "cast(t as timestamp) updated_at")
    found = {r["feed_id"]: r["relisted_at"] and str(r["relisted_at"])[:10] for r in feed_events.relisted_after_delete(valid).collect()}
    assert found == {1: "2025-01-31", 2: "2025-01-31", 6: None, 7: None, 8: None}
