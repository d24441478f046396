"""Streaming jobs reach the batch results, including across a stop and restart."""

import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.plans import feed, reports
from roomscope.sources.store import current_commit, publish
from roomscope.streaming import feed_stream
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def tables(folder):
    return os.path.join(data_root(), folder)


def split_feed(spark, tables_dir, parts):
    """Copy the feed into ``parts`` files of consecutive feed_id ranges, as files arrive in a landing folder."""
    landing = tempfile.mkdtemp(prefix="landing-")
    rows = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    ranked = rows.withColumn("part", F.ntile(parts).over(Window.orderBy("feed_id")))
    names = []
    for i in range(1, parts + 1):
        name = f"listing_feed_{i:03d}.parquet"
        ranked.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{landing}/staging/{name}")
        names.append(name)
    return landing, names


def publish_files(landing, names):
    """Move staged files into the landing folder, where the stream picks them up."""
    for name in names:
        staged = f"{landing}/staging/{name}"
        part = [f for f in os.listdir(staged) if f.startswith("part-")][0]
        os.rename(f"{staged}/{part}", f"{landing}/{name}")


@pytest.mark.parametrize("name,sql", [
    ("stream_ingest_feed", feed_stream.STREAM_INGEST_FEED_SQL),
    ("stream_upsert_records", feed_stream.STREAM_UPSERT_RECORDS_SQL),
    ("stream_top_cities", feed_stream.STREAM_TOP_CITIES_SQL),
    ("stream_hourly_arrivals", feed_stream.STREAM_HOURLY_ARRIVALS_SQL),
    ("stream_daily_prices", feed_stream.STREAM_DAILY_PRICES_SQL),
])
def test_stream_matches_sql(spark, name, sql):
    d = tables("sf0.01")
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql)


def test_late_revisions_match_sql(spark):
    d = tables("sf0.1")
    got = jobs.stream_late_revisions(spark, d)
    assert got.count() > 0
    assert_same(got, duck(d), feed_stream.STREAM_LATE_REVISIONS_SQL)


def test_ingest_resumes_after_stop(spark):
    d = tables("sf0.01")
    landing, names = split_feed(spark, d, 6)
    run = tempfile.mkdtemp(prefix="ingest-")
    publish_files(landing, names[:3])
    raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.start_ingest(raw, f"{run}/out", f"{run}/ck").awaitTermination()
    first_part = feed_stream.read_ingested(spark, f"{run}/out").count()
    publish_files(landing, names[3:])
    raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.start_ingest(raw, f"{run}/out", f"{run}/ck").awaitTermination()
    got = feed_stream.read_ingested(spark, f"{run}/out")
    assert 0 < first_part < got.count()
    assert got.count() == got.select("feed_id").distinct().count()
    assert_same(got, duck(d), feed.PARSE_LISTING_FEED_SQL)


def test_upserts_resume_after_stop_with_compaction(spark):
    d = tables("odd")
    landing, names = split_feed(spark, d, 5)
    run = tempfile.mkdtemp(prefix="upsert-")
    records = spark.read.parquet(f"{d}/listing_records.parquet")
    for chunk in (names[:2], names[2:]):
        publish_files(landing, chunk)
        raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
        feed_stream.start_record_upserts(raw, records, f"{run}/records", f"{run}/ck", compact_every=2).awaitTermination()
    assert_same(feed_stream.current_records(spark, f"{run}/records"), duck(d), feed.MERGE_FEED_INTO_RECORDS_SQL)


@pytest.mark.parametrize("compact_every", [1, 2, 10])
def test_late_revision_state_across_batches(spark, compact_every):
    # Made-up messages for one listing: the third arrives after a newer revision.
    rows = [
        (1, "2025-06-01 00:00:00", "crawler", '{"id": "a", "op": "upsert", "updated_at": "2025-06-01T00:00:00Z"}'),
        (2, "2025-06-01 01:00:00", "crawler", '{"id": "a", "op": "upsert", "updated_at": "2025-06-03T00:00:00Z"}'),
        (3, "2025-06-04 00:00:00", "host_app", '{"id": "a", "op": "upsert", "updated_at": "2025-06-02T00:00:00Z"}'),
        (4, "2025-06-04 01:00:00", "host_app", '{"id": "b", "op": "delete", "updated_at": "2025-06-01T00:00:00Z"}'),
    ]
    landing = tempfile.mkdtemp(prefix="late-")
    df = spark.createDataFrame(rows, "feed_id long, ts string, source string, payload string").select(
        "feed_id", F.to_timestamp("ts").alias("received_at"), "source", "payload")
    names = []
    for i in range(4):
        name = f"listing_feed_{i}.parquet"
        df.where(F.col("feed_id") == i + 1).coalesce(1).write.parquet(f"{landing}/staging/{name}")
        names.append(name)
    run = tempfile.mkdtemp(prefix="late-run-")
    for chunk in (names[:2], names[2:3], names[3:]):
        publish_files(landing, chunk)
        raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
        feed_stream.start_ingest(raw, f"{run}/in", f"{run}/ck/in").awaitTermination()
        valid = feed_stream.read_valid_stream(spark, f"{run}/in")
        feed_stream.start_late_revisions(valid, f"{run}/late", f"{run}/ck/late", compact_every=compact_every).awaitTermination()
    got = [(r["feed_id"], r["id"], r["newer_updated_at"].day) for r in feed_stream.read_late_revisions(spark, f"{run}/late").collect()]
    assert got == [(3, "a", 3)]


def test_top_cities_stay_current_across_batches_and_replays(spark):
    d = tables("odd")
    landing, names = split_feed(spark, d, 4)
    run = tempfile.mkdtemp(prefix="topc-")
    records = spark.read.parquet(f"{d}/listing_records.parquet")
    for chunk in (names[:1], names[1:3], names[3:]):
        publish_files(landing, chunk)
        raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
        feed_stream.start_record_upserts(raw, records, f"{run}/records", f"{run}/ck", compact_every=2).awaitTermination()
    assert_same(feed_stream.stored_top_cities(spark, f"{run}/records"), duck(d), feed_stream.STREAM_TOP_CITIES_SQL)
    # Applying a batch that the sums already hold changes nothing.
    sums = current_commit(spark, f"{run}/records/city_sums")
    feed_stream.update_city_sums(spark, f"{run}/records", 0)
    assert current_commit(spark, f"{run}/records/city_sums") == sums


@pytest.mark.parametrize("stop", range(1, 8))
def test_records_survive_a_stop_after_any_store(spark, monkeypatch, stop):
    """Stores in order: base, sums, report; then sums, report, base for each of two batches."""
    d = tables("sf0.001")
    landing, names = split_feed(spark, d, 2)
    publish_files(landing, names)
    run = tempfile.mkdtemp(prefix="stops-")
    records = spark.read.parquet(f"{d}/listing_records.parquet")
    stores = []

    def stopping(*args, **kwargs):
        path = publish(*args, **kwargs)
        stores.append(path)
        if len(stores) == stop:
            raise RuntimeError("stopped for the test")
        return path

    def start():
        raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
        feed_stream.start_record_upserts(raw, records, f"{run}/records", f"{run}/ck", compact_every=1).awaitTermination()

    monkeypatch.setattr(feed_stream, "publish", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        start()
    start()
    assert_same(feed_stream.current_records(spark, f"{run}/records"), duck(d), feed.MERGE_FEED_INTO_RECORDS_SQL)
    assert_same(feed_stream.stored_top_cities(spark, f"{run}/records"), duck(d), feed_stream.STREAM_TOP_CITIES_SQL)


def test_stream_means_equal_batch_means(spark):
    # Made-up messages: three prices whose mean has no end, and one price far beyond exact sums.
    prices = [("a", "Rome", 100.5), ("b", "Rome", 100.25), ("c", "Rome", 100.25), ("d", "Oslo", 1e300), ("e", "Oslo", 5.0)]
    rows = [(i, "crawler", json.dumps({"id": id, "op": "upsert", "updated_at": "2025-06-01T00:00:00Z", "price": price,
                                       "property_type": "Loft", "city": {"name": city, "country": "X"}}))
            for i, (id, city, price) in enumerate(prices)]
    landing = tempfile.mkdtemp(prefix="means-")
    spark.createDataFrame(rows, "feed_id long, source string, payload string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(1748736000))).coalesce(1).write.parquet(f"{landing}/staging/listing_feed_1.parquet")
    publish_files(landing, ["listing_feed_1.parquet"])
    run = tempfile.mkdtemp(prefix="means-run-")
    none = spark.read.parquet(f"{tables('sf0.001')}/listing_records.parquet").where("false")
    raw = feed_stream.read_feed_stream(spark, landing)
    feed_stream.start_record_upserts(raw, none, f"{run}/records", f"{run}/ck").awaitTermination()
    batch = reports.top_cities_by_property_type(feed_stream.current_records(spark, f"{run}/records"))
    assert feed_stream.stored_top_cities(spark, f"{run}/records").collect() == batch.collect()


def test_batches_shuffle_only_the_listings_they_touch(spark):
    d = tables("sf0.001")
    root = tempfile.mkdtemp(prefix="touched-")
    feed_stream.init_records(spark.read.parquet(f"{d}/listing_records.parquet"), root, top_cities=False)
    some = spark.range(3).select(F.col("id").cast("string"))
    plan = feed_stream.current_revisions(spark, root, ids=some)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("LeftSemi")


def test_first_delivery_is_the_smallest_feed_id_of_many_copies(spark):
    # Made-up messages: one payload with many copies in one micro-batch, arriving in no order, and again later.
    landing = tempfile.mkdtemp(prefix="copies-")
    rows = [(i, "crawler", "again" if i % 3 else f"once {i}") for i in [17, 4, 9, 30, 2, 11, 5, 26, 8, 1, 21, 14]]
    later = [(40, "crawler", "again"), (41, "crawler", "new"), (42, "crawler", "once 9")]
    run = tempfile.mkdtemp(prefix="copies-run-")
    for messages in (rows, later):
        spark.createDataFrame(messages, "feed_id long, source string, payload string").withColumn(
            "received_at", F.timestamp_seconds(F.lit(1748736000))).repartition(4).write.mode("append").parquet(f"{landing}/in")
        raw = feed_stream.read_feed_stream(spark, f"{landing}/in", pattern="*.parquet")
        query = feed_stream.start_ingest(raw, f"{run}/in", f"{run}/ck")
        query.awaitTermination()
        assert "Python" not in query._jsq.explainInternal(False)
    got = sorted(r["feed_id"] for r in feed_stream.read_ingested(spark, f"{run}/in").collect())
    assert got == [1, 9, 21, 30, 41]
    assert spark.conf.get("spark.sql.streaming.unsupportedOperationCheck") == "true"


def test_feed_without_valid_messages(spark):
    # Made-up feed: one cut-off payload and one without an id.
    landing = tempfile.mkdtemp(prefix="bad-")
    rows = [(1, "2025-06-01 00:00:00", "crawler", '{"id": "a", "op": "ups'),
            (2, "2025-06-01 00:05:00", "crawler", '{"op": "upsert", "updated_at": "2025-06-01T00:00:00Z"}')]
    spark.createDataFrame(rows, "feed_id long, ts string, source string, payload string").select(
        "feed_id", F.to_timestamp("ts").alias("received_at"), "source", "payload").coalesce(1).write.parquet(
        f"{landing}/staging/listing_feed_1.parquet")
    publish_files(landing, ["listing_feed_1.parquet"])
    run = tempfile.mkdtemp(prefix="bad-run-")
    raw = feed_stream.read_feed_stream(spark, landing)
    feed_stream.start_ingest(raw, f"{run}/in", f"{run}/ck/in").awaitTermination()
    got = sorted((r["feed_id"], r["reason"]) for r in feed_stream.read_ingested(spark, f"{run}/in").collect())
    assert got == [(1, "malformed"), (2, "missing_id")]
    valid = feed_stream.read_valid_stream(spark, f"{run}/in")
    feed_stream.start_late_revisions(valid, f"{run}/late", f"{run}/ck/late").awaitTermination()
    assert feed_stream.read_late_revisions(spark, f"{run}/late").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_and_daily_over_many_batches(spark, folder):
    d = tables(folder)
    landing, names = split_feed(spark, d, 6)
    publish_files(landing, names)
    run = tempfile.mkdtemp(prefix="agg-")
    raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.start_ingest(raw, f"{run}/in", f"{run}/ck/in").awaitTermination()
    valid = feed_stream.read_valid_stream(spark, f"{run}/in")
    raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
    feed_stream.wait_all(feed_stream.start_hourly_arrivals(raw, valid, f"{run}/hourly", f"{run}/ck/hourly"))
    raw = feed_stream.read_feed_stream(spark, landing, max_files_per_trigger=1)
    daily = feed_stream.start_daily_prices(raw, f"{run}/daily", f"{run}/ck/daily")
    daily.awaitTermination()
    assert len(daily.recentProgress) > 1
    con = duck(d)
    assert_same(feed_stream.read_hourly_arrivals(spark, f"{run}/hourly"), con, feed_stream.STREAM_HOURLY_ARRIVALS_SQL)
    assert_same(feed_stream.read_result(spark, f"{run}/daily"), con, feed_stream.STREAM_DAILY_PRICES_SQL)
