"""Runnable jobs: each reads the tables in a folder and returns its result DataFrame.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet dataset per table (``rental_listings.parquet``, ``listing_records.parquet``,
``listing_feed.parquet``, ``price_bands.parquet``).  Jobs that store results
write them under the session's shared work folder (``spark.checkpoint.dir``),
in a store kept per input folder, so a rerun replaces what an earlier run stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.plans import (
    amenities, amenity_effects, approx, competition, feed, generate, homes, markets, models, monthly, price_index as price_levels, reports,
    storage, supply, typed, views)
from roomscope.session import run_folder, work_dir
from roomscope.sources import tables
from roomscope.sources.listing_csv import read_listings_csv, write_listings_csv
from roomscope.sources.listing_json import read_listing_json, write_listing_json, write_listing_sample
from roomscope.sources.store import current_path, publish
from roomscope.streaming import city_price_stream, feed_events, feed_stream


def store_root(spark: SparkSession, tables_dir: str) -> str:
    """The shared folder where jobs over ``tables_dir`` keep their stored results."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{work_dir(spark)}/roomscope/stores/{key}"


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.rental_listings(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listing_records(spark, tables_dir)


# --- reports over the flat scrape ---------------------------------------------------


def city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_prices(_listings(spark, tables_dir))


def amenity_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amenity_prices(_listings(spark, tables_dir))


def property_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_review_scores(_listings(spark, tables_dir))


def neighbourhood_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.neighbourhood_reviews(_listings(spark, tables_dir))


def property_price_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_price_bedrooms(_listings(spark, tables_dir))


def price_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.price_review_counts(_listings(spark, tables_dir))


def current_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.current_city_prices(_listings(spark, tables_dir))


def city_prices_by_scrape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_prices_by_scrape(_listings(spark, tables_dir))


def amenity_item_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amenity_item_prices(_listings(spark, tables_dir))


def amenity_set_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amenity_set_prices(_listings(spark, tables_dir))


def city_name_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_name_audit(_listings(spark, tables_dir))


def neighbourhood_reviews_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.neighbourhood_reviews_by_city(_listings(spark, tables_dir))


def flat_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flat_top_cities(_listings(spark, tables_dir))


def host_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.host_portfolio(_listings(spark, tables_dir))


def listing_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.listing_price_changes(_listings(spark, tables_dir))


def latest_listing_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latest_listing_snapshot(_listings(spark, tables_dir))


# --- supply, hosts and data quality over the flat scrape ----------------------------


def availability_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.availability_by_city(_listings(spark, tables_dir))


def review_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.review_recency(_listings(spark, tables_dir))


def host_response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.host_response_rates(_listings(spark, tables_dir))


def price_per_guest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.price_per_guest(_listings(spark, tables_dir))


def price_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.price_correlations(_listings(spark, tables_dir))


def listing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.listing_history(_listings(spark, tables_dir))


def listing_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.listing_turnover(_listings(spark, tables_dir))


def scrape_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.scrape_column_profile(_listings(spark, tables_dir))


def converted_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return supply.converted_city_prices(
        _listings(spark, tables_dir), tables.read_table(spark, tables_dir, tables.COUNTRY_CURRENCIES),
        tables.read_table(spark, tables_dir, tables.EXCHANGE_RATES))


# --- reports over nested records ----------------------------------------------------


def top_cities_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cities_by_property_type(_records(spark, tables_dir))


def top_cities_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cities_by_country(_records(spark, tables_dir))


def nested_as_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nested_as_flat(_records(spark, tables_dir))


def nested_price_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nested_price_bedrooms(_records(spark, tables_dir))


# --- views --------------------------------------------------------------------------


def report_sample_max_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.report_sample_max_flags(price_review_counts(spark, tables_dir))


def priciest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.priciest_cities(city_prices(spark, tables_dir))


def priciest_cities_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.priciest_cities_summary(priciest_cities(spark, tables_dir))


def review_score_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.review_score_matrix(property_review_scores(spark, tables_dir))


def top_neighbourhoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_neighbourhoods(neighbourhood_reviews(spark, tables_dir))


def price_vs_bedrooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.price_vs_bedrooms(property_price_bedrooms(spark, tables_dir))


def price_vs_bedrooms_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.price_vs_bedrooms_summary(price_vs_bedrooms(spark, tables_dir))


def compare_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.compare_cities(city_prices(spark, tables_dir))


def compare_cities_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.compare_cities_summary(compare_cities(spark, tables_dir))


def review_threshold(spark: SparkSession, tables_dir: str, threshold: float = 90) -> DataFrame:
    return views.review_threshold(property_review_scores(spark, tables_dir), threshold)


def review_threshold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.review_threshold_summary(review_threshold(spark, tables_dir))


def review_score_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.review_score_range(property_review_scores(spark, tables_dir))


def top_cities_for_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.top_cities_for_type(top_cities_by_property_type(spark, tables_dir))


def property_type_choices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.property_type_choices(top_cities_by_property_type(spark, tables_dir))


def listing_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.listing_preview(_records(spark, tables_dir))


# --- listing feed -------------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listing_feed(spark, tables_dir)


def _stored_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed parsed once and stored by status, so that each reader scans only the part it needs.

    Valid messages have all record fields, quarantined ones their reason and payload.
    """
    parsed = feed.with_record_fields(feed.parse_feed(_feed(spark, tables_dir))).withColumn(
        "payload", F.when(F.col("status") == "quarantined", F.col("payload")))
    return spark.read.parquet(publish(parsed, f"{store_root(spark, tables_dir)}/feed_parsed", partition_by=("status",)))


def parse_listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the feed, store valid and quarantined messages apart, return both."""
    return _stored_feed(spark, tables_dir).select(*feed.PARSED_COLUMNS)


def feed_quality_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.feed_quality_by_source(_feed(spark, tables_dir))


def merge_feed_into_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the valid feed messages to the records and store the merged table as a new version.

    Messages that are not valid are stored with their reason.
    """
    merged = feed.apply_messages(_records(spark, tables_dir), feed.valid_messages(_stored_feed(spark, tables_dir)))
    path = publish(merged, f"{store_root(spark, tables_dir)}/merged_records")
    return spark.read.parquet(path)


def monthly_record_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the valid feed messages over the records, month by month."""
    return monthly.monthly_record_state(_records(spark, tables_dir), feed.valid_messages(_stored_feed(spark, tables_dir)))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.late_revisions(feed.valid_messages(feed.parse_feed(_feed(spark, tables_dir))))


# --- stored reports and JSON round trips --------------------------------------------


def typed_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed scrapes with all their columns as a new version; return the parsed ones."""
    path = publish(typed.typed_listings(_listings(spark, tables_dir)), f"{store_root(spark, tables_dir)}/typed_listings")
    return spark.read.parquet(path).select(*typed.TYPED_COLUMNS)


def refresh_listing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.refresh_listing_reports(_listings(spark, tables_dir), store_root(spark, tables_dir))


def refresh_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fails before writing anything when the records table is missing."""
    records = _records(spark, tables_dir)
    return storage.refresh_top_cities(records, store_root(spark, tables_dir))


def store_and_read_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = _listings(spark, tables_dir)
    return storage.store_and_read_report(
        reports.city_prices(listings), reports.property_review_scores(listings),
        run_folder(spark, "reports"), "query_3",
    )


def report_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks stored reports against a fresh computation; stores them first if none are stored."""
    root = store_root(spark, tables_dir)
    if any(current_path(spark, f"{root}/{name}") is None for name, _ in storage.FLAT_REPORTS):
        refresh_listing_reports(spark, tables_dir)
    return storage.report_totals_check(_listings(spark, tables_dir), root)


def export_listing_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = write_listing_json(_records(spark, tables_dir), f"{store_root(spark, tables_dir)}/listing_export")
    return read_listing_json(spark, path)


def export_listing_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = write_listing_sample(_records(spark, tables_dir), f"{store_root(spark, tables_dir)}/listing_sample",
                                [F.col("id").asc()], n=50)
    return read_listing_json(spark, path)


def export_listing_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flat scrape as CSV and return it as read back, typed by header."""
    path = write_listings_csv(_listings(spark, tables_dir), f"{store_root(spark, tables_dir)}/listing_csv")
    return read_listings_csv(spark, path, empty_as_null=False)


def refresh_reports_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the scrape in ``rental_listings.csv`` once and store the six listing reports over it."""
    listings = read_listings_csv(spark, f"{tables_dir.rstrip('/')}/rental_listings.csv")
    return storage.refresh_listing_reports(listings, store_root(spark, tables_dir))


def read_listing_json_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storage.read_listing_json_layouts(_records(spark, tables_dir), run_folder(spark, "json_layouts"))


# --- synthetic listings -------------------------------------------------------------

GENERATOR_SEED = 42


def _bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.price_bands(spark, tables_dir)


def generate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many synthetic listings as the records table holds, drawn from the price bands."""
    n = _records(spark, tables_dir).count()
    return generate.generate_listings(spark, _bands(spark, tables_dir), n, GENERATOR_SEED)


def generate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate.generate_prices(_records(spark, tables_dir), _bands(spark, tables_dir), GENERATOR_SEED)


def generate_amenities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate.generate_amenities(_records(spark, tables_dir), GENERATOR_SEED)


def generate_listing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = store_root(spark, tables_dir)
    return generate.generate_listing_files(
        spark, _bands(spark, tables_dir), f"{root}/generated_listings", f"{root}/generated_sample",
        GENERATOR_SEED,
    )


def listing_domain_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of records failing each domain rule; the failing rows are stored for review."""
    failures = generate.domain_failures(_records(spark, tables_dir), _bands(spark, tables_dir))
    publish(generate.failing_rows(failures), f"{store_root(spark, tables_dir)}/domain_failures")
    return generate.listing_domain_check(failures)


# --- the feed as a stream -------------------------------------------------------------
# Each job streams the feed files of ``tables_dir`` to the end (availableNow) from a
# fresh checkpoint, then returns the final result read back from its sinks.


def _ingest(spark: SparkSession, tables_dir: str, run: str) -> str:
    raw = feed_stream.read_feed_table_stream(spark, tables_dir)
    feed_stream.start_ingest(raw, f"{run}/ingest", f"{run}/checkpoints/ingest").awaitTermination()
    return f"{run}/ingest"


def stream_ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_ingest_feed")
    return feed_stream.read_ingested(spark, _ingest(spark, tables_dir, run))


def _run_record_upserts(spark: SparkSession, tables_dir: str) -> str:
    run = run_folder(spark, "stream_upsert_records")
    raw = feed_stream.read_feed_table_stream(spark, tables_dir)
    query = feed_stream.start_record_upserts(raw, _records(spark, tables_dir), f"{run}/records",
                                             f"{run}/checkpoint")
    query.awaitTermination()
    return f"{run}/records"


def stream_upsert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.current_records(spark, _run_record_upserts(spark, tables_dir))


def stream_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_stream.stored_top_cities(spark, _run_record_upserts(spark, tables_dir))


def stream_hourly_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_hourly_arrivals")
    valid = feed_stream.read_valid_stream(spark, _ingest(spark, tables_dir, run))
    raw = feed_stream.read_feed_table_stream(spark, tables_dir)
    feed_stream.wait_all(feed_stream.start_hourly_arrivals(raw, valid, f"{run}/hourly", f"{run}/checkpoints"))
    return feed_stream.read_hourly_arrivals(spark, f"{run}/hourly").orderBy("window_start", "source")


def stream_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_daily_prices")
    raw = feed_stream.read_feed_table_stream(spark, tables_dir)
    feed_stream.start_daily_prices(raw, f"{run}/daily", f"{run}/checkpoints/daily").awaitTermination()
    return feed_stream.read_result(spark, f"{run}/daily").orderBy("day", F.col("property_type").asc_nulls_last())


def stream_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_late_revisions")
    valid = feed_stream.read_valid_stream(spark, _ingest(spark, tables_dir, run))
    feed_stream.start_late_revisions(valid, f"{run}/late", f"{run}/checkpoints/late").awaitTermination()
    return feed_stream.read_late_revisions(spark, f"{run}/late")


def relisted_after_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = _ingest(spark, tables_dir, run_folder(spark, "relisted_after_delete"))
    return feed_events.relisted_after_delete(feed_stream.read_valid(spark, valid))


def feed_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "feed_bursts")
    raw = feed_stream.read_feed_table_stream(spark, tables_dir)
    feed_events.start_message_slots(raw, f"{run}/slots", f"{run}/checkpoints/slots").awaitTermination()
    return feed_events.read_bursts(spark, f"{run}/slots", feed_stream.read_valid(spark, _ingest(spark, tables_dir, run)))


def stream_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = run_folder(spark, "stream_city_prices")
    scrapes = tables.stream_table(spark, tables_dir, tables.RENTAL_LISTINGS, city_price_stream.ROW)
    city_price_stream.start_city_prices(scrapes, f"{run}/prices", f"{run}/checkpoint").awaitTermination()
    return city_price_stream.read_city_prices(spark, f"{run}/prices")


# --- approximate reports and markets -----------------------------------------------


def approx_distinct_hosts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_hosts_by_city(_listings(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_listings(spark, tables_dir))


def approx_top_amenity_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_amenity_strings(_listings(spark, tables_dir))


def sampled_city_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.sampled_city_prices(_listings(spark, tables_dir))


def host_market_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return markets.host_market_components(_listings(spark, tables_dir))


# --- competition between current listings -------------------------------------------


def nearby_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.nearby_competition(_listings(spark, tables_dir))


def best_value_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.best_value_listings(_listings(spark, tables_dir))


def peak_active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition.peak_active_listings(_listings(spark, tables_dir))


def same_home_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return homes.same_home_listings(_listings(spark, tables_dir))


def price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_levels.price_index(_listings(spark, tables_dir))


def amenity_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amenities.amenity_rules(_listings(spark, tables_dir))


def amenity_price_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amenity_effects.amenity_price_effects(_listings(spark, tables_dir))


# --- learned models -----------------------------------------------------------------


def price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_model(_listings(spark, tables_dir))


def review_score_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.review_score_model(_listings(spark, tables_dir))


def location_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.location_clusters(_listings(spark, tables_dir))


def price_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.price_anomaly_scores(_listings(spark, tables_dir))
