"""Physical plans keep the properties the jobs rely on at scale."""

import os
import re

import pytest

from roomscope import jobs
from roomscope.plans import feed, reports, views
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "sf0.01")


REPORT_JOBS = [
    "city_prices", "amenity_prices", "property_review_scores", "neighbourhood_reviews",
    "property_price_bedrooms", "price_review_counts", "top_cities_by_property_type",
    "amenity_item_prices", "amenity_set_prices", "host_portfolio", "listing_price_changes",
    "report_sample_max_flags", "priciest_cities_summary", "review_threshold_summary",
]


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_evaluation(spark, tables_dir, name):
    text = plan(getattr(jobs, name)(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_city_prices_prunes_and_pushes(spark, tables_dir):
    text = plan(jobs.city_prices(spark, tables_dir))
    assert "ReadSchema: struct<city:string,price:float,number_of_reviews:int>" in text
    assert "PushedFilters: [IsNotNull(price), IsNotNull(number_of_reviews)" in text
    assert "Window" not in text
    assert "TakeOrderedAndProject" in text
    assert text.count("HashAggregate") >= 2  # partial aggregation before the shuffle, final after


def test_top_cities_limits_ranks_on_both_sides(spark, tables_dir):
    text = plan(jobs.top_cities_by_property_type(spark, tables_dir))
    assert "WindowGroupLimit" in text and "Partial" in text and "Final" in text
    assert "ReadSchema: struct<city:struct<name:string>,price:double,property_type:string>" in text


def test_latest_snapshot_cuts_before_shuffle(spark, tables_dir):
    text = plan(reports.latest_listing_snapshot(spark.read.parquet(f"{tables_dir}/rental_listings.parquet")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_views_slice_with_top_k(spark, tables_dir):
    text = plan(jobs.top_neighbourhoods(spark, tables_dir))
    assert "TakeOrderedAndProject" in text


def test_feed_parse_is_single_pass(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    optimized = feed.valid_messages(feed.parse_feed(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1
    assert "PythonUDF" not in plan(feed.merge_feed_into_records(
        spark.read.parquet(f"{tables_dir}/listing_records.parquet"), raw))


def test_merge_shuffles_records_once(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    records = spark.read.parquet(f"{tables_dir}/listing_records.parquet")
    text = feed.merge_feed_into_records(records, raw)._jdf.queryExecution().executedPlan().toString()
    # one exchange to find first deliveries, one to pick each id's latest revision
    assert text.count("Exchange hashpartitioning") == 2


def test_default_type_chosen_by_one_row_broadcast(spark, tables_dir):
    text = plan(views.top_cities_for_type(jobs.top_cities_by_property_type(spark, tables_dir)))
    assert "Broadcast" in text


def test_redeliveries_folded_before_shuffle(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    text = plan(feed.first_deliveries(raw))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_late_revisions_spread_hot_listings(spark, tables_dir):
    raw = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    text = plan(feed.late_revisions(feed.valid_messages(feed.parse_feed(raw))))
    # the per-row running maximum is partitioned by (id, bucket), never by id alone
    assert re.search(r"max\(updated_at#\d+\) windowspecdefinition\(id#\d+, _bucket#\d+", text)
    assert re.search(r"hashpartitioning\(id#\d+, _bucket#\d+", text)
