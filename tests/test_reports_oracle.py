"""Reports and views agree with their SQL statement run on DuckDB, row for row and in order."""

import os

import pytest

from roomscope import jobs
from roomscope.plans import reports, views
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "city_prices": (jobs.city_prices, reports.CITY_PRICES_SQL),
    "amenity_prices": (jobs.amenity_prices, reports.AMENITY_PRICES_SQL),
    "property_review_scores": (jobs.property_review_scores, reports.PROPERTY_REVIEW_SCORES_SQL),
    "neighbourhood_reviews": (jobs.neighbourhood_reviews, reports.NEIGHBOURHOOD_REVIEWS_SQL),
    "property_price_bedrooms": (jobs.property_price_bedrooms, reports.PROPERTY_PRICE_BEDROOMS_SQL),
    "price_review_counts": (jobs.price_review_counts, reports.PRICE_REVIEW_COUNTS_SQL),
    "top_cities_by_property_type": (jobs.top_cities_by_property_type, reports.TOP_CITIES_BY_PROPERTY_TYPE_SQL),
    "current_city_prices": (jobs.current_city_prices, reports.CURRENT_CITY_PRICES_SQL),
    "city_prices_by_scrape": (jobs.city_prices_by_scrape, reports.CITY_PRICES_BY_SCRAPE_SQL),
    "amenity_item_prices": (jobs.amenity_item_prices, reports.AMENITY_ITEM_PRICES_SQL),
    "amenity_set_prices": (jobs.amenity_set_prices, reports.AMENITY_SET_PRICES_SQL),
    "city_name_audit": (jobs.city_name_audit, reports.CITY_NAME_AUDIT_SQL),
    "neighbourhood_reviews_by_city": (jobs.neighbourhood_reviews_by_city, reports.NEIGHBOURHOOD_REVIEWS_BY_CITY_SQL),
    "top_cities_by_country": (jobs.top_cities_by_country, reports.TOP_CITIES_BY_COUNTRY_SQL),
    "flat_top_cities": (jobs.flat_top_cities, reports.FLAT_TOP_CITIES_SQL),
    "nested_as_flat": (jobs.nested_as_flat, reports.NESTED_AS_FLAT_SQL),
    "nested_price_bedrooms": (jobs.nested_price_bedrooms, reports.NESTED_PRICE_BEDROOMS_SQL),
    "host_portfolio": (jobs.host_portfolio, reports.HOST_PORTFOLIO_SQL),
    "listing_price_changes": (jobs.listing_price_changes, reports.LISTING_PRICE_CHANGES_SQL),
    "report_sample_max_flags": (jobs.report_sample_max_flags, views.REPORT_SAMPLE_MAX_FLAGS_SQL),
    "priciest_cities": (jobs.priciest_cities, views.PRICIEST_CITIES_SQL),
    "priciest_cities_summary": (jobs.priciest_cities_summary, views.PRICIEST_CITIES_SUMMARY_SQL),
    "review_score_matrix": (jobs.review_score_matrix, views.REVIEW_SCORE_MATRIX_SQL),
    "top_neighbourhoods": (jobs.top_neighbourhoods, views.TOP_NEIGHBOURHOODS_SQL),
    "price_vs_bedrooms": (jobs.price_vs_bedrooms, views.PRICE_VS_BEDROOMS_SQL),
    "price_vs_bedrooms_summary": (jobs.price_vs_bedrooms_summary, views.PRICE_VS_BEDROOMS_SUMMARY_SQL),
    "compare_cities": (jobs.compare_cities, views.COMPARE_CITIES_SQL),
    "compare_cities_summary": (jobs.compare_cities_summary, views.COMPARE_CITIES_SUMMARY_SQL),
    "review_threshold": (jobs.review_threshold, views.REVIEW_THRESHOLD_SQL),
    "review_threshold_summary": (jobs.review_threshold_summary, views.REVIEW_THRESHOLD_SUMMARY_SQL),
    "review_score_range": (jobs.review_score_range, views.REVIEW_SCORE_RANGE_SQL),
    "top_cities_for_type": (jobs.top_cities_for_type, views.TOP_CITIES_FOR_TYPE_SQL),
    "property_type_choices": (jobs.property_type_choices, views.PROPERTY_TYPE_CHOICES_SQL),
    "listing_preview": (jobs.listing_preview, views.LISTING_PREVIEW_SQL),
}

# Slices and reports whose stated order is total, so row order is checked too.
ORDERED = {
    "city_prices", "amenity_prices", "property_review_scores", "neighbourhood_reviews",
    "property_price_bedrooms", "price_review_counts", "current_city_prices", "city_prices_by_scrape",
    "report_sample_max_flags", "priciest_cities", "review_score_matrix", "top_neighbourhoods",
    "price_vs_bedrooms", "compare_cities", "review_threshold", "listing_preview",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), sql, ordered=name in ORDERED)
