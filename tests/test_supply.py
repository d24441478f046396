"""Supply reports agree with their SQL; column profiles agree with exact counts; CSV files keep every row."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.plans import supply
from roomscope.sources.listing_csv import write_listings_csv
from tests.conftest import data_root
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]
REPORTS = {
    "availability_by_city": supply.AVAILABILITY_BY_CITY_SQL,
    "host_response_rates": supply.HOST_RESPONSE_RATES_SQL,
    "listing_history": supply.LISTING_HISTORY_SQL,
    "listing_turnover": supply.LISTING_TURNOVER_SQL,
    "price_correlations": supply.PRICE_CORRELATIONS_SQL,
    "price_per_guest": supply.PRICE_PER_GUEST_SQL,
    "review_recency": supply.REVIEW_RECENCY_SQL,
}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), REPORTS[name])


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_snapshot_has_each_listing_once(spark, folder):
    tables = os.path.join(data_root(), folder)
    columns = ["id", "scrape_id", "city", "price", "number_of_reviews"]
    sql = f"""SELECT DISTINCT {', '.join(columns)} FROM rental_listings
              WHERE (id, scrape_id) IN (SELECT (id, max(scrape_id)) FROM rental_listings GROUP BY id)"""
    assert_same(jobs.latest_listing_snapshot(spark, tables).select(*columns), duck(tables), sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_converted_prices_match_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    found = {tuple(r[:2]): tuple(r[2:]) for r in jobs.converted_city_prices(spark, tables).collect()}
    wanted = {r[:2]: r[2:] for r in duck(tables).execute(supply.CONVERTED_CITY_PRICES_SQL).fetchall()}
    assert found.keys() == wanted.keys()
    for place, (mean, *counts) in wanted.items():
        assert found[place] == (mean if mean is None else pytest.approx(mean, rel=1e-9), *counts)


def test_refresh_from_csv_stores_the_same_reports(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    path = write_listings_csv(spark.read.parquet(f"{tables}/rental_listings.parquet"), str(tmp_path / "out"))
    os.rename(path, tmp_path / "rental_listings.csv")
    found = jobs.refresh_reports_from_csv(spark, str(tmp_path)).collect()
    assert found == jobs.refresh_listing_reports(spark, tables).collect()


def test_column_profile_is_close_to_exact_counts(spark):
    tables = os.path.join(data_root(), "odd")
    found = {(r["scrape_id"], r["column_name"]): r for r in jobs.scrape_column_profile(spark, tables).collect()}
    rows = duck(tables).execute("SELECT * FROM rental_listings").df().astype(object)
    scrapes = dict(list(rows.groupby("scrape_id")))
    assert len(found) == len(scrapes) * 88
    for (scrape, column), got in found.items():
        values = scrapes[scrape][column]
        known = values[values.notna()]
        exact = known.nunique()
        assert (got["listings"], got["missing"]) == (len(values), len(values) - len(known))
        assert got["blank"] == sum(isinstance(v, str) and not v.strip(" ") for v in known)
        assert abs(got["distinct_values"] - exact) <= max(1, 0.05 * exact)


def test_correlation_is_null_without_variation(spark):
    rows = spark.createDataFrame(
        [("a", 1.0, 3, 2, None), ("a", 2.0, 3, 4, 5.0), ("b", float("nan"), 1, 1, 1.0), ("b", 7.0, 1, 1, float("inf"))],
        "property_type string, price float, number_of_reviews int, bedrooms int, review_scores_rating float")
    found = {(r[0], r[1], r[2]): (r[3], r[4]) for r in supply.price_correlations(rows).collect()}
    assert found["type", "a", "number_of_reviews"] == (2, None)
    assert found["type", "a", "bedrooms"] == (2, pytest.approx(1.0))
    assert found["type", "b", "review_scores_rating"] == (0, None)
    assert found["all", None, "review_scores_rating"] == (1, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_files_keep_every_row(spark, folder):
    tables = os.path.join(data_root(), folder)
    before = spark.read.parquet(f"{tables}/rental_listings.parquet")
    after = jobs.export_listing_csv(spark, tables)
    assert after.dtypes == before.dtypes
    digest = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in before.columns])
    assert Counter(r[0] for r in after.select(digest).collect()) == Counter(r[0] for r in before.select(digest).collect())
