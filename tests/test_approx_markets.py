"""Approximate reports stay inside their error bounds; markets match an exact union-find."""

import math
import os

import pytest
from pyspark.sql import functions as F

from roomscope.operators.sketches import frequent_items
from roomscope.plans import approx, markets
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def listings(spark, request):
    return spark.read.parquet(os.path.join(data_root(), request.param, "rental_listings.parquet"))


def test_distinct_hosts_within_five_percent(listings):
    exact = {r[0]: r[1] for r in listings.groupBy("city").agg(F.count_distinct("host_id")).collect()}
    got = {r["city"]: r["hosts"] for r in approx.approx_distinct_hosts_by_city(listings).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert got[city] >= 1 and abs(got[city] - n) <= 0.05 * n


def test_quantile_ranks_within_one_percent(listings):
    got = {r["property_type"]: (r["p50"], r["p90"]) for r in approx.approx_price_quantiles(listings).collect()}
    groups = {}
    for r in listings.where(F.col("price").isNotNull()).select("property_type", "price").collect():
        groups.setdefault(r[0], []).append(float(r[1]))
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        for q, est in zip((0.5, 0.9), got[key]):
            target = math.ceil(q * n)
            lo = prices.index(est) + 1
            hi = n - prices[::-1].index(est)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_amenity_strings_bounds(listings):
    rows = listings.where(F.col("amenities").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy("amenities").count().collect()}
    got = {r["amenities"]: r["listings"] for r in approx.approx_top_amenity_strings(listings).collect()}
    assert len(got) == min(20, len(exact))
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for s, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert s in got


def test_frequent_items_small_capacity_bound(spark):
    # Made-up skewed items spread over several partitions.
    items = [("hot",)] * 300 + [(f"w{i % 40}",) for i in range(400)] + [(f"cold{i}",) for i in range(300)]
    df = spark.createDataFrame(items, "item string").repartition(5)
    est = {r["item"]: r["estimate"] for r in frequent_items(df, "item", capacity=10).collect()}
    exact = {}
    for (i,) in items:
        exact[i] = exact.get(i, 0) + 1
    for item, e in est.items():
        assert exact[item] - len(items) / 11 <= e <= exact[item]
    assert "hot" in est


def test_sampled_city_prices_shape(listings):
    out = approx.sampled_city_prices(listings, fraction=0.5, min_listings=10)
    assert out.columns == ["city", "average_price", "number_of_listings", "sampled_rows"]
    assert out.count() <= 20


def union_find_markets(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for city, host in rows:
        a, b = find(("c", city)), find(("h", host))
        if a != b:
            parent[a] = b
    comps = {}
    for city, _ in rows:
        comps.setdefault(find(("c", city)), set()).add(city)
    out = {}
    for members in comps.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


def test_markets_match_union_find(spark, listings):
    rows = [(r[0], r[1]) for r in listings.where("city IS NOT NULL").select("city", "host_id").collect()]
    want = union_find_markets(rows)
    got = {r["city"]: (r["market"], r["cities"]) for r in markets.host_market_components(listings).collect()}
    assert got == want


def test_markets_on_made_up_graph(spark):
    # Made-up hosts: h1 joins A and B, h2 joins B and C, h3 only lists in D.
    df = spark.createDataFrame(
        [("B", "h1"), ("A", "h1"), ("C", "h2"), ("B", "h2"), ("D", "h3"), (None, "h3"), ("D", "h3")],
        "city string, host_id string",
    )
    got = sorted(tuple(r) for r in markets.host_market_components(df).collect())
    assert got == [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)]


def test_markets_sql_on_small_tables(spark):
    d = os.path.join(data_root(), "sf0.01")
    listings = spark.read.parquet(f"{d}/rental_listings.parquet")
    assert_same(markets.host_market_components(listings), duck(d), markets.HOST_MARKET_COMPONENTS_SQL)


def test_sampled_city_prices_whole_sample_is_exact(listings):
    from roomscope.plans import reports

    full = approx.sampled_city_prices(listings, fraction=1.0).select("city", "average_price", "number_of_listings")
    assert full.collect() == reports.city_prices(listings).collect()


def test_sampled_city_prices_repeatable_across_layouts(listings):
    a = approx.sampled_city_prices(listings, fraction=0.3, min_listings=5).collect()
    b = approx.sampled_city_prices(listings.repartition(7), fraction=0.3, min_listings=5).collect()
    assert a == b
