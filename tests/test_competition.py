"""Neighbours, best value and peaks agree with their SQL; crowded and far-off places are counted right."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.operators import nearby
from roomscope.plans import competition
from tests.conftest import data_root
from tests.oracle import assert_same, duck

REPORTS = {
    "nearby_competition": competition.NEARBY_COMPETITION_SQL,
    "best_value_listings": competition.BEST_VALUE_LISTINGS_SQL,
    "peak_active_listings": competition.PEAK_ACTIVE_LISTINGS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), REPORTS[name])


def test_sums_within_split_cells_poles_and_date_line(spark, monkeypatch):
    monkeypatch.setattr(nearby, "PAIRS", 20)
    rng = random.Random(8)
    places = [(52 + rng.random() / 40, 4 + rng.random() / 40) for _ in range(150)] + [(52.01, 4.01)] * 40
    places += [(89.999, rng.uniform(-180, 180)) for _ in range(20)] + [(10 + rng.random() / 100, s * 179.999) for s in (1, -1) for _ in range(9)]
    places += [(10.0, 180.0), (10.0, -180.0), (-90.0, 7.0), (-90.0, -7.0), (0.0, 0.0), (-0.0, -0.0)]
    points = spark.createDataFrame([(k, *p, 2**k % 97) for k, p in enumerate(places)], "id int, lat double, lon double, n long")
    found = {r["id"]: r["n"] for r in nearby.sums_within(points, "lat", "lon", ["n"], 1.0, 6371.0).collect()}

    def near(a, b):
        (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
        return 12742 * math.asin(math.sqrt(min(1, math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2))) <= 1

    assert found == {k: sum(2**j % 97 for j, b in enumerate(places) if near(a, b)) for k, a in enumerate(places)}


def test_within_at_poles_date_line_and_across_the_sphere(spark):
    degree = math.radians(1)
    cases = [((0, 0, 0.999999, 0), degree, True), ((0, 0, 1.000001, 0), degree, False), ((0, 179.5, 0, -179.6), degree, True),
             ((0, 179.5, 0, -179.4), degree, False), ((89.6, 0, 89.7, 180), degree, True), ((89.4, 0, 89.5, 180), degree, False),
             ((60, 0, 60, 1.99), degree, True), ((60, 0, 60, 2.01), degree, False), ((5, 5, 5, 5), 0.0, True),
             ((90, 0, -90, 0), math.pi, True), ((10, 20, -10, -160), 4.0, True), ((10, 20, -10, -160), 3.1, False)]
    rows = spark.createDataFrame([(k, *map(float, c[0])) for k, c in enumerate(cases)], "k int, a double, b double, c double, d double")
    for k, (_, angle, near) in enumerate(cases):
        test = nearby.within(*map(F.col, "abcd"), angle)
        assert rows.where(F.col("k") == k).select(test).first()[0] is near, cases[k]
        assert "ASIN" not in str(test).upper()


def test_missing_prices_and_positions_and_repeated_rows(spark):
    rows = [("a", "1", 1.0, 1.0, 5.0), ("a", "1", 1.0, 1.0, 5.0), ("b", "1", 1.001, 1.0, None), ("c", "1", None, 1.0, 3.0),
            ("d", "1", 1.0, 1.0, 8.0), ("d", "2", 1.0, 1.001, 7.0)]
    listings = spark.createDataFrame(rows, "id string, scrape_id string, latitude float, longitude float, price float")
    found = sorted(tuple(r) for r in competition.nearby_competition(listings).collect())
    assert found == [("a", 2, 7.0), ("b", 2, 6.0), ("c", None, None), ("d", 2, 5.0)]
    assert competition.nearby_competition(listings.where("false")).count() == 0


def test_prices_too_large_for_exact_sums(spark):
    rows = [("a", "1", 1.0, 1.0, 5.0), ("b", "1", 1.0, 1.0, 1e30), ("c", "1", 1.0, 1.0, None), ("d", "1", 95.0, 1.0, 3.0)]
    listings = spark.createDataFrame(rows, "id string, scrape_id string, latitude float, longitude float, price float")
    found = {r["id"]: (r["nearby"], r["average_price"]) for r in competition.nearby_competition(listings).collect()}
    assert found["a"] == (2, pytest.approx(1e30)) and found["c"] == (2, pytest.approx(5e29)) and found["d"] == (None, None)
    assert found["b"] == (2, 5.0)
