"""Typed scrapes, month-end records and amenity effects agree with SQL or plain numpy over whole tables."""

import datetime as dt
import os

import numpy as np
import pytest

from roomscope import jobs
from roomscope.plans import amenity_effects, monthly, typed
from roomscope.sources.store import read_report
from tests.conftest import data_root
from tests.oracle import assert_same, duck, norm

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_listings_match_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    assert_same(jobs.typed_listings(spark, tables), duck(tables), typed.TYPED_LISTINGS_SQL)


def test_typed_listings_are_stored_with_all_columns(spark):
    tables = os.path.join(data_root(), "odd")
    found = jobs.typed_listings(spark, tables)
    stored = read_report(spark, jobs.store_root(spark, tables), "typed_listings")
    scraped = spark.read.parquet(os.path.join(tables, "rental_listings.parquet"))
    assert stored.count() == found.count() == scraped.select("id", "scrape_id").distinct().count()
    assert set(scraped.columns) <= set(stored.columns)


def test_bad_text_becomes_null_and_is_named(spark):
    columns = ["id", "host_response_rate", "has_availability", "calendar_last_scraped", "geolocation", "amenities"]
    rows = [
        ("good", "97.5%", "t", "2024-02-29", "-33.5 ,  +151", " Wifi,TV,,Wifi, wifi"),
        ("bad", " 97%", "T", "2023-02-29", "91,0", ""),
        ("none", None, None, None, None, None),
        ("odd", "101%", "", "2024-2-9", "1e1,2", ","),
        ("lines", "97%\n", "f", "2024-02-09\n", "1,2\n", "a\n,b"),
    ]
    listings = spark.createDataFrame(
        [(*r, "s", None, None, None) for r in rows],
        ", ".join(f"{c} string" for c in [*columns, "scrape_id", "host_acceptance_rate", "host_verifications", "features"]))
    wanted = ["host_response_rate", "has_availability", "calendar_last_scraped", "latitude", "longitude", "amenities", "unparsed"]
    found = {r["id"]: tuple(r[c] for c in wanted) for r in typed.typed_listings(listings.union(listings)).collect()}
    every = ["calendar_last_scraped", "geolocation", "has_availability", "host_response_rate"]
    assert found == {
        "good": (97.5, True, dt.date(2024, 2, 29), -33.5, 151.0, ["Wifi", "TV", "wifi"], []),
        "bad": (None, None, None, None, None, [], every),
        "none": (None, None, None, None, None, None, []),
        "odd": (None, None, None, None, None, [], every),
        "lines": (None, False, None, None, None, ["a\n", "b"], [c for c in every if c != "has_availability"]),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_months_match_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    found = jobs.monthly_record_state(spark, tables)
    assert_same(found, duck(tables), monthly.MONTHLY_RECORD_STATE_SQL)
    rows = found.collect()
    last = max(r["month"] for r in rows)
    assert sum(r["listings"] for r in rows if r["month"] == last) == jobs.merge_feed_into_records(spark, tables).count()


def test_months_of_deleted_and_returning_listings(spark):
    records = spark.createDataFrame(
        [("a", "Loft", 10.0), ("b", None, None)], "id string, property_type string, price double").selectExpr(
        "id", "null name", "null host", "null city", "price", "null bedrooms", "property_type", "null room_type", "null amenities")

    def message(feed_id, key, op, time, price=None):
        return feed_id, key, op, dt.datetime.fromisoformat(time + "+00:00"), "Loft", price

    messages = spark.createDataFrame([
        message(1, "a", "delete", "2024-01-31T23:59:59"), message(2, "a", "upsert", "2024-04-01T00:00:00", 30.0),
        message(3, "c", "upsert", "2024-01-05T00:00:00", 50.0), message(4, "c", "delete", "2024-01-06T00:00:00"),
        message(6, "c", "upsert", "2024-04-09T00:00:00", 70.0), message(5, "c", "delete", "2024-04-09T00:00:00"),
        message(7, "a", "delete", "2024-04-20T00:00:00"), message(8, "a", "upsert", "2024-04-21T00:00:00", 50.0),
    ], "feed_id long, id string, op string, updated_at timestamp, property_type string, price double")
    found = {(r[0].month, r[1]): tuple(r[2:]) for r in monthly.monthly_record_state(records, messages).collect()}
    assert found == {(1, None): (1, 0, None), (4, None): (1, 0, None), (4, "Loft"): (2, 2, 60.0)}
    assert monthly.monthly_record_state(records, messages.limit(0)).collect() == []


def effects(rows):
    """{amenity: (listings, factor)} by the whole table of terms; rows of (price, amenities, city and other values)."""
    rows = [(p, {("amenity", x.strip(" ")) for x in a.split(",") if x.strip(" ")} | set(enumerate(rest))) for p, a, *rest in rows]
    terms = {t: k for k, t in enumerate({t for _, own in rows for t in own})}
    table = np.zeros((len(rows), len(terms) + 1))
    table[:, -1] = 1
    for k, (_, own) in enumerate(rows):
        table[k, [terms[t] for t in own]] = 1
    penalty = np.eye(len(terms) + 1)[:-1]
    found = np.linalg.lstsq(np.vstack([table, penalty]), np.append(np.log([p for p, _ in rows]), np.zeros(len(terms))), rcond=None)[0]
    return {t[1]: (int(table[:, k].sum()), float(np.exp(found[k]))) for t, k in terms.items() if t[0] == "amenity"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_amenity_effects_are_least_squares(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = duck(tables).execute("""SELECT price, amenities, city, property_type, room_type, bedrooms FROM (
        SELECT * FROM rental_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1)
        WHERE price > 0 AND isfinite(price) AND amenities IS NOT NULL""").fetchall()
    wanted = effects(rows)
    found = {r[0]: tuple(r[1:]) for r in jobs.amenity_price_effects(spark, tables).collect()}
    assert wanted and found.keys() == wanted.keys()
    assert all(found[k] == (n, pytest.approx(factor, rel=1e-9)) for k, (n, factor) in wanted.items())


def test_amenity_effects_ignore_a_common_price_factor(spark):
    rows = [(str(k), "1", ["x", "y", None][k % 3], 10.0 + k * k % 17, ["Wifi,TV", "TV", "", "constant, bedrooms"][k % 4], None, "room", k % 2)
            for k in range(40)] + [("free", "1", "x", 0.0, "Pool", None, "room", 1), ("bare", "1", "x", 5.0, None, None, "room", 1)]
    schema = "id string, scrape_id string, city string, price double, amenities string, property_type string, room_type string, bedrooms int"
    listings = spark.createDataFrame(rows, schema)
    found = {r[0]: tuple(r[1:]) for r in amenity_effects.amenity_price_effects(listings).collect()}
    assert found == {k: pytest.approx(v) for k, v in effects([(r[3], r[4], r[2], *r[5:]) for r in rows[:40]]).items()}
    dearer = amenity_effects.amenity_price_effects(listings.withColumn("price", listings["price"] * 7)).collect()
    assert {norm(r[2]) for r in dearer} == {norm(v) for _, v in found.values()}
    assert amenity_effects.amenity_price_effects(listings.limit(0)).collect() == []
