"""Hand-computed cases: NULL rules, ties, thresholds and row order on rows built here."""

import pytest
from pyspark.sql import functions as F

from roomscope.plans import reports, views
from roomscope.plans.views import decode_top_cities, encode_top_cities

FLAT = (
    "id string, city string, neighbourhood string, property_type string, amenities string, price float, "
    "bedrooms int, number_of_reviews int, review_scores_rating float, review_scores_cleanliness float, "
    "review_scores_location float"
)
NINE = [
    ("1", "Oslo", "Centre", "House", "TV,Wifi", 100.0, 2, 10, 90.0, 9.0, 8.0),
    ("2", "Oslo", "Centre", "House", "TV,Wifi", 200.0, 4, 20, 80.0, None, 10.0),
    ("3", "Oslo", None, "Loft", "Wifi,TV", 900.0, 1, None, 100.0, 10.0, 10.0),
    ("4", "New York", None, "Loft", None, 100.0, None, 10, None, 2.0, 2.0),
    ("5", "New York", "Harbour", None, "TV,Wifi", 300.0, None, 5, 70.0, None, 7.0),
    ("6", "København", "Harbour", "Castle", "Pool", 1000.0, 12, 0, 60.0, 6.0, 6.0),
    ("7", "København", "Old Town", "Castle", "Pool", 1000.0, 12, 1, None, None, None),
    ("8", "Rome", "Centre", "House", "Pool", None, 9, 3, 70.0, 7.0, 6.0),
    ("9", "Rome", None, "Boat", "TV,Wifi", 500.0, 5, 2, 95.0, 8.0, 9.0),
]


@pytest.fixture(scope="module")
def nine(spark):
    return spark.createDataFrame(NINE, FLAT)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_city_prices(nine):
    assert rows(reports.city_prices(nine, min_listings=2)) == [("New York", 200.0, 2), ("Oslo", 150.0, 2)]


def test_amenity_prices(nine):
    assert rows(reports.amenity_prices(nine)) == [("TV,Wifi", 4, 275.0), ("Pool", 2, 1000.0), ("Wifi,TV", 1, 900.0)]


def test_property_review_scores(nine):
    assert rows(reports.property_review_scores(nine)) == [
        ("Loft", 100.0, 100.0, 100.0), ("Boat", 95.0, 80.0, 90.0), ("House", 80.0, 80.0, 80.0),
        (None, 70.0, None, 70.0), ("Castle", 60.0, 60.0, 60.0),
    ]


def test_neighbourhood_reviews(nine):
    assert rows(reports.neighbourhood_reviews(nine)) == [
        ("Centre", 33, 80.0), (None, 12, 95.0), ("Harbour", 5, 65.0), ("Old Town", 1, None),
    ]


def test_property_price_bedrooms(nine):
    assert rows(reports.property_price_bedrooms(nine)) == [
        ("Castle", 1000.0, 12.0), ("Boat", 500.0, 5.0), ("Loft", 500.0, 1.0), (None, 300.0, None),
        ("House", 150.0, 3.0),
    ]


def test_price_review_counts(nine):
    assert rows(reports.price_review_counts(nine)) == [
        (1000.0, 1, 1), (1000.0, 0, 1), (500.0, 2, 1), (300.0, 5, 1), (200.0, 20, 1), (100.0, 10, 2),
    ]


def test_price_vs_bedrooms_and_summary(nine):
    kept = views.price_vs_bedrooms(reports.property_price_bedrooms(nine))
    assert rows(kept) == [("Boat", 500.0, 5.0), ("Loft", 500.0, 1.0), ("House", 150.0, 3.0)]
    # The true leader is named, in both price (tie broken by order) and bedrooms.
    assert rows(views.price_vs_bedrooms_summary(kept)) == [(3, "Boat", 500.0, "Boat", 5.0)]


def test_ten_bedrooms_kept(spark):
    df = spark.createDataFrame([("A", 100.0, 10.0), ("B", 90.0, 10.5), ("C", 80.0, None)],
                               "property_type string, average_price double, average_bedrooms double")
    assert [r[0] for r in views.price_vs_bedrooms(df).collect()] == ["A"]


def test_city_threshold_counts_rows_after_filtering(spark):
    rows_ = [("a", "Big", 10.0, 1)] * 100 + [("b", "Short", 10.0, 1)] * 99
    rows_ += [("c", "Gappy", 10.0, 1)] * 99 + [("d", "Gappy", 10.0, None)]
    df = spark.createDataFrame(rows_, "id string, city string, price float, number_of_reviews int")
    assert [r[0] for r in reports.city_prices(df).collect()] == ["Big"]


@pytest.mark.parametrize("city,passes", [
    ("New York", True), (" ", True), ("Oslo\tEast", True), ("", False), ("Paris 11", False),
    ("Saint-Denis", False), ("Corrin\x0bBay", False), ("Port Ansel ", False), ("København", False),
    ("Port Ansel\n", True), (None, False),
])
def test_city_name_rule(spark, city, passes):
    df = spark.createDataFrame([(city, 1.0, 1)], "city string, price float, number_of_reviews int")
    assert reports.city_name_audit(df).first()["passes"] is passes


def test_top_cities_keeps_dense_ties(spark):
    means = [9, 9, 8, 7, 6, 5, 4]
    df = spark.createDataFrame(
        [(f"id{i}", (f"T{i}", "X"), float(m), "Loft") for i, m in enumerate(means)],
        "id string, city struct<name:string,country:string>, price double, property_type string",
    )
    got = reports.top_cities_by_property_type(df).first()["top_cities"]
    assert sorted(c["avg_price"] for c in got) == [5.0, 6.0, 7.0, 8.0, 9.0, 9.0]


def test_top_cities_merge_countries_and_keep_null_mean(spark):
    df = spark.createDataFrame(
        [("1", ("Town", "A"), 100.0, "Villa"), ("2", ("Town", "B"), 300.0, "Villa"),
         ("3", ("Dry", "A"), None, "Villa"), ("4", None, 50.0, None)],
        "id string, city struct<name:string,country:string>, price double, property_type string",
    )
    got = {r["property_type"]: [tuple(c) for c in r["top_cities"]]
           for r in reports.top_cities_by_property_type(df).collect()}
    assert got == {"Villa": [("Town", 200.0), ("Dry", None)], None: [(None, 50.0)]}
    text = encode_top_cities(reports.top_cities_by_property_type(df)).where("property_type = 'Villa'").first()[1]
    assert '{"name":"Dry","avg_price":null}' in text
    back = decode_top_cities(encode_top_cities(reports.top_cities_by_property_type(df)))
    assert back.exceptAll(reports.top_cities_by_property_type(df)).isEmpty()


def test_compare_cities_selection_and_empty(spark, nine):
    cp = reports.city_prices(nine, min_listings=1)
    assert [r[0] for r in views.compare_cities(cp, ["Oslo", "oslo", "Rome"]).collect()] == ["Rome", "Oslo"]
    empty = views.compare_cities(cp, [])
    assert empty.count() == 0
    assert rows(views.compare_cities_summary(empty)) == [(0, None, None, None, None)]


def test_review_threshold_inclusive(spark, nine):
    scores = reports.property_review_scores(nine)
    assert [r[0] for r in views.review_threshold(scores, 95).collect()] == ["Loft", "Boat"]
    assert views.review_threshold(scores).count() == 5
    summary = views.review_threshold_summary(views.review_threshold(scores, 70)).first()
    assert tuple(summary) == (4, "Loft", 100.0, "Loft", 100.0, "Loft", 100.0)


def test_leader_ties_go_to_first_row(spark):
    df = spark.createDataFrame([("B", 10.0, 3), ("A", 10.0, 5), ("C", 9.0, 5)],
                               "city string, average_price double, number_of_listings long")
    assert rows(views.priciest_cities_summary(df)) == [(3, "A", 10.0, "A", 5)]


def test_priciest_cut_before_dropping(spark):
    df = spark.createDataFrame([(f"C{i}", 100.0 - i, None if i == 0 else 5) for i in range(9)],
                               "city string, average_price double, number_of_listings long")
    got = views.priciest_cities(df)
    assert [r[0] for r in got.collect()] == [f"C{i}" for i in range(1, 7)]


def test_sample_flags(spark):
    df = spark.createDataFrame([(5.0, 1, 2), (5.0, 0, 7), (4.0, 9, 7)], "price float, number_of_reviews int, listings long")
    got = rows(views.report_sample_max_flags(df, n=2))
    assert got == [(5.0, 1, 2, True, True, False), (5.0, 0, 7, True, False, True)]


def test_listing_preview_labels(spark):
    df = spark.createDataFrame(
        [("b", "N", ("h1", "Ann", "X", 0.5), ("Oslo", "Norway"), 10.0, 2, "Loft", "Private room", ["A", "B", "C", "D"]),
         ("a", "M", None, ("Oslo", None), None, None, None, None, []),
         ("c", "O", ("h2", None, None, None), None, 1.0, 1, "Villa", "Shared room", None)],
        "id string, name string, host struct<id:string,name:string,location:string,response_rate:double>, "
        "city struct<name:string,country:string>, price double, bedrooms bigint, property_type string, "
        "room_type string, amenities array<string>",
    )
    got = rows(views.listing_preview(df))
    assert got[0] == ("a", "M", None, None, None, None, None, "")
    assert got[1] == ("b", "N", "Oslo, Norway", 10.0, "Loft", 2, "Ann", "A, B, C")
    assert got[2][-1] is None and got[2][2] is None


def test_amenity_items_and_sets(spark):
    df = spark.createDataFrame(
        [("TV,Wifi", 10.0), ("Wifi, TV", 20.0), ("TV,TV,Wifi", 30.0), ("", 40.0), ("tv", 50.0), (None, 60.0)],
        "amenities string, price float")
    items = {r[0]: (r[1], r[2]) for r in reports.amenity_item_prices(df).collect()}
    assert items == {"TV": (3, 20.0), "Wifi": (3, 20.0), "tv": (1, 50.0)}
    sets = {r[0]: (r[1], r[2]) for r in reports.amenity_set_prices(df).collect()}
    assert sets == {"TV,Wifi": (3, 20.0), "": (1, 40.0), "tv": (1, 50.0)}


def test_listing_price_changes_first_and_latest(spark):
    df = spark.createDataFrame(
        [("1", "s1", None), ("1", "s2", 120.0), ("1", "s2", 120.0), ("2", "s1", 50.0), ("3", "s1", 10.0),
         ("3", "s3", 15.0), ("3", "s2", 99.0)],
        "id string, scrape_id string, price float")
    got = rows(reports.listing_price_changes(df))
    assert got == [("1", 2, None, 120.0, None), ("3", 3, 10.0, 15.0, 5.0)]


def test_results_do_not_depend_on_partitioning(spark, nine):
    for build in (reports.amenity_prices, reports.price_review_counts, reports.property_review_scores):
        assert rows(build(nine)) == rows(build(nine.repartition(5)))
    counts = reports.amenity_prices(nine).agg(F.sum("number_of_listings")).first()[0]
    assert counts == nine.where("amenities IS NOT NULL AND price IS NOT NULL").count()
