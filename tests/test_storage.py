"""Stored reports, JSON exports and JSON layouts: round trips and replacement."""

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.plans import reports, storage, views
from roomscope.schemas import NESTED_COLUMNS
from roomscope.sources.listing_json import read_listing_json, write_listing_json, write_listing_sample
from roomscope.sources.store import current_path, read_report, write_report
from tests.conftest import data_root
from tests.oracle import assert_same, duck


def same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def odd(spark):
    return os.path.join(data_root(), "odd")


def test_store_replaces_for_readers(spark):
    root = tempfile.mkdtemp(prefix="store-")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([("x", 2.5, 3)], "name string, score double, n int")
    write_report(first, root, "query_3")
    write_report(second, root, "query_3")
    back = read_report(spark, root, "query_3")
    assert back.columns == ["name", "score", "n"]
    assert back.collect() == [("x", 2.5, 3)]


def test_read_of_unstored_name_fails(spark):
    assert current_path(spark, tempfile.mkdtemp(prefix="store-") + "/none") is None
    with pytest.raises(FileNotFoundError):
        read_report(spark, tempfile.mkdtemp(prefix="store-"), "none")


def test_store_and_read_report_gives_second(spark, odd):
    back = jobs.store_and_read_report(spark, odd)
    live = reports.property_review_scores(spark.read.parquet(f"{odd}/rental_listings.parquet"))
    assert back.schema == live.schema
    assert same_multiset(back, live)


def test_refresh_listing_reports_twice(spark, odd):
    first = {r["report"]: r["rows"] for r in jobs.refresh_listing_reports(spark, odd).collect()}
    second = {r["report"]: r["rows"] for r in jobs.refresh_listing_reports(spark, odd).collect()}
    assert first == second
    assert list(first) == [name for name, _ in storage.FLAT_REPORTS]
    root = jobs.store_root(spark, odd)
    listings = spark.read.parquet(f"{odd}/rental_listings.parquet")
    for name, build in storage.FLAT_REPORTS:
        assert same_multiset(storage.read_stored_report(spark, root, name), build(listings))
    assert same_multiset(storage.read_stored_report(spark, root, "query_1"), reports.city_prices(listings))


def test_report_totals_check_all_ok(spark, odd):
    rows = jobs.report_totals_check(spark, odd).collect()
    assert len(rows) == 8 and all(r["ok"] for r in rows)


def test_refresh_top_cities_round_trip(spark, odd):
    got = jobs.refresh_top_cities(spark, odd)
    assert_same(got, duck(odd), reports.TOP_CITIES_BY_PROPERTY_TYPE_SQL)
    stored = spark.read.parquet(current_path(spark, jobs.store_root(spark, odd) + "/top_cities_by_property_type"))
    assert dict(stored.dtypes)["top_cities"] == "string"


def test_encode_writes_explicit_nulls(spark):
    report = spark.createDataFrame(
        [("Loft", [("Oslo", 10.0), (None, None)])],
        "property_type string, top_cities array<struct<name:string,avg_price:double>>",
    )
    text = views.encode_top_cities(report).first()["top_cities"]
    assert text == '[{"name":"Oslo","avg_price":10.0},{"name":null,"avg_price":null}]'


def test_refresh_top_cities_missing_input_writes_nothing(spark):
    empty = tempfile.mkdtemp(prefix="tables-")
    with pytest.raises(AnalysisException):
        jobs.refresh_top_cities(spark, empty)
    assert current_path(spark, jobs.store_root(spark, empty) + "/top_cities_by_property_type") is None


def test_export_listing_json_round_trip(spark, odd):
    records = spark.read.parquet(f"{odd}/listing_records.parquet")
    target = tempfile.mkdtemp(prefix="export-")
    write_listing_json(records.limit(10), target)
    path = write_listing_json(records, target)
    back = read_listing_json(spark, path)
    assert same_multiset(back, records.select(*NESTED_COLUMNS))
    assert same_multiset(jobs.export_listing_json(spark, odd), records.select(*NESTED_COLUMNS))


def test_export_listing_sample_first_fifty(spark, odd):
    records = spark.read.parquet(f"{odd}/listing_records.parquet")
    back = jobs.export_listing_sample(spark, odd)
    want = records.orderBy("id").limit(50)
    assert back.count() == 50
    assert same_multiset(back, want.select(*NESTED_COLUMNS))
    path = write_listing_sample(records, tempfile.mkdtemp(prefix="sample-"), [F.col("id")], n=50)
    first_line = spark.read.text(path).first()["value"]
    assert first_line == "["


def test_three_layouts_read_alike(spark, odd):
    records = spark.read.parquet(f"{odd}/listing_records.parquet").select(*NESTED_COLUMNS)
    got = jobs.read_listing_json_layouts(spark, odd)
    for layout in ("array", "indented", "lines"):
        assert same_multiset(got.where(F.col("layout") == layout).drop("layout"), records)


def test_read_listing_json_missing_path_fails(spark):
    with pytest.raises(AnalysisException):
        read_listing_json(spark, tempfile.mkdtemp(prefix="json-") + "/missing")


def test_decode_inverts_encode(spark, odd):
    live = reports.top_cities_by_property_type(spark.read.parquet(f"{odd}/listing_records.parquet"))
    assert same_multiset(views.decode_top_cities(views.encode_top_cities(live)), live)


def test_small_arrays_round_trip(spark, odd):
    records = spark.read.parquet(f"{odd}/listing_records.parquet").select(*NESTED_COLUMNS)
    folder = tempfile.mkdtemp(prefix="arrays-")
    storage.write_json_arrays(records.repartition(3), f"{folder}/indented", indented=True, per_array=100)
    storage.write_json_arrays(records, f"{folder}/array", indented=False, per_array=7)
    assert same_multiset(read_listing_json(spark, f"{folder}/indented"), records)
    assert same_multiset(read_listing_json(spark, f"{folder}/array"), records)


def test_refresh_without_copy_gives_same_counts(spark, odd):
    listings = spark.read.parquet(f"{odd}/rental_listings.parquet")
    a = storage.refresh_listing_reports(listings, tempfile.mkdtemp(prefix="r1-")).collect()
    b = storage.refresh_listing_reports(listings, tempfile.mkdtemp(prefix="r2-"), materialize=False).collect()
    assert a == b
