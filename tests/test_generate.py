"""Synthetic listings: repeatable draws, generator domains, the size target and the domain check."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roomscope import jobs
from roomscope.plans import generate
from roomscope.schemas import NESTED_SCHEMA
from roomscope.sources.store import current_path
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def bands(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.01", "price_bands.parquet"))


def same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_schema_and_no_nulls(spark, bands):
    df = generate.generate_listings(spark, bands, 300, seed=3)
    assert df.schema.simpleString() == NESTED_SCHEMA.simpleString()
    assert df.count() == 300
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    assert all(v == 0 for v in nulls)


def test_same_rows_however_split(spark, bands):
    whole = generate.generate_listings(spark, bands, 400, seed=11)
    parts = generate.generate_listings(spark, bands, 150, seed=11).unionByName(
        generate.generate_listings(spark, bands, 250, seed=11, start=150))
    assert same_multiset(whole, parts)
    assert same_multiset(whole, whole.repartition(7))
    other = generate.generate_listings(spark, bands, 400, seed=12)
    assert whole.select("id").intersect(other.select("id")).isEmpty()


def test_generated_rows_pass_domain_check(spark, bands):
    df = generate.generate_listings(spark, bands, 2000, seed=5)
    rows = generate.listing_domain_check(generate.domain_failures(df, bands)).collect()
    assert {r["rule"]: r["failing"] for r in rows} == {r: 0 for r in generate.DOMAIN_RULES}
    assert df.select("id").distinct().count() == 2000
    assert df.select("host.id").distinct().count() == 2000


def test_rough_uniformity(spark, bands):
    df = generate.generate_listings(spark, bands, 6000, seed=9)
    for col, values in [("property_type", [r[0] for r in bands.select("property_type").collect()]), ("room_type", generate.ROOM_TYPES),
                        ("bedrooms", [1, 2, 3, 4, 5])]:
        counts = {r[0]: r[1] for r in df.groupBy(col).count().collect()}
        assert set(counts) == set(values)
        expected = 6000 / len(values)
        assert all(abs(c - expected) < 0.15 * expected for c in counts.values())
    sizes = {r[0]: r[1] for r in df.groupBy(F.size("amenities")).count().collect()}
    assert set(sizes) == set(range(3, 9))
    first = {r[0]: r[1] for r in df.groupBy(F.col("amenities")[0]).count().collect()}
    assert set(first) == set(generate.AMENITIES)


def test_prices_keyed_by_id(spark, bands):
    records = spark.createDataFrame(
        [("a", "Villa"), ("b", "Loft"), ("c", "Castle"), ("d", None), ("a", "Villa")],
        "id string, property_type string",
    )
    prices = {r["id"]: r["price"] for r in generate.generate_prices(records, bands, 42).collect()}
    assert prices["c"] is None and prices["d"] is None
    alone = generate.generate_prices(records.where("id = 'b'"), bands, 42).first()["price"]
    assert alone == prices["b"]
    assert 0.72 * 300 <= prices["a"] <= 1.32 * 1500
    assert 0.72 * 80 <= prices["b"] <= 1.32 * 400


def test_amenities_keyed_by_id(spark):
    records = spark.createDataFrame([("a",), ("b",), ("a",)], "id string")
    got = {r["id"]: r["amenities"] for r in generate.generate_amenities(records, 1).collect()}
    assert len(got) == 2
    for items in got.values():
        assert 3 <= len(items) <= 8 and len(set(items)) == len(items) and set(items) <= set(generate.AMENITIES)
    again = generate.generate_amenities(records.where("id = 'a'"), 1).first()["amenities"]
    assert again == got["a"]


def test_files_reach_target_with_fewest_batches(spark, bands):
    root = tempfile.mkdtemp(prefix="gen-")
    target, batch = 60_000, 100
    out = {r["dataset"]: r for r in generate.generate_listing_files(
        spark, bands, f"{root}/full", f"{root}/sample", seed=4, target_bytes=target, batch=batch,
        preview=False).collect()}
    full = out["full"]
    assert full["records"] % batch == 0 and full["bytes"] >= target
    listings = generate.generate_listings(spark, bands, full["records"], seed=4)
    sizes = listings.agg(F.sum(generate.record_json_bytes())).first()[0]
    assert sizes == full["bytes"]
    last = generate.generate_listings(spark, bands, batch, seed=4, start=full["records"] - batch)
    assert full["bytes"] - last.agg(F.sum(generate.record_json_bytes())).first()[0] < target
    full_path = current_path(spark, f"{root}/full").removeprefix("file:")
    written = sum(os.path.getsize(p) for p in glob.glob(full_path + "/part-*"))
    assert written == full["bytes"]
    assert out["sample"]["records"] == 50


def test_domain_check_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root(), folder)
        assert_same(jobs.listing_domain_check(spark, tables_dir), duck(tables_dir),
                    generate.LISTING_DOMAIN_CHECK_SQL)


@pytest.mark.parametrize("block", [1, 2, 3])
def test_target_search_across_blocks(spark, bands, monkeypatch, block):
    monkeypatch.setattr(generate, "BLOCK", block)
    batch, target = 20, 31_000
    batches, total = generate.batches_to_target(spark, bands, 6, target, batch)
    sizes = [
        generate.generate_listings(spark, bands, batch, 6, start=i * batch).agg(
            F.sum(generate.record_json_bytes())).first()[0]
        for i in range(batches)
    ]
    assert sum(sizes) == total and total >= target and total - sizes[-1] < target
