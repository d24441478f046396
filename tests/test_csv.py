"""Typed CSV reading binds types by header name, whatever the column order or separator."""

import csv
import io
import os
import tempfile

import pytest

from roomscope.schemas import FLAT_HEADERS, FLAT_SCHEMA, column_name
from roomscope.sources.listing_csv import materialize_listings, read_listings_csv
from roomscope.sources.store import current_path

SAMPLE = {
    "ID": "17", "Scrape ID": "20250112043015", "Last Scraped": "2025-01-12", "City": "Oslo",
    "Zipcode": "00123", "Price": "129.5", "Bedrooms": "2", "Number of Reviews": "31",
    # Made-up description text with a quoted line break and doubled quotes.
    "Description": 'Bright "loft"\nnear the harbour; quiet',
    "Latitude": "59.91", "Host Since": "2019-03-04", "Calculated host listings count": "4",
}


def write_csv(headers, values, sep):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "listings.csv")
    buf = io.StringIO()
    w = csv.writer(buf, delimiter=sep, quotechar='"', doublequote=True, lineterminator="\n")
    w.writerow(headers)
    w.writerow([values.get(h, "") for h in headers])
    with open(path, "w", encoding="utf-8") as f:
        f.write(buf.getvalue())
    return path


@pytest.mark.parametrize("sep", [",", ";"])
def test_types_bind_by_header(spark, sep):
    headers = [h for h, _ in FLAT_HEADERS][::-1] + ["Extra Notes"]
    path = write_csv(headers, {**SAMPLE, "Extra Notes": "x"}, sep)
    df = read_listings_csv(spark, path, sep=sep)
    assert [f.name for f in df.schema.fields][:89] == [f.name for f in FLAT_SCHEMA.fields]
    assert df.schema.fields[:89] == FLAT_SCHEMA.fields
    assert df.columns[-1] == "extra_notes"
    row = df.first()
    assert row["zipcode"] == "00123"
    assert row["price"] == pytest.approx(129.5)
    assert row["bedrooms"] == 2 and row["number_of_reviews"] == 31
    assert row["description"] == 'Bright "loft"\nnear the harbour; quiet'
    assert str(row["last_scraped"]) == "2025-01-12"
    assert row["calculated_host_listings_count"] == 4
    assert row["summary"] is None


def test_missing_declared_header_fails(spark):
    headers = [h for h, _ in FLAT_HEADERS if h != "Price"]
    with pytest.raises(ValueError, match="price|Price"):
        read_listings_csv(spark, write_csv(headers, SAMPLE, ","))


def test_lenient_read_nulls_bad_values(spark):
    headers = [h for h, _ in FLAT_HEADERS]
    path = write_csv(headers, {**SAMPLE, "Price": "n/a", "Bedrooms": "two"}, ",")
    row = read_listings_csv(spark, path, strict=False).first()
    assert row["price"] is None and row["bedrooms"] is None


def test_materialize_writes_typed_parquet(spark):
    headers = [h for h, _ in FLAT_HEADERS]
    df = read_listings_csv(spark, write_csv(headers, SAMPLE, ","))
    target = tempfile.mkdtemp(prefix="typed-")
    back = materialize_listings(df, target)
    assert back.schema == df.schema
    assert current_path(spark, target) is not None
    assert back.first()["id"] == "17"


def test_column_names():
    assert column_name("Calendar last Scraped") == "calendar_last_scraped"
    assert column_name("XL Picture Url") == "xl_picture_url"
    assert len({column_name(h) for h, _ in FLAT_HEADERS}) == 89
