"""Schemas of the listing data the jobs receive."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Header and declared type of each of the 89 columns of a flat listing scrape,
# in file order.  Column names inside the library are derived by
# ``column_name`` (lower case, spaces to underscores).
FLAT_HEADERS: list[tuple[str, str]] = [
    ("ID", "string"),
    ("Listing Url", "string"),
    ("Scrape ID", "string"),
    ("Last Scraped", "date"),
    ("Name", "string"),
    ("Summary", "string"),
    ("Space", "string"),
    ("Description", "string"),
    ("Experiences Offered", "string"),
    ("Neighborhood Overview", "string"),
    ("Notes", "string"),
    ("Transit", "string"),
    ("Access", "string"),
    ("Interaction", "string"),
    ("House Rules", "string"),
    ("Thumbnail Url", "string"),
    ("Medium Url", "string"),
    ("Picture Url", "string"),
    ("XL Picture Url", "string"),
    ("Host ID", "string"),
    ("Host URL", "string"),
    ("Host Name", "string"),
    ("Host Since", "date"),
    ("Host Location", "string"),
    ("Host About", "string"),
    ("Host Response Time", "string"),
    ("Host Response Rate", "string"),
    ("Host Acceptance Rate", "string"),
    ("Host Thumbnail Url", "string"),
    ("Host Picture Url", "string"),
    ("Host Neighbourhood", "string"),
    ("Host Listings Count", "int"),
    ("Host Total Listings Count", "int"),
    ("Host Verifications", "string"),
    ("Street", "string"),
    ("Neighbourhood", "string"),
    ("Neighbourhood Cleansed", "string"),
    ("Neighbourhood Group Cleansed", "string"),
    ("City", "string"),
    ("State", "string"),
    ("Zipcode", "string"),
    ("Market", "string"),
    ("Smart Location", "string"),
    ("Country Code", "string"),
    ("Country", "string"),
    ("Latitude", "float"),
    ("Longitude", "float"),
    ("Property Type", "string"),
    ("Room Type", "string"),
    ("Accommodates", "int"),
    ("Bathrooms", "float"),
    ("Bedrooms", "int"),
    ("Beds", "int"),
    ("Bed Type", "string"),
    ("Amenities", "string"),
    ("Square Feet", "float"),
    ("Price", "float"),
    ("Weekly Price", "float"),
    ("Monthly Price", "float"),
    ("Security Deposit", "float"),
    ("Cleaning Fee", "float"),
    ("Guests Included", "int"),
    ("Extra People", "float"),
    ("Minimum Nights", "int"),
    ("Maximum Nights", "int"),
    ("Calendar Updated", "string"),
    ("Has Availability", "string"),
    ("Availability 30", "int"),
    ("Availability 60", "int"),
    ("Availability 90", "int"),
    ("Availability 365", "int"),
    ("Calendar last Scraped", "string"),
    ("Number of Reviews", "int"),
    ("First Review", "date"),
    ("Last Review", "date"),
    ("Review Scores Rating", "float"),
    ("Review Scores Accuracy", "float"),
    ("Review Scores Cleanliness", "float"),
    ("Review Scores Checkin", "float"),
    ("Review Scores Communication", "float"),
    ("Review Scores Location", "float"),
    ("Review Scores Value", "float"),
    ("License", "string"),
    ("Jurisdiction Names", "string"),
    ("Cancellation Policy", "string"),
    ("Calculated host listings count", "int"),
    ("Reviews per Month", "float"),
    ("Geolocation", "string"),
    ("Features", "string"),
]


def column_name(header: str) -> str:
    """Library name of a scrape header: lower case, runs of spaces to one underscore."""
    return re.sub(r"\s+", "_", header.strip()).lower()


_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "date": T.DateType(),
}

FLAT_SCHEMA = T.StructType(
    [T.StructField(column_name(h), _SPARK_TYPES[t], True) for h, t in FLAT_HEADERS]
)

HOST_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("response_rate", T.DoubleType()),
    ]
)
CITY_TYPE = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("country", T.StringType())]
)

# Nested listing record, as generated and as received in the feed.
NESTED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("host", HOST_TYPE),
        T.StructField("city", CITY_TYPE),
        T.StructField("price", T.DoubleType()),
        T.StructField("bedrooms", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("amenities", T.ArrayType(T.StringType())),
    ]
)
NESTED_COLUMNS = [f.name for f in NESTED_SCHEMA.fields]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRICE_BANDS_SCHEMA = T.StructType(
    [
        T.StructField("property_type", T.StringType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
    ]
)

TOP_CITIES_DDL = "array<struct<name:string,avg_price:double>>"
