"""The flat scrapes as a typed table: rates, lists, flags, dates and positions parsed once from their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_items
from roomscope.plans.supply import PERCENT, percent_value

LISTS = ["host_verifications", "amenities", "features"]
#: A real number without exponent, such as "-0.1276".
SIGNED_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
POSITION = rf"({SIGNED_DECIMAL}) *, *({SIGNED_DECIMAL})"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPED_COLUMNS = [
    "id", "scrape_id", "host_response_rate", "host_acceptance_rate", "host_verifications", "has_availability",
    "calendar_last_scraped", "latitude", "longitude", "amenities", "features", "unparsed",
]


def _coordinate(part: int, limit: int) -> Column:
    """Latitude (part 1) or longitude (part 2) of ``geolocation``, if it is within ``limit`` degrees."""
    degrees = F.regexp_extract("geolocation", rf"\A{POSITION}\z", part).try_cast("double")
    return F.when(F.abs(degrees) <= limit, degrees)


def typed_listings(listings: DataFrame) -> DataFrame:
    """Every column of the scrape, one row per (id, scrape_id), with text parsed into values.

    Text that doesn't parse becomes NULL and ``unparsed`` names its column, so
    a bad value never loses a row.  ``latitude`` and ``longitude`` are those of
    ``geolocation``; columns of these names that the scrape has itself stay as
    ``scraped_latitude`` and ``scraped_longitude``.
    """
    latitude, longitude = _coordinate(1, 90), _coordinate(2, 180)
    located = latitude.isNotNull() & longitude.isNotNull()
    values = {
        "calendar_last_scraped": F.when(
            F.col("calendar_last_scraped").rlike(rf"\A{ISO_DATE}\z"), F.col("calendar_last_scraped").try_cast("date")),
        "has_availability": F.when(F.col("has_availability") == "t", True).when(F.col("has_availability") == "f", False),
        "host_acceptance_rate": percent_value("host_acceptance_rate"),
        "host_response_rate": percent_value("host_response_rate"),
    }
    readable = {**{name: value.isNotNull() for name, value in values.items()}, "geolocation": located}
    unparsed = F.array_compact(F.array(*[
        F.when(F.col(name).isNotNull() & ~readable[name], F.lit(name)) for name in sorted(readable)]))
    lists = {name: F.array_distinct(amenity_items(F.col(name))) for name in LISTS}
    scraped = [F.col(name).alias(f"scraped_{name}") for name in ("latitude", "longitude") if name in listings.columns]
    parsed = {**values, **lists, "latitude": F.when(located, latitude), "longitude": F.when(located, longitude), "unparsed": unparsed}
    others = [name for name in listings.columns if name not in TYPED_COLUMNS]
    return listings.dropDuplicates(["id", "scrape_id"]).select(
        *[parsed[name].alias(name) if name in parsed else name for name in TYPED_COLUMNS], *scraped, *others)


TYPED_LISTINGS_SQL = rf"""
WITH seen AS (
  SELECT DISTINCT id, scrape_id, host_response_rate AS response, host_acceptance_rate AS acceptance, host_verifications,
         has_availability AS available, calendar_last_scraped AS scraped, geolocation, amenities, features
  FROM rental_listings
), parts AS (
  SELECT *, CASE WHEN regexp_full_match(geolocation, '{POSITION}')
                 THEN list_transform(string_split(geolocation, ','), lambda x: CAST(trim(x) AS DOUBLE)) END AS degrees
  FROM seen
), parsed AS (
  SELECT id, scrape_id,
         CASE WHEN regexp_full_match(response, '{PERCENT}') THEN CAST(rtrim(response, '%') AS DOUBLE) END AS host_response_rate,
         CASE WHEN regexp_full_match(acceptance, '{PERCENT}') THEN CAST(rtrim(acceptance, '%') AS DOUBLE) END AS host_acceptance_rate,
         CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS has_availability,
         CASE WHEN regexp_full_match(scraped, '{ISO_DATE}') THEN TRY_CAST(scraped AS DATE) END AS calendar_last_scraped,
         CASE WHEN abs(degrees[1]) <= 90 AND abs(degrees[2]) <= 180 THEN degrees END AS place,
         response, acceptance, available, scraped, geolocation, host_verifications, amenities, features
  FROM parts
), items AS (
  SELECT id, scrape_id, name, list(item ORDER BY nth) AS found
  FROM (
    SELECT id, scrape_id, name, item, min(nth) AS nth
    FROM (
      SELECT id, scrape_id, name, trim(unnest(string_split(value, ','))) AS item, generate_subscripts(string_split(value, ','), 1) AS nth
      FROM (SELECT id, scrape_id, unnest(['host_verifications', 'amenities', 'features']) AS name,
                   unnest([host_verifications, amenities, features]) AS value FROM seen)
    )
    WHERE item <> '' GROUP BY ALL
  )
  GROUP BY id, scrape_id, name
), lists AS (
  SELECT id, scrape_id, any_value(found) FILTER (name = 'host_verifications') AS verifications,
         any_value(found) FILTER (name = 'amenities') AS offered, any_value(found) FILTER (name = 'features') AS marked
  FROM items GROUP BY id, scrape_id
)
SELECT p.id, p.scrape_id, host_response_rate, host_acceptance_rate,
       CASE WHEN host_verifications IS NOT NULL THEN coalesce(verifications, []) END AS host_verifications,
       has_availability, calendar_last_scraped, place[1] AS latitude, place[2] AS longitude,
       CASE WHEN amenities IS NOT NULL THEN coalesce(offered, []) END AS amenities,
       CASE WHEN features IS NOT NULL THEN coalesce(marked, []) END AS features,
       list_filter([
         CASE WHEN scraped IS NOT NULL AND calendar_last_scraped IS NULL THEN 'calendar_last_scraped' END,
         CASE WHEN geolocation IS NOT NULL AND place IS NULL THEN 'geolocation' END,
         CASE WHEN available IS NOT NULL AND has_availability IS NULL THEN 'has_availability' END,
         CASE WHEN acceptance IS NOT NULL AND host_acceptance_rate IS NULL THEN 'host_acceptance_rate' END,
         CASE WHEN response IS NOT NULL AND host_response_rate IS NULL THEN 'host_response_rate' END
       ], lambda x: x IS NOT NULL) AS unparsed
FROM parsed p LEFT JOIN lists l ON p.id = l.id AND p.scrape_id = l.scrape_id
"""
