"""Parameterised views over the reports, and their one-row headline figures.

A view takes a report, live or read back from storage, and returns a small
DataFrame: a slice in the report's order, or one row of headline figures.
Each slice re-sorts before it limits (stored files keep no row order), and
a sort followed by a limit is planned as a single top-k step.  Summaries are
one aggregate over the slice; ties go to the row first in the report's order
and an empty slice gives a count of 0 with NULL leaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.functions.text import join_head, place_label
from roomscope.operators.ranking import flag_column_max
from roomscope.operators.summary import Order, headline
from roomscope.schemas import TOP_CITIES_DDL

CITY_PRICES_ORDER = [Order("average_price", descending=True), Order("city")]
REVIEW_SCORES_ORDER = [Order("average_review_score", descending=True), Order("property_type")]
PRICE_BEDROOMS_ORDER = [
    Order("average_price", descending=True),
    Order("average_bedrooms", descending=True),
    Order("property_type"),
]
PRICE_REVIEW_ORDER = [Order("price", descending=True), Order("number_of_reviews", descending=True)]


def sort_columns(order: list[Order]):
    """Column sort expressions for an ``Order`` list."""
    out = []
    for o in order:
        c = F.col(o.column)
        if o.descending:
            out.append(c.desc_nulls_last() if o.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if o.nulls_last else c.asc_nulls_first())
    return out


def head_rows(report: DataFrame, order: list[Order], n: int) -> DataFrame:
    """The first ``n`` rows of a report in its order."""
    return report.orderBy(*sort_columns(order)).limit(n)


# --- price and review-count sample -------------------------------------------------


def report_sample_max_flags(price_reviews: DataFrame, n: int = 50) -> DataFrame:
    """First ``n`` rows of the price/review-count report with each column's maximum flagged."""
    sample = head_rows(price_reviews, PRICE_REVIEW_ORDER, n).select(
        "price", "number_of_reviews", "listings"
    )
    flagged = flag_column_max(sample, ["price", "number_of_reviews", "listings"])
    return flagged.select(
        "price", "number_of_reviews", "listings",
        F.col("max_price").alias("max_price"),
        F.col("max_number_of_reviews").alias("max_reviews"),
        F.col("max_listings").alias("max_listings"),
    ).orderBy(*sort_columns(PRICE_REVIEW_ORDER))


REPORT_SAMPLE_MAX_FLAGS_SQL = """
WITH r AS (
  SELECT price, number_of_reviews, count(*) AS listings
  FROM rental_listings
  WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL
  GROUP BY price, number_of_reviews
  ORDER BY price DESC, number_of_reviews DESC
  LIMIT 50
)
SELECT price, number_of_reviews, listings,
       price = max(price) OVER () AS max_price,
       number_of_reviews = max(number_of_reviews) OVER () AS max_reviews,
       listings = max(listings) OVER () AS max_listings
FROM r
ORDER BY price DESC, number_of_reviews DESC
"""

# --- city price views ---------------------------------------------------------------

_CITY_LEADERS = [
    ("city", "average_price", "top_price_city", "top_price"),
    ("city", "number_of_listings", "most_listings_city", "most_listings"),
]


def priciest_cities(city_prices: DataFrame, n: int = 7) -> DataFrame:
    """The ``n`` dearest cities, then rows with any missing value dropped (cut first)."""
    return head_rows(city_prices, CITY_PRICES_ORDER, n).dropna(how="any")


def priciest_cities_summary(priciest: DataFrame) -> DataFrame:
    """How many cities, the dearest and the one with most listings, with their values."""
    return headline(priciest, "cities", CITY_PRICES_ORDER, _CITY_LEADERS)


def compare_cities(city_prices: DataFrame, cities: list[str] | None = None) -> DataFrame:
    """Chosen cities of the city price report (exact names); by default its first five."""
    if cities is None:
        return head_rows(city_prices, CITY_PRICES_ORDER, 5)
    return city_prices.where(F.col("city").isin(list(cities))).orderBy(*sort_columns(CITY_PRICES_ORDER))


def compare_cities_summary(selection: DataFrame) -> DataFrame:
    """Headline figures over a city selection, as for the priciest cities."""
    return headline(selection, "cities", CITY_PRICES_ORDER, _CITY_LEADERS)


_CITY_PRICES_CTE = r"""
cp AS (
  SELECT city, avg(CAST(price AS DOUBLE)) AS average_price, count(*) AS number_of_listings
  FROM rental_listings
  WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL AND city IS NOT NULL
    AND regexp_full_match(city, '[A-Za-z \t\n\f\r]+')
  GROUP BY city
  HAVING count(*) >= 100
  ORDER BY average_price DESC, city ASC
  LIMIT 20
)"""

PRICIEST_CITIES_SQL = "WITH" + _CITY_PRICES_CTE + """
SELECT * FROM (SELECT * FROM cp ORDER BY average_price DESC, city ASC LIMIT 7)
WHERE city IS NOT NULL AND average_price IS NOT NULL AND number_of_listings IS NOT NULL
ORDER BY average_price DESC, city ASC
"""

_CITY_SUMMARY_SELECT = """
SELECT count(*) AS cities,
       arg_max(city, (average_price, -pos)) AS top_price_city, max(average_price) AS top_price,
       arg_max(city, (number_of_listings, -pos)) AS most_listings_city,
       max(number_of_listings) AS most_listings
FROM sel
"""

PRICIEST_CITIES_SUMMARY_SQL = "WITH" + _CITY_PRICES_CTE + """,
sel AS (
  SELECT *, row_number() OVER (ORDER BY average_price DESC, city ASC) AS pos
  FROM (SELECT * FROM cp ORDER BY average_price DESC, city ASC LIMIT 7)
  WHERE city IS NOT NULL AND average_price IS NOT NULL AND number_of_listings IS NOT NULL
)""" + _CITY_SUMMARY_SELECT

COMPARE_CITIES_SQL = "WITH" + _CITY_PRICES_CTE + """
SELECT * FROM cp ORDER BY average_price DESC, city ASC LIMIT 5
"""

COMPARE_CITIES_SUMMARY_SQL = "WITH" + _CITY_PRICES_CTE + """,
sel AS (
  SELECT *, row_number() OVER (ORDER BY average_price DESC, city ASC) AS pos
  FROM (SELECT * FROM cp ORDER BY average_price DESC, city ASC LIMIT 5)
)""" + _CITY_SUMMARY_SELECT

# --- review score views -------------------------------------------------------------


def review_score_matrix(review_scores: DataFrame, n: int = 41) -> DataFrame:
    """The ``n`` best-rated property types with their three scores."""
    return head_rows(review_scores, REVIEW_SCORES_ORDER, n)


def review_score_range(review_scores: DataFrame) -> DataFrame:
    """Lowest and highest mean rating across property types (bounds of the threshold control)."""
    return review_scores.agg(
        F.min("average_review_score").alias("min_score"), F.max("average_review_score").alias("max_score")
    )


def review_threshold(review_scores: DataFrame, threshold: float | None = None) -> DataFrame:
    """Property types rated at or above ``threshold``; by default the lowest rating present.

    The default keeps every type with a rating, which equals comparing with the
    minimum, without a second pass to find it.
    """
    score = F.col("average_review_score")
    kept = review_scores.where(score.isNotNull() if threshold is None else score >= F.lit(threshold))
    return kept.orderBy(*sort_columns(REVIEW_SCORES_ORDER))


def review_threshold_summary(kept: DataFrame) -> DataFrame:
    """Type count and the leaders in rating, cleanliness and location, with their values."""
    return headline(
        kept,
        "types",
        REVIEW_SCORES_ORDER,
        [
            ("property_type", "average_review_score", "top_rating_type", "top_rating"),
            ("property_type", "average_cleanliness_score", "top_cleanliness_type", "top_cleanliness"),
            ("property_type", "average_location_score", "top_location_type", "top_location"),
        ],
    )


_REVIEW_SCORES_CTE = """
rs AS (
  SELECT property_type,
         avg(CAST(review_scores_rating AS DOUBLE)) AS average_review_score,
         avg(CAST(review_scores_cleanliness AS DOUBLE)) * 10 AS average_cleanliness_score,
         avg(CAST(review_scores_location AS DOUBLE)) * 10 AS average_location_score
  FROM rental_listings
  WHERE review_scores_rating IS NOT NULL
  GROUP BY property_type
)"""

REVIEW_SCORE_MATRIX_SQL = "WITH" + _REVIEW_SCORES_CTE + """
SELECT * FROM rs ORDER BY average_review_score DESC, property_type ASC NULLS LAST LIMIT 41
"""

REVIEW_SCORE_RANGE_SQL = "WITH" + _REVIEW_SCORES_CTE + """
SELECT min(average_review_score) AS min_score, max(average_review_score) AS max_score FROM rs
"""

REVIEW_THRESHOLD_SQL = "WITH" + _REVIEW_SCORES_CTE + """
SELECT * FROM rs WHERE average_review_score >= 90
ORDER BY average_review_score DESC, property_type ASC NULLS LAST
"""

REVIEW_THRESHOLD_SUMMARY_SQL = "WITH" + _REVIEW_SCORES_CTE + """,
sel AS (
  SELECT *, row_number() OVER (ORDER BY average_review_score DESC, property_type ASC NULLS LAST) AS pos
  FROM rs WHERE average_review_score >= 90
)
SELECT count(*) AS types,
       arg_max(property_type, (average_review_score, -pos)) FILTER (WHERE average_review_score IS NOT NULL)
         AS top_rating_type,
       max(average_review_score) AS top_rating,
       arg_max(property_type, (average_cleanliness_score, -pos)) FILTER (WHERE average_cleanliness_score IS NOT NULL)
         AS top_cleanliness_type,
       max(average_cleanliness_score) AS top_cleanliness,
       arg_max(property_type, (average_location_score, -pos)) FILTER (WHERE average_location_score IS NOT NULL)
         AS top_location_type,
       max(average_location_score) AS top_location
FROM sel
"""

# --- neighbourhood view -------------------------------------------------------------


def top_neighbourhoods(neighbourhood_reviews: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` named neighbourhoods with the most reviews (the NULL name is dropped first)."""
    named = neighbourhood_reviews.where(F.col("neighbourhood").isNotNull())
    return named.orderBy(F.col("total_reviews").desc(), F.col("neighbourhood").asc()).limit(n)


TOP_NEIGHBOURHOODS_SQL = """
SELECT neighbourhood, CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
       avg(CAST(review_scores_rating AS DOUBLE)) AS average_review_score
FROM rental_listings
WHERE number_of_reviews IS NOT NULL AND neighbourhood IS NOT NULL
GROUP BY neighbourhood
ORDER BY total_reviews DESC, neighbourhood ASC
LIMIT 20
"""

# --- price and bedrooms views -------------------------------------------------------


def price_vs_bedrooms(price_bedrooms: DataFrame, max_bedrooms: float = 10) -> DataFrame:
    """Property types whose mean bedroom count is at most ``max_bedrooms`` (NULL means dropped)."""
    kept = price_bedrooms.where(F.col("average_bedrooms") <= F.lit(max_bedrooms))
    return kept.orderBy(*sort_columns(PRICE_BEDROOMS_ORDER))


def price_vs_bedrooms_summary(kept: DataFrame) -> DataFrame:
    """Type count, the dearest type and the type with most bedrooms, with their values."""
    return headline(
        kept,
        "types",
        PRICE_BEDROOMS_ORDER,
        [
            ("property_type", "average_price", "top_price_type", "top_price"),
            ("property_type", "average_bedrooms", "most_bedrooms_type", "most_bedrooms"),
        ],
    )


_PRICE_BEDROOMS_CTE = """
pb AS (
  SELECT property_type, avg(CAST(price AS DOUBLE)) AS average_price,
         avg(CAST(bedrooms AS DOUBLE)) AS average_bedrooms
  FROM rental_listings
  WHERE price IS NOT NULL
  GROUP BY property_type
)"""

PRICE_VS_BEDROOMS_SQL = "WITH" + _PRICE_BEDROOMS_CTE + """
SELECT * FROM pb WHERE average_bedrooms <= 10
ORDER BY average_price DESC, average_bedrooms DESC NULLS LAST, property_type ASC NULLS LAST
"""

PRICE_VS_BEDROOMS_SUMMARY_SQL = "WITH" + _PRICE_BEDROOMS_CTE + """,
sel AS (
  SELECT *, row_number() OVER (
      ORDER BY average_price DESC, average_bedrooms DESC NULLS LAST, property_type ASC NULLS LAST) AS pos
  FROM pb WHERE average_bedrooms <= 10
)
SELECT count(*) AS types,
       arg_max(property_type, (average_price, -pos)) AS top_price_type, max(average_price) AS top_price,
       arg_max(property_type, (average_bedrooms, -pos)) AS most_bedrooms_type,
       max(average_bedrooms) AS most_bedrooms
FROM sel
"""

# --- top cities views ---------------------------------------------------------------


def encode_top_cities(report: DataFrame) -> DataFrame:
    """The top-cities report with its city list as JSON text, NULL values written as null."""
    return report.select(
        "property_type", F.to_json("top_cities", {"ignoreNullFields": "false"}).alias("top_cities")
    )


def decode_top_cities(stored: DataFrame) -> DataFrame:
    """Inverse of ``encode_top_cities``: JSON text back to an array of (name, avg_price)."""
    return stored.select("property_type", F.from_json("top_cities", TOP_CITIES_DDL).alias("top_cities"))


def property_type_choices(top_cities: DataFrame) -> DataFrame:
    """The property types offered by the top-cities view, NULL included, as stored."""
    return top_cities.select("property_type").distinct().orderBy(F.col("property_type").asc_nulls_last())


def top_cities_for_type(top_cities: DataFrame, property_type: str | None = None) -> DataFrame:
    """One property type's top cities as (property_type, name, avg_price) rows, in stored order.

    By default the smallest non-NULL type by code point, chosen inside the plan
    by a one-row aggregate joined back (a broadcast of exactly one row).
    """
    if property_type is None:
        first = top_cities.where(F.col("property_type").isNotNull()).agg(
            F.min("property_type").alias("property_type")
        )
        chosen = top_cities.join(F.broadcast(first), "property_type", "left_semi")
    else:
        chosen = top_cities.where(F.col("property_type") == F.lit(property_type))
    return chosen.select("property_type", F.posexplode("top_cities").alias("pos", "city")).select(
        "property_type", F.col("city.name").alias("name"), F.col("city.avg_price").alias("avg_price")
    )


# --- nested listing preview ---------------------------------------------------------


def listing_preview(records: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records by id: name, place, price, type, bedrooms, host and three amenities."""
    first = records.orderBy(F.col("id").asc()).limit(n)
    return first.select(
        "id",
        "name",
        place_label(F.col("city")).alias("place"),
        "price",
        "property_type",
        "bedrooms",
        F.col("host.name").alias("host_name"),
        join_head(F.col("amenities")).alias("amenities_head"),
    ).orderBy("id")


LISTING_PREVIEW_SQL = """
SELECT id, name, city.name || ', ' || city.country AS place, price, property_type, bedrooms,
       host.name AS host_name, array_to_string(amenities[1:3], ', ') AS amenities_head
FROM listing_records
ORDER BY id
LIMIT 5
"""


PROPERTY_TYPE_CHOICES_SQL = """
SELECT DISTINCT property_type FROM listing_records ORDER BY property_type NULLS LAST
"""

TOP_CITIES_FOR_TYPE_SQL = """
WITH groups AS (
  SELECT city.name AS name, property_type, avg(CAST(price AS DOUBLE)) AS avg_price
  FROM listing_records
  WHERE property_type = (SELECT min(property_type) FROM listing_records)
  GROUP BY city.name, property_type
), ranked AS (
  SELECT *, dense_rank() OVER (ORDER BY avg_price DESC NULLS LAST) AS rk FROM groups
)
SELECT property_type, name, avg_price FROM ranked WHERE rk <= 5
ORDER BY rk, name NULLS LAST
"""
