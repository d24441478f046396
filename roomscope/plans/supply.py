"""What listings offer and how that changes: availability, versions, turnover, rates and currencies.

All reports read the flat scrape, take grouping keys exactly as stored and
keep NULL as a group.  Rows equal in (id, scrape_id) are copies.  Each
``*_SQL`` constant states the same report for DuckDB; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomscope.plans.reports import LATEST_SNAPSHOT_CTE, latest_listing_snapshot

AVAILABILITY = ["availability_30", "availability_60", "availability_90", "availability_365"]


def availability_by_city(listings: DataFrame) -> DataFrame:
    """Per city over the current listings: mean open days ahead and the share of listings on offer."""
    on_offer = F.when(F.col("has_availability") == "t", 1.0).otherwise(0.0)
    return latest_listing_snapshot(listings).groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"), *[F.avg(c).alias(c) for c in AVAILABILITY],
        F.avg(on_offer).alias("available_share"),
    )


AVAILABILITY_BY_CITY_SQL = "WITH" + LATEST_SNAPSHOT_CTE + """
SELECT city, count(*) AS listings, avg(availability_30) AS availability_30, avg(availability_60) AS availability_60,
       avg(availability_90) AS availability_90, avg(availability_365) AS availability_365,
       count(*) FILTER (has_availability = 't') / count(*) AS available_share
FROM latest GROUP BY city
"""


def review_recency(listings: DataFrame) -> DataFrame:
    """Current listings by calendar months since their last review and by number of reviews."""
    months = (F.year("last_scraped") - F.year("last_review")) * 12 + F.month("last_scraped") - F.month("last_review")
    reviews = F.col("number_of_reviews")
    band = F.when(reviews <= 0, "0").when(reviews < 10, "1-9").when(reviews < 100, "10-99").when(reviews >= 100, "100+")
    return latest_listing_snapshot(listings).groupBy(months.alias("months"), band.alias("review_band")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("review_scores_rating").alias("rated"),
        F.avg("review_scores_rating").alias("average_rating"),
    )


REVIEW_RECENCY_SQL = "WITH" + LATEST_SNAPSHOT_CTE + """
SELECT CAST(date_diff('month', date_trunc('month', last_review), date_trunc('month', last_scraped)) AS INTEGER) AS months,
       CASE WHEN number_of_reviews <= 0 THEN '0' WHEN number_of_reviews <= 9 THEN '1-9'
            WHEN number_of_reviews <= 99 THEN '10-99' WHEN number_of_reviews > 99 THEN '100+' END AS review_band,
       count(*) AS listings, count(review_scores_rating) AS rated,
       avg(CAST(review_scores_rating AS DOUBLE)) AS average_rating
FROM latest GROUP BY ALL
"""


#: A percentage from 0 to 100 as text, such as "97%" or "99.5%".
PERCENT = r"0*([0-9]{1,2}(\.[0-9]+)?|100(\.0+)?)%"


def percent_value(column: str) -> Column:
    """The number of a percentage; NULL for other text."""
    return F.when(F.col(column).rlike(rf"\A{PERCENT}\z"), F.regexp_replace(column, "%", "").try_cast("double"))


def host_response_rates(listings: DataFrame) -> DataFrame:
    """Mean response and acceptance rates per host and per city, and how many values are not percentages.

    Both scopes come from one scan: the rows are grouped by host and by city
    at once, and each map task sends one partial row per group.
    """
    kinds = {"response": "host_response_rate", "acceptance": "host_acceptance_rate"}
    rates = listings.select(
        "host_id", "city", *[percent_value(c).alias(k) for k, c in kinds.items()],
        *[(F.col(c).isNotNull() & percent_value(c).isNull()).cast("long").alias(f"bad_{k}") for k, c in kinds.items()])
    grouped = rates.groupingSets([["host_id"], ["city"]], "host_id", "city").agg(
        F.grouping("host_id").alias("by_city"), *[F.avg(k).alias(f"{k}_rate") for k in kinds],
        *[F.sum(f"bad_{k}").alias(f"bad_{k}_rates") for k in kinds])
    by_city = F.col("by_city") == 1
    return grouped.select(
        F.when(by_city, "city").otherwise("host").alias("scope"),
        F.when(by_city, F.col("city")).otherwise(F.col("host_id")).alias("name"),
        "response_rate", "acceptance_rate", "bad_response_rates", "bad_acceptance_rates",
    )


HOST_RESPONSE_RATES_SQL = rf"""
WITH rates AS (
  SELECT host_id, city, host_response_rate AS r, host_acceptance_rate AS a,
         CASE WHEN regexp_full_match(r, '{PERCENT}') THEN CAST(rtrim(r, '%') AS DOUBLE) END AS response,
         CASE WHEN regexp_full_match(a, '{PERCENT}') THEN CAST(rtrim(a, '%') AS DOUBLE) END AS acceptance
  FROM rental_listings
), named AS (
  SELECT 'host' AS scope, host_id AS name, * FROM rates UNION ALL SELECT 'city', city, * FROM rates
)
SELECT scope, name, avg(response) AS response_rate, avg(acceptance) AS acceptance_rate,
       count(*) FILTER (r IS NOT NULL AND response IS NULL) AS bad_response_rates,
       count(*) FILTER (a IS NOT NULL AND acceptance IS NULL) AS bad_acceptance_rates
FROM named GROUP BY scope, name
"""


def price_per_guest(listings: DataFrame) -> DataFrame:
    """Per property and room type: mean nightly price for each included and each accommodated guest."""
    def share(guests: str) -> Column:
        return F.avg(F.when(F.col(guests) >= 1, F.col("price").cast("double") / F.col(guests)))

    return listings.where(F.col("price").isNotNull()).groupBy("property_type", "room_type").agg(
        F.count(F.lit(1)).alias("listings"), share("guests_included").alias("price_per_included_guest"),
        share("accommodates").alias("price_per_accommodated_guest"),
    )


PRICE_PER_GUEST_SQL = """
SELECT property_type, room_type, count(*) AS listings,
       avg(CAST(price AS DOUBLE) / guests_included) FILTER (guests_included >= 1) AS price_per_included_guest,
       avg(CAST(price AS DOUBLE) / accommodates) FILTER (accommodates >= 1) AS price_per_accommodated_guest
FROM rental_listings WHERE price IS NOT NULL GROUP BY ALL
"""


def price_correlations(listings: DataFrame) -> DataFrame:
    """How price moves with reviews, bedrooms and rating, over all listings and per property type.

    A correlation is NULL with fewer than two usable rows or when one side never varies.
    """
    attributes = ["number_of_reviews", "bedrooms", "review_scores_rating"]
    figures = []
    for name in attributes:
        x, y = F.col("price").cast("double"), F.col(name).cast("double")
        both = (F.abs(x) < float("inf")) & (F.abs(y) < float("inf"))  # false for NaN, which sorts above infinity
        x, y = F.when(both, x), F.when(both, y)
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        figures.append(F.struct(
            F.lit(name).alias("attribute"), F.count(x).alias("listings"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation")))
    grouped = listings.groupingSets([["property_type"], []], "property_type").agg(
        F.grouping("property_type").alias("all"), F.array(*figures).alias("figures"))
    return grouped.select(
        F.when(F.col("all") == 1, "all").otherwise("type").alias("scope"), "property_type", F.inline("figures"))


PRICE_CORRELATIONS_SQL = """
WITH usable AS (
  SELECT property_type, CAST(price AS DOUBLE) AS x, attribute, y
  FROM rental_listings, LATERAL (VALUES
    ('number_of_reviews', CAST(number_of_reviews AS DOUBLE)), ('bedrooms', CAST(bedrooms AS DOUBLE)),
    ('review_scores_rating', CAST(review_scores_rating AS DOUBLE))) AS a(attribute, y)
), scoped AS (
  SELECT 'type' AS scope, * FROM usable UNION ALL SELECT 'all', NULL, x, attribute, y FROM usable
), kept AS (
  SELECT *, coalesce(isfinite(x) AND isfinite(y), false) AS ok FROM scoped
)
SELECT scope, property_type, attribute, count(*) FILTER (ok) AS listings,
       CASE WHEN min(x) FILTER (ok) < max(x) FILTER (ok) AND min(y) FILTER (ok) < max(y) FILTER (ok)
            THEN corr(x, y) FILTER (ok) END AS correlation
FROM kept GROUP BY ALL
"""

OFFER = ["price", "room_type", "accommodates", "minimum_nights", "cancellation_policy"]


def listing_history(listings: DataFrame) -> DataFrame:
    """One row per version of a listing's offer, with the scrapes where it began and where the next began.

    Copies are removed before rows are dealt by id, so each id brings at most
    one row per scrape to its task.
    """
    by_scrape = Window.partitionBy("id").orderBy("scrape_id")
    offer = F.struct(*OFFER)
    scrapes = listings.select("id", "scrape_id", *OFFER).distinct()
    versions = scrapes.withColumn("before", F.lag(offer).over(by_scrape)).where(~F.col("before").eqNullSafe(offer))
    return versions.select(
        "id", F.col("scrape_id").alias("valid_from"), F.lead("scrape_id").over(by_scrape).alias("valid_to"), *OFFER)


LISTING_HISTORY_SQL = """
WITH scrapes AS (
  SELECT DISTINCT id, scrape_id, price, room_type, accommodates, minimum_nights, cancellation_policy FROM rental_listings
), offers AS (
  SELECT *, {'a': price, 'b': room_type, 'c': accommodates, 'd': minimum_nights, 'e': cancellation_policy} AS offer FROM scrapes
), versions AS (
  SELECT * FROM offers
  QUALIFY lag(offer) OVER (PARTITION BY id ORDER BY scrape_id) IS DISTINCT FROM offer
)
SELECT id, scrape_id AS valid_from, lead(scrape_id) OVER (PARTITION BY id ORDER BY scrape_id) AS valid_to,
       price, room_type, accommodates, minimum_nights, cancellation_policy
FROM versions
"""


def listing_turnover(listings: DataFrame) -> DataFrame:
    """Per scrape and city: listings present, those never seen before and those never seen again."""
    own = Window.partitionBy("id")
    present = listings.select("id", "scrape_id", "city").distinct().select(
        "scrape_id", "city", (F.col("scrape_id") == F.min("scrape_id").over(own)).cast("long").alias("first"),
        (F.col("scrape_id") == F.max("scrape_id").over(own)).cast("long").alias("last"))
    return present.groupBy("scrape_id", "city").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("first").alias("first_seen"), F.sum("last").alias("last_seen"))


LISTING_TURNOVER_SQL = """
WITH present AS (SELECT DISTINCT id, scrape_id, city FROM rental_listings),
spans AS (SELECT id, min(scrape_id) AS first, max(scrape_id) AS last FROM rental_listings GROUP BY id)
SELECT scrape_id, city, count(*) AS listings, count(*) FILTER (scrape_id = first) AS first_seen,
       count(*) FILTER (scrape_id = last) AS last_seen
FROM present JOIN spans USING (id) GROUP BY ALL
"""


def scrape_column_profile(listings: DataFrame) -> DataFrame:
    """Per scrape and column: rows, NULLs, blank texts and about how many distinct values.

    Distinct values are estimated by sketches of 8 KB with a standard error
    of under 1 %, so one pass over the scrape profiles every column.
    """
    figures = []
    for field in listings.schema:
        if field.name != "scrape_id":
            value = F.col(f"`{field.name}`")
            text = isinstance(field.dataType, T.StringType)
            blank = F.count(F.when(F.trim(value) == "", 1)) if text else F.lit(0).cast("long")
            figures.append(F.struct(
                F.lit(field.name).alias("column_name"), F.count(F.lit(1)).alias("listings"),
                (F.count(F.lit(1)) - F.count(value)).alias("missing"), blank.alias("blank"),
                F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 13)).alias("distinct_values")))
    return listings.groupBy("scrape_id").agg(F.array(*figures).alias("figures")).select("scrape_id", F.inline("figures"))


def converted_city_prices(listings: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Mean nightly price per city in the common currency of ``rates``.

    A price is converted at its currency's latest rate up to the day it was
    scraped.  Prices are summed per city and day first, so what meets the
    rates grows with cities and days, not with listings.  Rates are looked up
    by one ordered pass over the days of each currency.
    """
    days = listings.where(F.col("price").isNotNull()).groupBy("country_code", "city", "last_scraped").agg(
        F.sum(F.col("price").cast("double")).alias("total"), F.count(F.lit(1)).alias("n"),
    ).join(currencies.select("country_code", "currency").distinct(), "country_code", "left")
    asked = days.select("currency", F.col("last_scraped").alias("day")).dropna().distinct()
    known = rates.select("currency", F.col("rate_date").alias("day"), "rate").distinct()
    so_far = Window.partitionBy("currency").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (
        asked.withColumn("rate", F.lit(None).cast("double")).withColumn("asked", F.lit(True))
        .unionByName(known.withColumn("asked", F.lit(False)))
        .withColumn("rate", F.last("rate", ignorenulls=True).over(so_far)).where("asked")
        .select("currency", F.col("day").alias("last_scraped"), "rate")
    )
    usable = F.col("rate").isNotNull()
    converted = F.sum(F.when(usable, F.col("n")).otherwise(0))
    return days.join(found, ["currency", "last_scraped"], "left").groupBy("country_code", "city").agg(
        F.try_divide(F.sum(F.col("total") * F.col("rate")), converted).alias("average_price"),
        converted.alias("converted"), F.sum(F.when(usable, 0).otherwise(F.col("n"))).alias("unconverted"))


CONVERTED_CITY_PRICES_SQL = """
WITH rates AS (SELECT DISTINCT currency, rate_date, rate FROM exchange_rates),
priced AS (
  SELECT l.country_code, l.city, CAST(l.price AS DOUBLE) AS price, l.last_scraped, c.currency
  FROM rental_listings l LEFT JOIN country_currencies c USING (country_code) WHERE l.price IS NOT NULL
), converted AS (
  SELECT p.*, r.rate FROM priced p
  ASOF LEFT JOIN rates r ON p.currency = r.currency AND p.last_scraped >= r.rate_date
)
SELECT country_code, city, avg(price * rate) AS average_price, count(rate) AS converted,
       count(*) - count(rate) AS unconverted
FROM converted GROUP BY ALL
"""
