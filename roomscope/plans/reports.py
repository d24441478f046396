"""Listing reports: prices, amenities, review scores, neighbourhoods and top cities.

Every report is one lazy aggregation over the listings.  Grouping keys are
taken exactly as stored (no trimming or case folding) and NULL is a group
wherever a report keeps it.  Aggregations run partially on each map task
before the shuffle, so a city or property type holding a large share of the
rows costs no more than any other key.  Each report ends with its stated
order, with the group key as the last tie-breaker.

Each ``*_SQL`` constant states the same report over tables registered under
their names; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_items, amenity_set_key, is_plain_city_name
from roomscope.operators.latest import latest_per_key
from roomscope.operators.ranking import collect_ordered, dense_rank_top

# ---------------------------------------------------------------------------
# city_prices


def city_price_rows(listings: DataFrame) -> DataFrame:
    """Rows the city price report may use: priced, reviewed, with a plain ASCII city name."""
    return listings.where(
        F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull() & is_plain_city_name(F.col("city"))
    )


def city_prices(listings: DataFrame, min_listings: int = 100, limit: int = 20) -> DataFrame:
    """The ``limit`` dearest cities among those with at least ``min_listings`` usable rows.

    The windowed "average over each row, then DISTINCT" form is written as one
    grouped aggregate: each output depends only on its city.
    """
    per_city = city_price_rows(listings).groupBy("city").agg(
        F.avg("price").alias("average_price"), F.count(F.lit(1)).alias("number_of_listings")
    )
    return (
        per_city.where(F.col("number_of_listings") >= min_listings)
        .orderBy(F.col("average_price").desc(), F.col("city").asc())
        .limit(limit)
    )


CITY_PRICES_SQL = r"""
SELECT city, avg(CAST(price AS DOUBLE)) AS average_price, count(*) AS number_of_listings
FROM rental_listings
WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL AND city IS NOT NULL
  AND regexp_full_match(city, '[A-Za-z \t\n\f\r]+')
GROUP BY city
HAVING count(*) >= 100
ORDER BY average_price DESC, city ASC
LIMIT 20
"""


def city_prices_by_scrape(listings: DataFrame, min_listings: int = 100, limit: int = 20) -> DataFrame:
    """The city price report computed separately within each scrape run."""
    per_city = city_price_rows(listings).groupBy("scrape_id", "city").agg(
        F.avg("price").alias("average_price"), F.count(F.lit(1)).alias("number_of_listings")
    )
    w = Window.partitionBy("scrape_id").orderBy(F.col("average_price").desc(), F.col("city").asc())
    kept = (
        per_city.where(F.col("number_of_listings") >= min_listings)
        .withColumn("_pos", F.row_number().over(w))
        .where(F.col("_pos") <= limit)
        .drop("_pos")
    )
    return kept.orderBy("scrape_id", F.col("average_price").desc(), "city")


CITY_PRICES_BY_SCRAPE_SQL = r"""
WITH per_city AS (
  SELECT scrape_id, city, avg(CAST(price AS DOUBLE)) AS average_price, count(*) AS number_of_listings
  FROM rental_listings
  WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL AND city IS NOT NULL
    AND regexp_full_match(city, '[A-Za-z \t\n\f\r]+')
  GROUP BY scrape_id, city
  HAVING count(*) >= 100
)
SELECT scrape_id, city, average_price, number_of_listings
FROM per_city
QUALIFY row_number() OVER (PARTITION BY scrape_id ORDER BY average_price DESC, city ASC) <= 20
ORDER BY scrape_id, average_price DESC, city
"""


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """The current listings: one row per id, taken from its greatest scrape_id.

    Rows equal in (id, scrape_id) are copies, so the pick is unique in value.
    """
    return latest_per_key(listings, ["id"], [F.col("scrape_id").desc()])


LATEST_SNAPSHOT_CTE = """
latest AS (
  SELECT * FROM rental_listings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1
)"""


def current_city_prices(listings: DataFrame, min_listings: int = 100, limit: int = 20) -> DataFrame:
    """The city price report over the current listings: each listing once, in its latest scrape."""
    return city_prices(latest_listing_snapshot(listings), min_listings, limit)


CURRENT_CITY_PRICES_SQL = (
    "WITH" + LATEST_SNAPSHOT_CTE + r"""
SELECT city, avg(CAST(price AS DOUBLE)) AS average_price, count(*) AS number_of_listings
FROM latest
WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL AND city IS NOT NULL
  AND regexp_full_match(city, '[A-Za-z \t\n\f\r]+')
GROUP BY city
HAVING count(*) >= 100
ORDER BY average_price DESC, city ASC
LIMIT 20
"""
)


def city_name_audit(listings: DataFrame) -> DataFrame:
    """Per raw city value of priced, reviewed rows: its row count and whether its name passes."""
    rows = listings.where(F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull())
    return (
        rows.groupBy("city").agg(F.count(F.lit(1)).alias("listings"))
        .select("city", "listings", is_plain_city_name(F.col("city")).alias("passes"))
        .orderBy(F.col("listings").desc(), F.col("city").asc_nulls_last())
    )


CITY_NAME_AUDIT_SQL = r"""
SELECT city, count(*) AS listings,
       coalesce(regexp_full_match(city, '[A-Za-z \t\n\f\r]+'), false) AS passes
FROM rental_listings
WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL
GROUP BY city
ORDER BY listings DESC, city ASC NULLS LAST
"""

# ---------------------------------------------------------------------------
# amenity reports


def amenity_prices(listings: DataFrame) -> DataFrame:
    """Count and mean price per whole amenities string, most common first; nothing is split."""
    return (
        listings.where(F.col("amenities").isNotNull() & F.col("price").isNotNull())
        .groupBy("amenities")
        .agg(F.count(F.lit(1)).alias("number_of_listings"), F.avg("price").alias("average_price"))
        .orderBy(F.col("number_of_listings").desc(), F.col("amenities").asc())
    )


AMENITY_PRICES_SQL = """
SELECT amenities, count(*) AS number_of_listings, avg(CAST(price AS DOUBLE)) AS average_price
FROM rental_listings
WHERE amenities IS NOT NULL AND price IS NOT NULL
GROUP BY amenities
ORDER BY number_of_listings DESC, amenities ASC
"""


def amenity_item_prices(listings: DataFrame) -> DataFrame:
    """Count and mean price of listings offering each single amenity.

    Items are split at commas, trimmed of spaces and de-duplicated within a
    row before the explode, so a listing counts once per item it offers.
    """
    items = listings.where(F.col("amenities").isNotNull() & F.col("price").isNotNull()).select(
        F.explode(F.array_distinct(amenity_items(F.col("amenities")))).alias("amenity"), "price"
    )
    return (
        items.groupBy("amenity")
        .agg(F.count(F.lit(1)).alias("number_of_listings"), F.avg("price").alias("average_price"))
        .orderBy(F.col("number_of_listings").desc(), F.col("amenity").asc())
    )


AMENITY_ITEM_PRICES_SQL = """
WITH rows AS (
  SELECT list_distinct(list_filter(list_transform(string_split(amenities, ','), lambda x: trim(x)), lambda x: x <> '')) AS items,
         price
  FROM rental_listings
  WHERE amenities IS NOT NULL AND price IS NOT NULL
), items AS (
  SELECT unnest(items) AS amenity, price FROM rows
)
SELECT amenity, count(*) AS number_of_listings, avg(CAST(price AS DOUBLE)) AS average_price
FROM items
GROUP BY amenity
ORDER BY number_of_listings DESC, amenity ASC
"""


def amenity_set_prices(listings: DataFrame) -> DataFrame:
    """Count and mean price per amenity set: order, spacing and repeats do not split a group."""
    return (
        listings.where(F.col("amenities").isNotNull() & F.col("price").isNotNull())
        .select(amenity_set_key(F.col("amenities")).alias("amenity_set"), "price")
        .groupBy("amenity_set")
        .agg(F.count(F.lit(1)).alias("number_of_listings"), F.avg("price").alias("average_price"))
        .orderBy(F.col("number_of_listings").desc(), F.col("amenity_set").asc())
    )


AMENITY_SET_PRICES_SQL = """
WITH rows AS (
  SELECT array_to_string(list_sort(list_distinct(list_filter(
           list_transform(string_split(amenities, ','), lambda x: trim(x)), lambda x: x <> ''))), ',') AS amenity_set,
         price
  FROM rental_listings
  WHERE amenities IS NOT NULL AND price IS NOT NULL
)
SELECT amenity_set, count(*) AS number_of_listings, avg(CAST(price AS DOUBLE)) AS average_price
FROM rows
GROUP BY amenity_set
ORDER BY number_of_listings DESC, amenity_set ASC
"""

# ---------------------------------------------------------------------------
# review and property reports


def property_review_scores(listings: DataFrame) -> DataFrame:
    """Mean rating and 10x the mean cleanliness and location scores per property type.

    Only rated rows count; the scaling follows the averaging.
    """
    return (
        listings.where(F.col("review_scores_rating").isNotNull())
        .groupBy("property_type")
        .agg(
            F.avg("review_scores_rating").alias("average_review_score"),
            (F.avg("review_scores_cleanliness") * 10).alias("average_cleanliness_score"),
            (F.avg("review_scores_location") * 10).alias("average_location_score"),
        )
        .orderBy(F.col("average_review_score").desc(), F.col("property_type").asc_nulls_last())
    )


PROPERTY_REVIEW_SCORES_SQL = """
SELECT property_type,
       avg(CAST(review_scores_rating AS DOUBLE)) AS average_review_score,
       avg(CAST(review_scores_cleanliness AS DOUBLE)) * 10 AS average_cleanliness_score,
       avg(CAST(review_scores_location AS DOUBLE)) * 10 AS average_location_score
FROM rental_listings
WHERE review_scores_rating IS NOT NULL
GROUP BY property_type
ORDER BY average_review_score DESC, property_type ASC NULLS LAST
"""


def neighbourhood_reviews(listings: DataFrame) -> DataFrame:
    """Total reviews and unweighted mean rating per neighbourhood name (NULL is a group)."""
    return (
        listings.where(F.col("number_of_reviews").isNotNull())
        .groupBy("neighbourhood")
        .agg(
            F.sum("number_of_reviews").cast("long").alias("total_reviews"),
            F.avg("review_scores_rating").alias("average_review_score"),
        )
        .orderBy(F.col("total_reviews").desc(), F.col("neighbourhood").asc_nulls_last())
    )


NEIGHBOURHOOD_REVIEWS_SQL = """
SELECT neighbourhood, CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
       avg(CAST(review_scores_rating AS DOUBLE)) AS average_review_score
FROM rental_listings
WHERE number_of_reviews IS NOT NULL
GROUP BY neighbourhood
ORDER BY total_reviews DESC, neighbourhood ASC NULLS LAST
"""


def neighbourhood_reviews_by_city(listings: DataFrame) -> DataFrame:
    """Total reviews and mean rating per (city, neighbourhood), keeping same-named places apart."""
    return (
        listings.where(F.col("number_of_reviews").isNotNull())
        .groupBy("city", "neighbourhood")
        .agg(
            F.sum("number_of_reviews").cast("long").alias("total_reviews"),
            F.avg("review_scores_rating").alias("average_review_score"),
        )
        .orderBy(F.col("total_reviews").desc(), F.col("city").asc_nulls_last(),
                 F.col("neighbourhood").asc_nulls_last())
    )


NEIGHBOURHOOD_REVIEWS_BY_CITY_SQL = """
SELECT city, neighbourhood, CAST(sum(number_of_reviews) AS BIGINT) AS total_reviews,
       avg(CAST(review_scores_rating AS DOUBLE)) AS average_review_score
FROM rental_listings
WHERE number_of_reviews IS NOT NULL
GROUP BY city, neighbourhood
ORDER BY total_reviews DESC, city ASC NULLS LAST, neighbourhood ASC NULLS LAST
"""


def property_price_bedrooms(listings: DataFrame) -> DataFrame:
    """Mean price and mean bedroom count per property type, over priced rows."""
    return (
        listings.where(F.col("price").isNotNull())
        .groupBy("property_type")
        .agg(F.avg("price").alias("average_price"), F.avg("bedrooms").alias("average_bedrooms"))
        .orderBy(F.col("average_price").desc(), F.col("average_bedrooms").desc_nulls_last(),
                 F.col("property_type").asc_nulls_last())
    )


PROPERTY_PRICE_BEDROOMS_SQL = """
SELECT property_type, avg(CAST(price AS DOUBLE)) AS average_price,
       avg(CAST(bedrooms AS DOUBLE)) AS average_bedrooms
FROM rental_listings
WHERE price IS NOT NULL
GROUP BY property_type
ORDER BY average_price DESC, average_bedrooms DESC NULLS LAST, property_type ASC NULLS LAST
"""


def nested_price_bedrooms(records: DataFrame) -> DataFrame:
    """The price and bedrooms report over nested listing records."""
    return property_price_bedrooms(records.select("property_type", "price", "bedrooms"))


NESTED_PRICE_BEDROOMS_SQL = """
SELECT property_type, avg(CAST(price AS DOUBLE)) AS average_price,
       avg(CAST(bedrooms AS DOUBLE)) AS average_bedrooms
FROM listing_records
WHERE price IS NOT NULL
GROUP BY property_type
ORDER BY average_price DESC, average_bedrooms DESC NULLS LAST, property_type ASC NULLS LAST
"""


def price_review_counts(listings: DataFrame) -> DataFrame:
    """How many listings share each exact (price, number_of_reviews) pair; no binning."""
    return (
        listings.where(F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull())
        .groupBy("price", "number_of_reviews")
        .agg(F.count(F.lit(1)).alias("listings"))
        .orderBy(F.col("price").desc(), F.col("number_of_reviews").desc())
    )


PRICE_REVIEW_COUNTS_SQL = """
SELECT price, number_of_reviews, count(*) AS listings
FROM rental_listings
WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL
GROUP BY price, number_of_reviews
ORDER BY price DESC, number_of_reviews DESC
"""

# ---------------------------------------------------------------------------
# top cities per property type


def exact_price(price: Column) -> Column:
    """A price as a decimal with ten places, NULL if it is too large for that or not a number."""
    return price.cast("double").try_cast("decimal(28,10)")


def mean_of_total(total: Column, n: Column) -> Column:
    """Mean as a double from the sum of ``n`` exact prices; equal means give equal doubles.

    Totals beyond 18 digits are divided as doubles.
    """
    exact = F.try_divide(total.try_cast("decimal(28,10)"), n.try_cast("decimal(10,0)"))
    return F.coalesce(exact.cast("double"), F.try_divide(total.cast("double"), n))


def exact_mean(price: Column) -> Column:
    """Mean that depends on the values only, not on their order, so that groups with equal means tie.

    A group with a price too large for exact sums gets its ordinary mean.
    """
    exact = exact_price(price)
    return F.when(F.count(exact) == F.count(price), mean_of_total(F.sum(exact), F.count(exact))).otherwise(
        F.avg(price.cast("double")))


def rank_top_cities(groups: DataFrame, k: int, fields: list[str]) -> DataFrame:
    """Per property type, the groups in the ``k`` highest dense ranks of avg_price.

    Elements are ordered by rank, then by their fields with NULL last.
    """
    ranked = dense_rank_top(groups, ["property_type"], "avg_price", k)
    sort_by = [F.col("rank")]
    for f in fields:
        sort_by += [F.col(f).isNull(), F.col(f)]
    out_fields = [F.col(f).alias(f) for f in fields] + [F.col("avg_price")]
    return collect_ordered(ranked, ["property_type"], out_fields, sort_by, "top_cities")


def top_cities_by_property_type(records: DataFrame, k: int = 5) -> DataFrame:
    """For each property type, the cities whose mean price is in the ``k`` highest dense ranks.

    Towns of one name in several countries form one group.  The mean is taken
    before ranking, so the window sees one row per (city, type), not per listing.
    """
    groups = records.groupBy(F.col("city.name").alias("name"), "property_type").agg(
        exact_mean(F.col("price")).alias("avg_price")
    )
    return rank_top_cities(groups, k, ["name"])


def top_cities_sql(source: str, name_expr: str, country: bool = False) -> str:
    select_cols = f"{name_expr} AS name" + (", city.country AS country" if country else "")
    fields = "'name': name" + (", 'country': country" if country else "") + ", 'avg_price': avg_price"
    sort = "rk, name IS NULL, name" + (", country IS NULL, country" if country else "")
    return f"""
WITH groups AS (
  SELECT {select_cols}, property_type, avg(CAST(price AS DOUBLE)) AS avg_price
  FROM {source}
  GROUP BY ALL
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY property_type ORDER BY avg_price DESC NULLS LAST) AS rk
  FROM groups
)
SELECT property_type, list({{{fields}}} ORDER BY {sort}) AS top_cities
FROM ranked
WHERE rk <= 5
GROUP BY property_type
ORDER BY property_type NULLS LAST
"""


TOP_CITIES_BY_PROPERTY_TYPE_SQL = top_cities_sql("listing_records", "city.name")


def top_cities_by_country(records: DataFrame, k: int = 5) -> DataFrame:
    """As ``top_cities_by_property_type`` but towns of one name in different countries stay apart."""
    groups = records.groupBy(
        F.col("city.name").alias("name"), F.col("city.country").alias("country"), "property_type"
    ).agg(exact_mean(F.col("price")).alias("avg_price"))
    return rank_top_cities(groups, k, ["name", "country"])


TOP_CITIES_BY_COUNTRY_SQL = top_cities_sql("listing_records", "city.name", country=True)


def flat_top_cities(listings: DataFrame, k: int = 5) -> DataFrame:
    """Top cities per property type by mean price, over the flat listing scrape."""
    groups = listings.groupBy(F.col("city").alias("name"), "property_type").agg(
        exact_mean(F.col("price")).alias("avg_price")
    )
    return rank_top_cities(groups, k, ["name"])


FLAT_TOP_CITIES_SQL = top_cities_sql("rental_listings", "city")

# ---------------------------------------------------------------------------
# hosts and listing history


def host_portfolio(listings: DataFrame) -> DataFrame:
    """Per host over the current listings: listing count, mean price, cities and the scraped count."""
    current = latest_listing_snapshot(listings)
    return (
        current.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.avg("price").alias("average_price"),
            F.count_distinct("city").alias("cities"),
            F.max("calculated_host_listings_count").alias("reported_count"),
        )
    )


HOST_PORTFOLIO_SQL = (
    "WITH" + LATEST_SNAPSHOT_CTE + """
SELECT host_id, count(*) AS listings, avg(CAST(price AS DOUBLE)) AS average_price,
       count(DISTINCT city) AS cities, max(calculated_host_listings_count) AS reported_count
FROM latest
GROUP BY host_id
ORDER BY listings DESC, host_id
"""
)


def listing_price_changes(listings: DataFrame) -> DataFrame:
    """For listings seen in two or more scrapes: first and latest price and their difference.

    One aggregate per id: ``min_by``/``max_by`` on scrape_id pick the prices.
    Copies of a row share (id, scrape_id) and values, so they do not change
    the picks; the scrape count is over distinct scrape_ids.
    """
    per_id = listings.groupBy("id").agg(
        F.count_distinct("scrape_id").alias("scrapes"),
        F.min_by("price", "scrape_id").alias("first_price"),
        F.max_by("price", "scrape_id").alias("latest_price"),
    )
    return (
        per_id.where(F.col("scrapes") >= 2)
        .withColumn("change", F.col("latest_price").cast("double") - F.col("first_price").cast("double"))
    )


LISTING_PRICE_CHANGES_SQL = """
WITH per_id AS (
  SELECT id, count(DISTINCT scrape_id) AS scrapes,
         arg_min_null(price, scrape_id) AS first_price, arg_max_null(price, scrape_id) AS latest_price
  FROM rental_listings
  GROUP BY id
)
SELECT id, scrapes, first_price, latest_price,
       CAST(latest_price AS DOUBLE) - CAST(first_price AS DOUBLE) AS change
FROM per_id
WHERE scrapes >= 2
ORDER BY id
"""

# ---------------------------------------------------------------------------
# nested records as flat listings


def nested_as_flat(records: DataFrame) -> DataFrame:
    """Nested listing records as flat listing columns, so the flat reports can run on them."""
    return records.select(
        "id",
        "name",
        F.col("host.id").alias("host_id"),
        F.col("host.name").alias("host_name"),
        F.col("host.location").alias("host_location"),
        F.col("host.response_rate").alias("host_response_rate"),
        F.col("city.name").alias("city"),
        F.col("city.country").alias("country"),
        F.col("price").cast("float").alias("price"),
        F.col("bedrooms").cast("int").alias("bedrooms"),
        "property_type",
        "room_type",
        F.array_join("amenities", ",").alias("amenities"),
    )


NESTED_AS_FLAT_SQL = """
SELECT id, name, host.id AS host_id, host.name AS host_name, host.location AS host_location,
       host.response_rate AS host_response_rate, city.name AS city, city.country AS country,
       CAST(price AS FLOAT) AS price, CAST(bedrooms AS INTEGER) AS bedrooms, property_type, room_type,
       array_to_string(amenities, ',') AS amenities
FROM listing_records
"""
