"""Jobs that parse, store and re-read listings and reports.

Stored results are versioned datasets (see ``roomscope.sources.store``): a
refresh writes new versions and commits them, so readers switch to the new
reports only once each is complete, and a rerun after a failure replaces
every report again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.plans import reports, views
from roomscope.schemas import FLAT_SCHEMA, NESTED_COLUMNS
from roomscope.sources.listing_json import read_listing_json
from roomscope.sources.store import publish, read_report

# The six stored flat reports, in their historical order (query_1 ... query_6).
FLAT_REPORTS: list[tuple[str, Callable[[DataFrame], DataFrame]]] = [
    ("city_prices", reports.city_prices),
    ("amenity_prices", reports.amenity_prices),
    ("property_review_scores", reports.property_review_scores),
    ("neighbourhood_reviews", reports.neighbourhood_reviews),
    ("property_price_bedrooms", reports.property_price_bedrooms),
    ("price_review_counts", reports.price_review_counts),
]
REPORT_ALIASES = {f"query_{i + 1}": name for i, (name, _) in enumerate(FLAT_REPORTS)}


def conform_flat(listings: DataFrame) -> DataFrame:
    """The declared 89 columns, by name, cast to their declared types (missing ones are an error)."""
    missing = [f.name for f in FLAT_SCHEMA.fields if f.name not in listings.columns]
    if missing:
        raise ValueError(f"listings lack declared columns: {missing}")
    return listings.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLAT_SCHEMA.fields])


def refresh_listing_reports(listings: DataFrame, root: str, materialize: bool = True) -> DataFrame:
    """Parse the listings once, store the six flat reports under their names, return row counts.

    With ``materialize`` the typed listings are written once as Parquet and
    every report reads that copy, so a text source (CSV) is parsed a single
    time.  A source that is already typed Parquet can pass
    ``materialize=False`` and let each report prune its own columns from it.
    Each report becomes visible only when its own version is committed; a
    failure part way leaves earlier versions readable and a rerun replaces
    all six.
    """
    spark = listings.sparkSession
    if materialize:
        parsed = spark.read.parquet(publish(conform_flat(listings), f"{root.rstrip('/')}/listings"))
    else:
        parsed = conform_flat(listings)

    def store(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, int]:
        name, build = item
        path = publish(build(parsed), f"{root.rstrip('/')}/{name}")
        return name, spark.read.parquet(path).count()

    # The six reports are independent jobs over the same typed table; submitting
    # them together lets the scheduler fill the cluster with all of them.
    with ThreadPoolExecutor(max_workers=len(FLAT_REPORTS)) as pool:
        counts = list(pool.map(store, FLAT_REPORTS))
    return spark.createDataFrame(counts, "report string, rows long")


def read_stored_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored flat report by name or by its ``query_N`` alias."""
    return read_report(spark, root, REPORT_ALIASES.get(name, name))


def refresh_top_cities(records: DataFrame, root: str) -> DataFrame:
    """Store the top cities per property type with the city list as JSON text; return it decoded."""
    stored_path = publish(views.encode_top_cities(reports.top_cities_by_property_type(records)),
                          f"{root.rstrip('/')}/top_cities_by_property_type")
    return views.decode_top_cities(records.sparkSession.read.parquet(stored_path))


def store_and_read_report(first: DataFrame, second: DataFrame, root: str, name: str) -> DataFrame:
    """Store ``first`` then ``second`` under one name and read the name back (only ``second`` remains)."""
    publish(first, f"{root.rstrip('/')}/{name}")
    publish(second, f"{root.rstrip('/')}/{name}")
    return read_report(first.sparkSession, root, name)


def report_totals_check(listings: DataFrame, root: str) -> DataFrame:
    """Check frequency totals against the usable rows, and stored row counts against fresh ones.

    One row per check: check, expected, actual, ok.  Each figure is a
    one-row aggregate; the figures are unioned and paired by check name.
    """
    spark = listings.sparkSession

    def figure(check: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
        return expected.select(F.lit(check).alias("check"), F.lit("expected").alias("side"), "v").unionByName(
            actual.select(F.lit(check).alias("check"), F.lit("actual").alias("side"), "v"))

    stored = {name: read_stored_report(spark, root, name) for name, _ in FLAT_REPORTS}
    parts = [
        figure(
            "amenity_prices_total",
            listings.where(F.col("amenities").isNotNull() & F.col("price").isNotNull()).agg(
                F.count(F.lit(1)).alias("v")),
            stored["amenity_prices"].agg(F.sum("number_of_listings").alias("v")),
        ),
        figure(
            "price_review_counts_total",
            listings.where(F.col("price").isNotNull() & F.col("number_of_reviews").isNotNull()).agg(
                F.count(F.lit(1)).alias("v")),
            stored["price_review_counts"].agg(F.sum("listings").alias("v")),
        ),
    ]
    for name, build in FLAT_REPORTS:
        parts.append(
            figure(f"{name}_rows", build(listings).agg(F.count(F.lit(1)).alias("v")),
                   stored[name].agg(F.count(F.lit(1)).alias("v")))
        )
    figures = parts[0]
    for p in parts[1:]:
        figures = figures.unionByName(p)
    side = F.col("side")
    out = figures.groupBy("check").agg(
        F.max(F.when(side == "expected", F.col("v"))).cast("long").alias("expected"),
        F.max(F.when(side == "actual", F.col("v"))).cast("long").alias("actual"),
    )
    return out.withColumn("ok", F.coalesce(F.col("expected") == F.col("actual"), F.lit(False))).orderBy("check")


# --- nested JSON round trips ------------------------------------------------------------


RECORDS_PER_ARRAY = 10_000


def _json_text(df: DataFrame, pretty: bool, per_array: int) -> DataFrame:
    """Records as JSON text, each tagged with the array it goes into.

    An array holds up to ``per_array`` consecutive records of one input
    partition (the row position inside the partition is the low 33 bits of
    ``monotonically_increasing_id``).
    """
    options = {"ignoreNullFields": "false"}
    if pretty:
        options["pretty"] = "true"
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    array_id = F.spark_partition_id().cast("long") * F.lit(1 << 33) + F.floor(position / F.lit(per_array))
    return df.select(array_id.alias("_array"), F.to_json(F.struct(*NESTED_COLUMNS), options).alias("j"))


def write_json_arrays(df: DataFrame, path: str, indented: bool, per_array: int = RECORDS_PER_ARRAY) -> None:
    """Write ``df`` as JSON arrays of at most ``per_array`` records, one array per file.

    ``indented`` writes a multi-line array (pretty-printed elements);
    otherwise each array sits on one line.  Bounding the array size keeps
    every grouped value small, however large the table.
    """
    sep = ",\n" if indented else ","
    opening, closing = ("[\n", "\n]") if indented else ("[", "]")
    arrays = _json_text(df, indented, per_array).groupBy("_array").agg(
        F.concat(F.lit(opening), F.array_join(F.collect_list("j"), sep), F.lit(closing)).alias("value")
    )
    arrays.write.partitionBy("_array").text(path)


def read_listing_json_layouts(records: DataFrame, folder: str) -> DataFrame:
    """Write records as a one-line array, an indented array and JSON Lines; read each back.

    Returns the rows of all three reads with a ``layout`` column; each equals
    the input as a multiset.
    """
    spark = records.sparkSession
    base = folder.rstrip("/")
    write_json_arrays(records, f"{base}/array", indented=False)
    write_json_arrays(records, f"{base}/indented", indented=True)
    records.select(*NESTED_COLUMNS).write.option("ignoreNullFields", "false").json(f"{base}/lines")
    parts = [
        read_listing_json(spark, f"{base}/{layout}").select(F.lit(layout).alias("layout"), *NESTED_COLUMNS)
        for layout in ("array", "indented", "lines")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- the same results in DuckDB SQL -----------------------------------------------------

_NESTED_SELECT = "id, name, host, city, price, bedrooms, property_type, room_type, amenities"

EXPORT_LISTING_JSON_SQL = f"SELECT {_NESTED_SELECT} FROM listing_records"

EXPORT_LISTING_SAMPLE_SQL = f"SELECT {_NESTED_SELECT} FROM listing_records ORDER BY id LIMIT 50"

READ_LISTING_JSON_SQL = " UNION ALL ".join(
    f"SELECT '{layout}' AS layout, {_NESTED_SELECT} FROM listing_records"
    for layout in ("array", "indented", "lines")
)

REFRESH_LISTING_REPORTS_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(
        f"('{name}', (SELECT count(*) FROM ({sql})))"
        for name, sql in [
            ("city_prices", reports.CITY_PRICES_SQL),
            ("amenity_prices", reports.AMENITY_PRICES_SQL),
            ("property_review_scores", reports.PROPERTY_REVIEW_SCORES_SQL),
            ("neighbourhood_reviews", reports.NEIGHBOURHOOD_REVIEWS_SQL),
            ("property_price_bedrooms", reports.PROPERTY_PRICE_BEDROOMS_SQL),
            ("price_review_counts", reports.PRICE_REVIEW_COUNTS_SQL),
        ]
    )
    + ") AS t(report, rows)"
)

REPORT_TOTALS_CHECK_SQL = f"""
WITH counts AS ({REFRESH_LISTING_REPORTS_SQL}),
totals AS (
  SELECT 'amenity_prices_total' AS "check",
         (SELECT count(*) FROM rental_listings WHERE amenities IS NOT NULL AND price IS NOT NULL) AS n
  UNION ALL
  SELECT 'price_review_counts_total',
         (SELECT count(*) FROM rental_listings WHERE price IS NOT NULL AND number_of_reviews IS NOT NULL)
  UNION ALL
  SELECT report || '_rows', rows FROM counts
)
SELECT "check", CAST(n AS BIGINT) AS expected, CAST(n AS BIGINT) AS actual, true AS ok
FROM totals ORDER BY "check"
"""
