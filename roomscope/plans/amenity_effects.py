"""How much dearer or cheaper listings are with each amenity, all else being equal."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_items
from roomscope.plans.reports import latest_listing_snapshot

#: Attributes with a term for each of their values, beside the city and the amenities.
ATTRIBUTES = ["property_type", "room_type", "bedrooms"]


def solved_terms(sums: pd.DataFrame) -> pd.DataFrame:
    """Amenities with their listings and price factor, from the sums over all pairs of terms."""
    places = {term: k for k, term in enumerate(sorted(set(sums["a"])))}
    a, b = sums["a"].map(places).to_numpy(), sums["b"].map(places).to_numpy()
    matrix, right, listings = np.zeros((len(places), len(places))), np.zeros(len(places)), np.zeros(len(places), np.int64)
    matrix[a, b] = matrix[b, a] = sums["weight"]
    same = a == b
    right[a[same]], listings[a[same]] = sums["log_price"][same], sums["listings"][same]
    matrix[np.diag_indices(len(places))] += [term != "constant" for term in places]
    terms = np.linalg.solve(matrix, right)
    amenities = [(term.removeprefix("amenity="), listings[k], np.exp(terms[k])) for term, k in places.items() if term.startswith("amenity=")]
    return pd.DataFrame(amenities, columns=["amenity", "listings", "price_factor"])


def amenity_price_effects(listings: DataFrame) -> DataFrame:
    """Per amenity: current listings that offer it, and the factor by which it changes their price.

    Log prices are explained by a constant and one term for each amenity,
    city, property type, room type and number of bedrooms, by least squares
    with the squares of all terms but the constant added (ridge regression).

    A listing has one city, so a city's term follows from the others' and is
    eliminated within the city's own sums.  What is left to solve at once has
    one equation for each amenity, property type, room type and number of
    bedrooms on offer, whatever the number of listings and cities.  Its sums
    are taken over pairs of terms, combined in each task before the shuffle.
    """
    def named(attribute: str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{attribute}="), F.col(attribute).cast("string")), F.lit(attribute))

    def pairs(terms: str) -> Column:
        """All pairs (a, b) of the sorted ``terms`` with a not behind b."""
        return F.flatten(F.transform(terms, lambda a, k: F.transform(
            F.slice(F.col(terms), k + 1, F.size(terms)), lambda b: F.struct(a.alias("a"), b.alias("b")))))

    price = F.col("price").cast("double")
    used = latest_listing_snapshot(listings.select("id", "scrape_id", "city", "price", "amenities", *ATTRIBUTES)).where(
        (price > 0) & (price < float("inf")) & F.col("amenities").isNotNull())
    amenities = F.transform(F.array_distinct(amenity_items(F.col("amenities"))), lambda x: F.concat(F.lit("amenity="), x))
    rows = used.select("city", F.log(price).alias("y"), F.array_sort(
        F.concat(amenities, F.array(F.lit("constant"), *map(named, ATTRIBUTES)))).alias("terms"))

    whole = rows.select("y", F.explode(pairs("terms")).alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("y").alias("log_price"))
    per_city = rows.select("city", "y", F.explode("terms").alias("term")).groupBy("city", "term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))
    # Every listing has the constant, so its sums are those of the whole city.
    total = F.col("term") == "constant"
    cities = per_city.groupBy("city").agg(
        F.array_sort(F.collect_list(F.struct("term", "n"))).alias("terms"),
        F.max(F.when(total, F.col("n"))).alias("size"), F.max(F.when(total, F.col("y"))).alias("y"))
    a, b = F.col("terms.a"), F.col("terms.b")
    explained = cities.select("size", "y", F.explode(pairs("terms")).alias("terms")).groupBy(
        F.struct(a["term"].alias("a"), b["term"].alias("b")).alias("pair")).agg(
        F.sum(a["n"] * b["n"] / (F.col("size") + 1)).alias("weight"), F.sum(a["n"] * F.col("y") / (F.col("size") + 1)).alias("log_price"))
    sums = whole.join(explained, "pair", "full").select(
        "pair.a", "pair.b", F.coalesce(whole["listings"], F.lit(0)).alias("listings"),
        (F.coalesce(whole["listings"], F.lit(0)) - explained["weight"]).alias("weight"),
        (F.coalesce(whole["log_price"], F.lit(0.0)) - explained["log_price"]).alias("log_price"))
    return sums.groupBy().applyInPandas(solved_terms, "amenity string, listings long, price_factor double")
