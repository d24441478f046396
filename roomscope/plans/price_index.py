"""Price levels of cities over the scrapes, from listings seen repeatedly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scrape_levels(sums: pd.DataFrame) -> pd.DataFrame:
    """One city's scrapes with their base and index, from its pair sums.

    A row of (scrape, other, weight, change) says how much ``scrape`` weighs
    against ``other`` in the equations that remain once the listings' own
    terms are eliminated; ``change`` sums the log prices' distances from their
    listing's mean.  Linked scrapes are solved together, with their first at 0.
    """
    scrapes = np.unique(sums["scrape_id"])
    at, other = (np.searchsorted(scrapes, sums[x]) for x in ("scrape_id", "other"))
    matrix, right = np.zeros((len(scrapes), len(scrapes))), np.zeros(len(scrapes))
    np.add.at(matrix, (at, other), sums["weight"])
    np.add.at(right, at, sums["change"])
    base = np.arange(len(scrapes))
    for a in range(len(scrapes)):
        if base[a] == a:
            waiting = [a]
            while waiting:
                for b in np.flatnonzero(matrix[waiting.pop()]):
                    if base[b] > a:
                        base[b] = a
                        waiting.append(b)
    level = np.zeros(len(scrapes))
    for first in np.unique(base):
        rest = np.flatnonzero((base == first) & (np.arange(len(scrapes)) != first))
        level[rest] = np.linalg.solve(matrix[np.ix_(rest, rest)], right[rest])
    return pd.DataFrame({"city": sums["city"].iloc[0], "scrape_id": scrapes, "base_scrape_id": scrapes[base], "price_index": 100 * np.exp(level)})


def price_index(listings: DataFrame) -> DataFrame:
    """Per city and scrape: priced listings, the base scrape and the price level in percent of it.

    Log prices are explained by a term per listing and one per scrape, with
    least squares.  A listing's own term is its mean log price less the mean
    of its scrapes' terms, so it is eliminated within the listing's row, and
    what is left to solve per city is one equation per scrape, whatever the
    number of listings.
    """
    price = F.col("price").cast("double")
    rows = listings.where((price > 0) & (price < float("inf"))).groupBy("id", "scrape_id").agg(
        F.first("city").alias("city"), F.first(F.log(price)).alias("y"))
    seen = rows.groupBy("id").agg(
        F.max_by("city", "scrape_id").alias("city"), F.avg("y").alias("mean"), F.collect_list(F.struct("scrape_id", "y")).alias("seen"))
    n = F.size("seen")
    per_scrape = seen.select("city", F.explode("seen.scrape_id").alias("scrape_id")).groupBy("city", "scrape_id").agg(
        F.count(F.lit(1)).alias("listings"))
    pairs = seen.select("city", "seen", "mean", (1 / n).alias("share"), F.explode("seen").alias("at")).select(
        "city", F.col("at.scrape_id").alias("scrape_id"), "share", (F.col("at.y") - F.col("mean")).alias("change"),
        F.explode("seen.scrape_id").alias("other"))
    same = F.col("scrape_id") == F.col("other")
    sums = pairs.groupBy("city", "scrape_id", "other").agg(
        F.sum(F.when(same, 1 - F.col("share")).otherwise(-F.col("share"))).alias("weight"),
        F.sum(F.when(same, F.col("change")).otherwise(0.0)).alias("change"))
    levels = sums.groupBy("city").applyInPandas(
        scrape_levels, "city string, scrape_id string, base_scrape_id string, price_index double")
    same_city = per_scrape["city"].eqNullSafe(levels["city"]) & (per_scrape["scrape_id"] == levels["scrape_id"])
    return per_scrape.join(levels, same_city).select(per_scrape["city"], per_scrape["scrape_id"], "listings", "base_scrape_id", "price_index")
