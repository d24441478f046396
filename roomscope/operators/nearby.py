"""Counts and sums over all points within a distance on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.operators.lookup import look_up
from roomscope.session import run_folder

#: Pairs of positions that two cells may be compared by; larger ones are split into smaller cells first.
PAIRS = 250_000
#: How many times narrower the cells of the next level are, and how often cells are split at most.
NARROWER, LEVELS = 4, 8
_AXES = ["x", "y", "z"]


def _cell(level: int, side: float) -> Column:
    return F.array(*[F.floor(F.col(a) / (side / NARROWER**level)).cast("long") for a in _AXES])


def _gaps(farthest: bool) -> Column:
    """Square of the smallest or greatest possible distance between the points of two boxes, a and b."""
    total = F.lit(0.0)
    for a in _AXES:
        if farthest:
            gap = F.greatest(F.col(f"b.high_{a}") - F.col(f"a.low_{a}"), F.col(f"a.high_{a}") - F.col(f"b.low_{a}"))
        else:
            gap = F.greatest(F.lit(0.0), F.col(f"b.low_{a}") - F.col(f"a.high_{a}"), F.col(f"a.low_{a}") - F.col(f"b.high_{a}"))
        total = total + gap * gap
    return total


def within(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column, angle: float) -> Column:
    """Whether two positions in degrees are at most ``angle`` (radians) apart, as seen from the centre of the sphere.

    Latitudes alone rule out many pairs.  For the others haversines are compared,
    which grow with the distance, so no pair needs the distance itself.
    """
    lat, lon = (F.sin(F.radians(b - a) / 2) for a, b in ((lat_a, lat_b), (lon_a, lon_b)))
    haversine = lat * lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon * lon
    return (F.abs(lat_b - lat_a) <= math.degrees(angle) * (1 + 1e-9)) & (
        F.least(haversine, F.lit(1.0)) <= math.sin(min(angle, math.pi) / 2) ** 2)


def sums_within(points: DataFrame, lat: str, lon: str, sums: list[str], distance: float, radius: float) -> DataFrame:
    """``points`` with each of ``sums`` replaced by its total over all points within ``distance``, the point itself included.

    ``lat`` and ``lon`` are degrees within their ranges, never NULL; ``sums`` are numeric.
    Points at one position count as one with their sums.  Positions are put in
    cubes of the space around the sphere, so that poles and the ends of the
    longitude scale need no care.  Two cubes that are wholly within the
    distance of each other exchange their sums only; two cubes that may hold
    both near and far pairs are split while they hold many positions, and
    compared position by position once they hold few.  A crowded place is thus
    never compared pair by pair as a whole.
    """
    spark, folder = points.sparkSession, run_folder(points.sparkSession, "sums-within")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    place = [F.col(c).cast("double") + 0.0 for c in (lat, lon)]
    keyed = points.withColumns({"_lat": place[0], "_lon": place[1]})
    side, chord = distance / radius, 2 * math.sin(min(distance / radius, math.pi) / 2)
    flat = F.cos(F.radians("_lat"))
    positions = store(keyed.groupBy("_lat", "_lon").agg(F.count(F.lit(1)).alias("_points"), *[F.sum(s).alias(s) for s in sums]).withColumns(
        {"x": flat * F.cos(F.radians("_lon")), "y": flat * F.sin(F.radians("_lon")), "z": F.sin(F.radians("_lat"))}), "positions")

    def cells(level: int) -> DataFrame:
        return positions.groupBy(_cell(level, side).alias("cell")).agg(
            F.count(F.lit(1)).alias("positions"), *[F.sum(s).alias(s) for s in sums],
            *[f(a).alias(f"{name}_{a}") for a in _AXES for f, name in ((F.min, "low"), (F.max, "high"))])

    around = F.explode(F.flatten(F.flatten(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.transform(
        F.array(*map(F.lit, (-1, 0, 1))), lambda j: F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda k: F.array(
            F.col("cell")[0] + i, F.col("cell")[1] + j, F.col("cell")[2] + k)))))))
    pairs = cells(0).select(F.col("cell").alias("a_cell"), around.alias("b_cell"))
    found, level = [], 0
    while True:
        table = cells(level)
        both = pairs.join(table.select(F.col("cell").alias("a_cell"), F.struct(*table.columns).alias("a")), "a_cell").join(
            table.select(F.col("cell").alias("b_cell"), F.struct(*table.columns).alias("b")), "b_cell")
        crowded = (F.col("a.positions") * F.col("b.positions") > PAIRS) & F.lit(level < LEVELS)
        kind = F.when(_gaps(True) < chord**2 * (1 - 1e-9), "whole").when(crowded, "split").otherwise("compared")
        both = store(both.where(_gaps(False) <= chord**2 * (1 + 1e-9)).select("a_cell", "b_cell", kind.alias("kind"), *[F.col(f"b.{s}").alias(s) for s in sums]), f"pairs-{level}")
        own = positions.withColumn("a_cell", _cell(level, side))
        whole = both.where("kind = 'whole'").groupBy("a_cell").agg(*[F.sum(s).alias(s) for s in sums])
        found.append(own.select("_lat", "_lon", "a_cell").join(whole, "a_cell").select("_lat", "_lon", *sums))
        others = positions.select(F.col("_lat").alias("lat_b"), F.col("_lon").alias("lon_b"), *sums, _cell(level, side).alias("b_cell"))
        near = within(F.col("_lat"), F.col("_lon"), F.col("lat_b"), F.col("lon_b"), side)
        found.append(own.select("_lat", "_lon", "a_cell").join(both.where("kind = 'compared'").select("a_cell", "b_cell"), "a_cell").join(
            others, "b_cell").where(near).select("_lat", "_lon", *sums))
        split = both.where("kind = 'split'")
        if split.isEmpty():
            break
        inner = cells(level + 1).select("cell", F.transform("cell", lambda x: F.floor(x / NARROWER).cast("long")).alias("outer"))
        pairs = split.select("a_cell", "b_cell").join(inner.select(F.col("cell").alias("a_inner"), F.col("outer").alias("a_cell")), "a_cell").join(
            inner.select(F.col("cell").alias("b_inner"), F.col("outer").alias("b_cell")), "b_cell").select(
            F.col("a_inner").alias("a_cell"), F.col("b_inner").alias("b_cell"))
        level += 1
    # Each part is summed where its pairs are found, so that no near pair is passed on as a row of its own.
    found = [part.groupBy("_lat", "_lon").agg(*[F.sum(s).alias(s) for s in sums]) for part in found]
    totals = found[0]
    for part in found[1:]:
        totals = totals.unionByName(part)
    uses = positions.select("_lat", "_lon", "_points")
    totals = store(totals.groupBy("_lat", "_lon").agg(*[F.sum(s).alias(s) for s in sums]).join(uses, ["_lat", "_lon"]), "totals")
    return look_up(keyed.drop(*sums), totals, ["_lat", "_lon"], "_points").select(*points.columns)
