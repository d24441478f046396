"""Latest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row first in ``order`` (give descending columns for "latest").

    ``row_number() <= 1`` is planned as a WindowGroupLimit, so each map task
    keeps only its latest row per key before the shuffle and a hot key does not
    flood one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= 1).drop("_pos")
