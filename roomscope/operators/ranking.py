"""Ranking, top-k and per-group collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_top(df: DataFrame, partition_cols: list[str], value: str, k: int,
                   rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` is among the ``k`` highest distinct values of their partition.

    Dense ranking, descending, NULL last: equal values share a rank, so ties can
    return more than ``k`` rows.  Comparing the rank with a literal lets Spark
    plan a WindowGroupLimit on both sides of the shuffle.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)


def collect_ordered(df: DataFrame, keys: list[str], fields: list[Column], sort_by: list[Column],
                    alias: str) -> DataFrame:
    """Gather each group's rows into an array of structs, ordered by ``sort_by`` ascending.

    The sort keys ride along in the collected structs and are dropped after
    ``array_sort``, so the element order is fixed whatever the row order was.
    """
    names = [f"s{i}" for i in range(len(sort_by))]
    packed = F.struct(*[c.alias(n) for c, n in zip(sort_by, names)], F.struct(*fields).alias("e"))
    return df.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["e"]).alias(alias)
    )


def flag_column_max(df: DataFrame, cols: list[str], prefix: str = "max_") -> DataFrame:
    """Add ``<prefix><col>`` flags, true where the cell equals its column's largest value.

    Uses an unpartitioned window, so it is for small, already limited frames.
    """
    whole = Window.partitionBy()
    return df.select(
        "*", *[F.coalesce(F.col(c) == F.max(c).over(whole), F.lit(False)).alias(f"{prefix}{c}") for c in cols]
    )
