"""Mergeable frequency summaries for approximate top-k.

``frequent_items`` keeps the ``capacity`` largest counts of each input
partition and sums them by item, so equally rare items still give an answer.  Each partition undercounts an item by at most
its rows / (capacity + 1), so the summed estimate undercounts by at most
N / (capacity + 1) over N rows, and every estimate is a lower bound.  The
shuffle carries at most ``capacity`` rows per partition, however many
distinct items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_summaries(df: DataFrame, item: str, capacity: int) -> DataFrame:
    """(item, count) rows: the counts of the ``capacity`` most frequent items of each partition."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        for pdf in batches:
            c = pdf[item].value_counts(dropna=True)
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        counts = counts.sort_values(ascending=False, kind="stable")
        kept = counts.iloc[:capacity]
        yield pd.DataFrame({item: kept.index.astype(object), "count": kept.to_numpy(dtype="int64")})

    return df.select(item).where(F.col(item).isNotNull()).mapInPandas(
        summarise, f"`{item}` string, count long"
    )


def frequent_items(df: DataFrame, item: str, capacity: int = 2000) -> DataFrame:
    """(item, estimate): merged partition summaries; each estimate is within N/(capacity+1) below the truth."""
    return partition_summaries(df, item, capacity).groupBy(item).agg(F.sum("count").alias("estimate"))
