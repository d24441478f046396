"""Joining many rows to one row per key when single keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in this many of all rows is looked up by broadcast, so at most this many keys are.
FREQUENT = 1_000


def look_up(rows: DataFrame, table: DataFrame, keys: list[str], uses: str) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``keys``.

    ``uses`` is a column of ``table``: how many of ``rows`` have the key.  It is
    left out of the result.  Frequent keys' rows stay where they are; only
    the others are shuffled.  ``table`` is read several times, so store it
    if it is costly.
    """
    total = table.agg(F.sum(uses)).first()[0] or 0
    often = F.col(uses) * FREQUENT > total
    frequent, rare = F.broadcast(table.where(often).drop(uses)), table.where(~often).drop(uses)
    return rows.join(frequent, keys).unionByName(rows.join(frequent, keys, "left_anti").join(rare, keys))
