"""One-row headline figures: counts and the labels of the largest values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key of an input order: column, direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def _ascending_key(order: list[Order]) -> list[Column]:
    """Struct fields that sort ascending exactly as ``order`` sorts."""
    parts: list[Column] = []
    for o in order:
        c = F.col(o.column)
        parts.append(c.isNull() if o.nulls_last else c.isNotNull())
        parts.append(-c if o.descending else c)
    return parts


def leader(label: str, value: str, order: list[Order]) -> tuple[Column, Column]:
    """(label of the row with the largest ``value``, that value), NULL values skipped.

    Ties go to the row that comes first in ``order``.  Runs as one ordinary
    aggregate, so it partially aggregates before any shuffle.
    """
    v = F.col(value)
    key = F.when(v.isNotNull(), F.struct(-v, *_ascending_key(order)))
    return F.min_by(F.col(label), key), F.max(v)


def headline(df: DataFrame, count_name: str, order: list[Order],
             leaders: list[tuple[str, str, str, str]]) -> DataFrame:
    """Row count plus one (label, value) pair per ``(label, value, label_out, value_out)``.

    An empty input gives count 0 and NULL leaders.
    """
    cols = [F.count(F.lit(1)).alias(count_name)]
    for label, value, label_out, value_out in leaders:
        who, best = leader(label, value, order)
        cols += [who.alias(label_out), best.alias(value_out)]
    return df.agg(*cols)
