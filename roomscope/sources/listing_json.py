"""Nested listing records as JSON: a one-line array, an indented array or JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope.schemas import NESTED_COLUMNS, NESTED_SCHEMA
from roomscope.sources.store import publish

_WRITE_OPTIONS = {"ignoreNullFields": "false"}


def is_multiline_json(spark: SparkSession, path: str) -> bool:
    """True when the input starts with a line that opens a JSON array without closing it.

    Only its first and last characters are brought to the driver.  JSON Lines and one-line arrays are read line by
    line (splittable); an indented array must be parsed whole per file.
    """
    first = (
        spark.read.option("recursiveFileLookup", "true").text(path)
        .where(F.length(F.trim("value")) > 0)
        .limit(1)
        .select(F.trim("value", F.lit(" \t\r")).alias("line"))
        .select(F.substring("line", 1, 1).alias("opens"), F.substring("line", -1, 1).alias("ends"))
        .collect()
    )
    return bool(first) and first[0]["opens"] == "[" and first[0]["ends"] != "]"


def read_listing_json(spark: SparkSession, path: str, multiline: bool | None = None) -> DataFrame:
    """Read nested listings with the explicit nested schema.

    A missing path raises ``AnalysisException`` (PATH_NOT_FOUND) before any
    work.  ``multiline=None`` looks at the first line to choose the layout.
    """
    reader = spark.read.schema(NESTED_SCHEMA).option("recursiveFileLookup", "true")
    reader.json(path)  # fails fast on a missing path, before the layout probe
    if multiline is None:
        multiline = is_multiline_json(spark, path)
    return reader.option("multiLine", str(bool(multiline)).lower()).json(path)


def write_listing_json(df: DataFrame, location: str) -> str:
    """Write every row as one JSON object per line as a new version of ``location``."""
    return publish(df.select(*NESTED_COLUMNS), location, fmt="json", options=_WRITE_OPTIONS)


def indented_array_text(rows: DataFrame, order: list[Column]) -> DataFrame:
    """One row holding ``rows`` as an indented JSON array, elements in ``order``.

    Meant for small, already limited inputs (a sample): all rows meet in one group.
    """
    keyed = rows.select(
        F.row_number().over(Window.orderBy(*order)).alias("k"),
        F.to_json(F.struct(*NESTED_COLUMNS), {"pretty": "true", **_WRITE_OPTIONS}).alias("j"),
    )
    body = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "j"))), lambda e: e["j"]), ",\n"
    )
    return keyed.agg(F.concat(F.lit("[\n"), body, F.lit("\n]\n")).alias("value"))


def write_listing_sample(df: DataFrame, location: str, order: list[Column], n: int = 50) -> str:
    """Write the first ``n`` rows in ``order`` as an indented JSON array, as a new version."""
    sample = df.orderBy(*order).limit(n)
    return publish(indented_array_text(sample, order).coalesce(1), location, fmt="text")
