"""The wide flat listing scrape as CSV, with the 89 declared types bound by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.schemas import FLAT_HEADERS, column_name
from roomscope.sources.store import publish


def read_listings_csv(spark: SparkSession, path: str, sep: str = ",",
                      date_format: str | None = None, strict: bool = True,
                      empty_as_null: bool = True) -> DataFrame:
    """Read a listing scrape CSV and type its columns by header, not by position.

    Every field is read as text (quoted newlines and doubled quotes kept),
    then one projection casts each declared header to its type and renames it
    to its library name.  Headers may come in any order; a missing declared
    header is an error; undeclared headers stay text under their normalised
    name.  ``strict`` makes a malformed value fail the job; otherwise it
    becomes NULL.  A field without any text is NULL; a quoted empty text (``""``)
    is too, unless ``empty_as_null`` is False.  A multi-line CSV is parsed one task per file, so convert it
    once with ``materialize_listings`` before running many reports.
    """
    raw = (
        spark.read.option("header", "true").option("sep", sep)
        .option("multiLine", "true").option("escape", '"').option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "" if empty_as_null else "\0").option("mode", "FAILFAST").option("enforceSchema", "false")
        .csv(path)
    )
    present = set(raw.columns)
    missing = [h for h, _ in FLAT_HEADERS if h not in present]
    if missing:
        raise ValueError(f"listing CSV lacks declared columns: {missing}")
    declared = {h for h, _ in FLAT_HEADERS}
    cols = []
    for header, kind in FLAT_HEADERS:
        value = F.col(f"`{header}`")
        if kind == "date" and date_format:
            typed = F.to_date(value, date_format) if strict else F.try_to_timestamp(
                value, F.lit(date_format)).cast("date")
        elif kind != "string":
            typed = value.cast(kind) if strict else value.try_cast(kind)
        else:
            typed = value
        cols.append(typed.alias(column_name(header)))
    extras = [F.col(f"`{h}`").alias(column_name(h)) for h in raw.columns if h not in declared]
    return raw.select(*cols, *extras)


def materialize_listings(df: DataFrame, location: str) -> DataFrame:
    """Parse once: write the typed listings as a new Parquet version and read it back.

    Writing every column forces every cast, so a strict read fails here rather
    than in a later report that happened to prune the bad column.
    """
    path = publish(df, location)
    return df.sparkSession.read.parquet(path)


def write_listings_csv(df: DataFrame, location: str) -> str:
    """Write listings as a new version of CSV files with the declared headers; return its path.

    ``read_listings_csv`` with ``empty_as_null=False`` reads the same rows back:
    texts keep their spaces and line breaks, and an empty text stays apart from NULL.
    """
    named = df.select(*[F.col(column_name(header)).alias(header) for header, _ in FLAT_HEADERS])
    return publish(named, location, fmt="csv", options={
        "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
