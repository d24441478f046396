"""Input tables: one Parquet dataset per table name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RENTAL_LISTINGS = "rental_listings"
LISTING_RECORDS = "listing_records"
LISTING_FEED = "listing_feed"
PRICE_BANDS = "price_bands"
COUNTRY_CURRENCIES = "country_currencies"
EXCHANGE_RATES = "exchange_rates"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; columns are pruned and filters pushed at scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def rental_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RENTAL_LISTINGS)


def listing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_RECORDS)


def listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_FEED)


def price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_BANDS)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``tables_dir``, stored either as one Parquet file or as a dataset folder."""
    path = table_path(tables_dir, name)
    folder, file = path.rsplit("/", 1)
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if files and all(f.rstrip("/").endswith("/" + file) for f in files):
        return reader.option("pathGlobFilter", file).parquet(folder)
    return reader.parquet(path)
