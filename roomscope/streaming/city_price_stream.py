"""The city price report kept current while flat scrape files arrive.

Under ``root``:

    log          each micro-batch's newest row per listing, partitioned by batch_id
    base         versioned table of all listings' newest rows, mark = last batch in it
    city_sums    versioned exact price sums per city, mark = last batch in them
    report       versioned report, mark = last batch in it

A newer scrape takes a listing's old price out of its city's sum and adds the
new one; an older scrape that arrives late loses against the stored row.
Each table is brought up to date from those before it, and a batch that runs
again appends rows that change nothing, so a run may stop anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roomscope.plans.reports import (
    CURRENT_CITY_PRICES_SQL, city_price_rows, exact_price, latest_listing_snapshot, mean_of_total)
from roomscope.sources.store import current_commit, path_exists, publish, read_published

ROW = "id string, scrape_id string, city string, price float, number_of_reviews int"
SUMS = "city string, total decimal(38,10), large long, listings long"
_COLUMNS = ["id", "scrape_id", "city", "price", "number_of_reviews"]

STREAM_CITY_PRICES_SQL = CURRENT_CITY_PRICES_SQL


def current_rows(spark: SparkSession, root: str, through: int, ids: DataFrame | None = None) -> DataFrame:
    """Each listing's row from its greatest scrape_id in the batches up to ``through``; with ``ids`` only of these."""
    commit = current_commit(spark, f"{root}/base")
    rows, after = (spark.createDataFrame([], ROW), -1) if commit is None else (spark.read.schema(ROW).parquet(commit[0]), commit[1])
    if path_exists(spark, f"{root}/log"):
        log = spark.read.schema(f"{ROW}, batch_id long").parquet(f"{root}/log")
        rows = rows.unionByName(log.where(F.col("batch_id").between(after + 1, through)).drop("batch_id"))
    return latest_listing_snapshot(rows if ids is None else rows.join(ids, "id", "left_semi"))


def _sums(rows: DataFrame, sign: int) -> DataFrame:
    """What usable rows add to their city's sums, or take from them."""
    exact = exact_price(F.col("price"))
    return city_price_rows(rows).groupBy("city").agg(
        F.sum(sign * F.coalesce(exact, F.lit(0))).cast("decimal(38,10)").alias("total"),
        (sign * F.count(F.when(exact.isNull(), 1))).alias("large"), (sign * F.count(F.lit(1))).alias("listings"))


def _update_sums(spark: SparkSession, root: str, batch_id: int) -> None:
    commit = current_commit(spark, f"{root}/city_sums")
    stored, mark = (spark.createDataFrame([], SUMS), -1) if commit is None else (spark.read.schema(SUMS).parquet(commit[0]), commit[1])
    if mark >= batch_id:
        return
    log = spark.read.schema(f"{ROW}, batch_id long").parquet(f"{root}/log")
    ids = log.where(F.col("batch_id").between(mark + 1, batch_id)).select("id").distinct()
    changes = _sums(current_rows(spark, root, mark, ids), -1).unionByName(_sums(current_rows(spark, root, batch_id, ids), 1))
    merged = stored.unionByName(changes).groupBy("city").agg(
        F.sum("total").cast("decimal(38,10)").alias("total"), F.sum("large").alias("large"), F.sum("listings").alias("listings"))
    publish(merged.where("listings > 0"), f"{root}/city_sums", mark=batch_id)


def _update_report(spark: SparkSession, root: str, batch_id: int, min_listings: int, limit: int) -> None:
    """Means are those of the sums; a city with a price too large for them is averaged over its rows."""
    done = current_commit(spark, f"{root}/report")
    if done is not None and done[1] >= batch_id:
        return
    sums = read_published(spark, f"{root}/city_sums").where(F.col("listings") >= min_listings)
    means = sums.where("large = 0").select(
        "city", mean_of_total(F.col("total"), F.col("listings")).alias("average_price"), F.col("listings").alias("number_of_listings"))
    rest = sums.where("large > 0").select("city")
    if not rest.isEmpty():
        rows = city_price_rows(current_rows(spark, root, batch_id)).join(rest, "city", "left_semi")
        means = means.unionByName(rows.groupBy("city").agg(
            F.avg("price").alias("average_price"), F.count(F.lit(1)).alias("number_of_listings")))
    publish(means.orderBy(F.col("average_price").desc(), "city").limit(limit), f"{root}/report", mark=batch_id)


def start_city_prices(scrapes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, min_listings: int = 100,
                      limit: int = 20, compact_every: int = 10) -> StreamingQuery:
    """Fold a stream of flat scrape rows into the report stored under ``root``.

    A micro-batch shuffles the rows of the listings in it only.  Every
    ``compact_every`` batches the log is folded into a new base.
    """
    spark = scrapes.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        latest_listing_snapshot(batch.select(*_COLUMNS)).withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy(
            "batch_id").parquet(f"{root}/log")
        _update_sums(spark, root, batch_id)
        _update_report(spark, root, batch_id, min_listings, limit)
        base = current_commit(spark, f"{root}/base")
        if (batch_id + 1) % compact_every == 0 and (base is None or base[1] < batch_id):
            publish(current_rows(spark, root, batch_id), f"{root}/base", mark=batch_id)

    return scrapes.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})).foreachBatch(apply_batch).start()


def read_city_prices(spark: SparkSession, root: str) -> DataFrame:
    """The report as of the last finished batch."""
    return read_published(spark, f"{root}/report").orderBy(F.col("average_price").desc(), "city")
