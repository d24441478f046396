"""The listing feed as a stream: ingest, record upserts, arrivals, daily prices, late revisions.

The feed is a folder where Parquet files of messages arrive in feed_id
order.  Each job is a streaming query with its own checkpoint, so a stopped
job restarts from its saved progress.

The queries form a chain.  Ingest reads the raw feed, keeps each payload's
first delivery (state keyed by a digest of the payload), validates it with the
batch parser's rules and writes, exactly once, valid messages with all their
parsed fields to one folder and quarantined ones with their reason to another.
Late revisions and the per-hour valid counts stream from the valid messages;
per-hour message counts and daily prices stream from the raw feed.  Record
upserts read the raw feed too: a redelivered payload is the same revision, so
applying it twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomscope.operators.running import max_before
from roomscope.plans import feed, reports, views
from roomscope.schemas import CITY_TYPE, FEED_SCHEMA, HOST_TYPE
from roomscope.sources.tables import LISTING_FEED, stream_table
from roomscope.sources.store import current_commit, path_exists, publish, read_published

FEED_FILES = "listing_feed*.parquet"
ALL_AVAILABLE = {"availableNow": True}
DAY_MICROS = 86_400_000_000


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = FEED_FILES,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed files matching ``pattern`` in ``folder``, oldest file first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_feed_table_stream(spark: SparkSession, tables_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed table of ``tables_dir``, stored either as one Parquet file or as a dataset folder."""
    return stream_table(spark, tables_dir, LISTING_FEED, FEED_SCHEMA, max_files_per_trigger)


def first_deliveries(raw: DataFrame) -> DataFrame:
    """Of messages with equal payload the one with the smallest feed_id, also across micro-batches.

    The state holds a digest for each payload.  Spark's de-duplication keeps
    the row that a task reads first, so each task puts its rows in feed order
    before it.  Start such a query within ``sorted_within_tasks``.
    """
    keyed = raw.withColumn("_digest", F.unhex(F.sha2("payload", 256)))
    return keyed.repartition("_digest").sortWithinPartitions("feed_id").dropDuplicates(["_digest"]).drop("_digest")


@contextmanager
def sorted_within_tasks(spark: SparkSession) -> Iterator[None]:
    """Let queries that start in this block sort rows within the tasks of a micro-batch.

    Spark refuses every sort of a stream, as a stream has no overall order;
    one within a task promises none and is run like that of a batch job.
    """
    setting = "spark.sql.streaming.unsupportedOperationCheck"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def wait_all(queries: Iterable[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _start(df: DataFrame, sink: str | None, checkpoint: str, trigger: dict, mode: str = "append",
           batch_fn=None, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Start ``df`` into a Parquet file sink at ``sink``, or into ``batch_fn`` per micro-batch."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(**trigger)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").partitionBy(*partition_by).option("path", sink).start()


# --- ingest: valid and quarantined messages to folders of their own ---------------------


INGESTED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("reason", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampType()), T.StructField("price", T.DoubleType()),
    T.StructField("bedrooms", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("host", HOST_TYPE), T.StructField("city", CITY_TYPE),
    T.StructField("property_type", T.StringType()), T.StructField("room_type", T.StringType()),
    T.StructField("amenities", T.ArrayType(T.StringType())), T.StructField("payload", T.StringType()),
])
LOG_SCHEMA = T.StructType([INGESTED_SCHEMA[c] for c in feed.REVISION_COLUMNS] + [T.StructField("batch_id", T.LongType())])


def start_ingest(raw: DataFrame, out: str, checkpoint: str, trigger: dict = ALL_AVAILABLE) -> StreamingQuery:
    """Write first deliveries to ``<out>/status=valid`` and ``<out>/status=quarantined``, each exactly once.

    One query writes both, so a micro-batch is committed to both or to none.
    Quarantined messages keep their payload.
    """
    parsed = feed.with_record_fields(feed.classify(first_deliveries(raw))).withColumn(
        "payload", F.when(F.col("status") == "quarantined", F.col("payload")))
    with sorted_within_tasks(raw.sparkSession):
        return _start(parsed.select(*INGESTED_SCHEMA.names), out, checkpoint, trigger, partition_by=("status",))


def read_valid_stream(spark: SparkSession, out: str) -> DataFrame:
    """The valid messages of an ingest as a stream.

    Each trigger reads whole committed ingest batches (the file sink commits a
    batch's files together), so batches follow feed order.  Files inside one
    ingest batch are not in feed order, which is why this stream is not
    rate-limited by file.
    """
    return spark.readStream.schema(INGESTED_SCHEMA).parquet(out).where(F.col("status") == "valid")


def read_valid(spark: SparkSession, out: str) -> DataFrame:
    """The valid messages that an ingest has stored so far, with all their parsed fields."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(out).where(F.col("status") == "valid")


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """All ingested messages as rows of the batch parser's output."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(out).select(*feed.PARSED_COLUMNS)


# --- record upserts: merge-on-read records store ----------------------------------------
#
# <root>/base        versioned table of winning revisions (tombstones kept), mark = last batch in it
# <root>/log         append-only revisions, partitioned by batch_id
# <root>/city_sums   versioned exact sums per (city name, property type), mark = last batch applied
# <root>/top_cities  versioned top-cities report (JSON text), refreshed after each batch
#
# Appending a replayed batch again only repeats revisions, and the winner per
# id is a maximum, so the current records are the same: no write is ever undone.
# The sums and the report carry the last batch they include.  Each is brought up
# to date from what is stored before it (log, then sums, then report, then base),
# so a run may stop between any two stores and the next one goes on from there.

SUM_TYPE = "decimal(38,10)"


def init_records(records: DataFrame, root: str, top_cities: bool = True) -> None:
    """Store what is missing of the base, the sums and the report; ``records`` are the first base."""
    spark = records.sparkSession
    if current_commit(spark, f"{root}/base") is None:
        publish(feed.base_revisions(records), f"{root}/base", mark=-1)
    if top_cities:
        path, mark = current_commit(spark, f"{root}/base")
        sums = current_commit(spark, f"{root}/city_sums")
        if sums is None or sums[1] < mark:
            current = feed.latest_revisions(spark.read.parquet(path))
            publish(_city_sums(_contributions(current, 1)), f"{root}/city_sums", mark=mark)
        update_top_cities(spark, root)


def _log_between(spark: SparkSession, root: str, after: int, through: int | None) -> DataFrame | None:
    """Revisions of the logged batches after ``after``, up to ``through``; None before the first batch."""
    if not path_exists(spark, f"{root}/log"):
        return None
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log").where(F.col("batch_id") > F.lit(after))
    if through is not None:
        log = log.where(F.col("batch_id") <= F.lit(through))
    return log.select(*feed.REVISION_COLUMNS)


def current_revisions(spark: SparkSession, root: str, through_batch: int | None = None,
                      ids: DataFrame | None = None) -> DataFrame:
    """Each id's winning revision: the base, then log batches after its mark (up to ``through_batch``).

    With ``ids`` only these listings; others are left out before rows are shuffled by id.
    """
    path, mark = current_commit(spark, f"{root}/base")
    revisions = spark.read.parquet(path).select(*feed.REVISION_COLUMNS)
    log = _log_between(spark, root, mark, through_batch)
    if log is not None:
        revisions = revisions.unionByName(log)
    if ids is not None:
        revisions = revisions.join(ids, "id", "left_semi")
    return feed.latest_revisions(revisions)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    return feed.surviving_records(current_revisions(spark, root))


def compact(spark: SparkSession, root: str, through_batch: int) -> None:
    """Fold the log into a new base version (tombstones kept so late revisions stay beaten)."""
    publish(current_revisions(spark, root), f"{root}/base", mark=through_batch)


def _contributions(revisions: DataFrame, sign: int) -> DataFrame:
    """Signed per-listing contributions of upsert revisions to the (city, type) sums."""
    price = reports.exact_price(F.col("price"))
    return revisions.where(F.col("op") == "upsert").select(
        F.col("city.name").alias("name"), "property_type",
        (F.lit(sign) * F.coalesce(price, F.lit(0))).cast(SUM_TYPE).alias("price_sum"),
        F.when(price.isNotNull(), sign).otherwise(0).cast("long").alias("priced"),
        F.when(F.col("price").isNotNull() & price.isNull(), sign).otherwise(0).cast("long").alias("oversized"),
        F.lit(sign).cast("long").alias("listings"),
    )


def _city_sums(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("name", "property_type").agg(
        F.sum("price_sum").cast(SUM_TYPE).alias("price_sum"),
        *[F.sum(c).alias(c) for c in ("priced", "oversized", "listings")],
    ).where(F.col("listings") > 0)


def update_city_sums(spark: SparkSession, root: str, batch_id: int) -> None:
    """Bring the (city, type) sums up to logged batch ``batch_id``.

    Only the ids that the new batches touch are looked up: their revision
    before is retracted and their revision after is added.
    """
    path, mark = current_commit(spark, f"{root}/city_sums")
    if mark < batch_id:
        batch = _log_between(spark, root, mark, batch_id)
        before = current_revisions(spark, root, through_batch=mark, ids=batch.select("id").distinct())
        after = feed.latest_revisions(before.unionByName(batch))
        delta = _contributions(before, -1).unionByName(_contributions(after, 1))
        publish(_city_sums(spark.read.parquet(path).unionByName(delta)), f"{root}/city_sums", mark=batch_id)


def update_top_cities(spark: SparkSession, root: str, k: int = 5) -> None:
    """Store the top cities report again if the sums have moved on since.

    Means are those of the batch report.  Cities with a price too large for
    exact sums are averaged over their current records.
    """
    path, mark = current_commit(spark, f"{root}/city_sums")
    stored = current_commit(spark, f"{root}/top_cities")
    if stored is not None and stored[1] >= mark:
        return
    sums, keys = spark.read.parquet(path), ["name", "property_type"]
    means = sums.where("oversized = 0").select(
        *keys, reports.mean_of_total(F.col("price_sum"), F.col("priced")).alias("avg_price"))
    rest = sums.where("oversized > 0").select(*[F.col(c).alias(f"_{c}") for c in keys])
    if not rest.isEmpty():
        records = feed.surviving_records(current_revisions(spark, root, through_batch=mark)).select(
            F.col("city.name").alias("name"), "property_type", "price")
        same = [records[c].eqNullSafe(rest[f"_{c}"]) for c in keys]
        means = means.unionByName(records.join(rest, same, "left_semi").groupBy(*keys).agg(
            reports.exact_mean(F.col("price")).alias("avg_price")))
    publish(views.encode_top_cities(reports.rank_top_cities(means, k, ["name"])), f"{root}/top_cities", mark=mark)


def start_record_upserts(raw: DataFrame, records: DataFrame, root: str, checkpoint: str,
                         trigger: dict = ALL_AVAILABLE, compact_every: int = 10,
                         top_cities: bool = True) -> StreamingQuery:
    """Apply each micro-batch's valid messages to the records store and keep top cities current.

    Redeliveries need no state here: a redelivered payload is the same
    revision, so applying it twice changes nothing.
    """
    init_records(records, root, top_cities)
    spark = records.sparkSession
    messages = feed.with_record_fields(feed.classify(raw).where(F.col("status") == "valid")).select(
        *feed.REVISION_COLUMNS)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").partitionBy("batch_id").parquet(
            f"{root}/log")
        if top_cities:
            update_city_sums(spark, root, batch_id)
            update_top_cities(spark, root)
        base_mark = current_commit(spark, f"{root}/base")[1]
        if compact_every and (batch_id + 1) % compact_every == 0 and base_mark < batch_id:
            compact(spark, root, batch_id)

    return _start(messages, None, checkpoint, trigger, batch_fn=apply_batch)


def stored_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return views.decode_top_cities(read_published(spark, f"{root}/top_cities"))


# --- results kept as small upserted tables -------------------------------------------


def _upsert_result(updates: DataFrame, location: str, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``keys`` present in ``updates`` in the result table at ``location``."""
    spark = updates.sparkSession
    commit = current_commit(spark, location)
    if commit is None:
        merged = updates
    else:
        previous = spark.read.parquet(commit[0])
        cond = [previous[k].eqNullSafe(updates[k]) for k in keys]
        merged = previous.join(updates, cond, "left_anti").unionByName(updates)
    publish(merged, location, mark=batch_id)


def hourly_messages(raw: DataFrame) -> DataFrame:
    """Per (hour of arrival, source): every message, redeliveries included."""
    return raw.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "source").agg(
        F.count(F.lit(1)).alias("messages"))


def _hour(valid: DataFrame) -> DataFrame:
    return valid.select(F.window("received_at", "1 hour").start.alias("window_start"), "source", "id")


def hourly_valid(valid: DataFrame) -> DataFrame:
    """Per (hour of arrival, source): valid messages."""
    return _hour(valid).groupBy("window_start", "source").agg(F.count(F.lit(1)).alias("valid"))


def hourly_listings(valid: DataFrame) -> DataFrame:
    """Per (hour of arrival, source): distinct listings among the valid messages.

    Spark's streaming de-duplication keeps one row per (hour, source, id);
    any copy will do for a distinct count, so no ordering is needed.
    """
    distinct = _hour(valid).where(F.col("id").isNotNull()).dropDuplicates(["window_start", "source", "id"])
    return distinct.groupBy("window_start", "source").agg(F.count(F.lit(1)).alias("listings"))


def start_hourly_arrivals(raw: DataFrame, valid: DataFrame, root: str, checkpoint_root: str,
                          trigger: dict = ALL_AVAILABLE) -> list[StreamingQuery]:
    """Three update-mode queries keeping per-hour messages, valid messages and distinct listings."""
    def saver(name: str):
        def save(batch: DataFrame, batch_id: int) -> None:
            _upsert_result(batch, f"{root}/{name}", ["window_start", "source"], batch_id)
        return save

    return [
        _start(hourly_messages(raw), None, f"{checkpoint_root}/messages", trigger, mode="update",
               batch_fn=saver("messages")),
        _start(hourly_valid(valid), None, f"{checkpoint_root}/valid", trigger, mode="update",
               batch_fn=saver("valid")),
        _start(hourly_listings(valid), None, f"{checkpoint_root}/listings", trigger, mode="update",
               batch_fn=saver("listings")),
    ]


def read_hourly_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Join the three per-hour tables (each one row per hour and source)."""
    messages = read_published(spark, f"{root}/messages")
    parts = [messages]
    for name in ("valid", "listings"):
        if current_commit(spark, f"{root}/{name}") is not None:
            parts.append(read_published(spark, f"{root}/{name}"))
    joined = parts[0]
    for p in parts[1:]:
        joined = joined.join(p, ["window_start", "source"], "left")
    cols = set(joined.columns)
    return joined.select(
        "window_start", "source", "messages",
        (F.coalesce("valid", F.lit(0)) if "valid" in cols else F.lit(0).cast("long")).alias("valid"),
        (F.coalesce("listings", F.lit(0)) if "listings" in cols else F.lit(0).cast("long")).alias("listings"),
    )


def daily_prices(raw: DataFrame, lateness: str = "8 days") -> DataFrame:
    """Per UTC day of updated_at and property type: valid upserts and their mean price.

    Reads the raw feed, which arrives in feed order, so a message is never
    further behind the latest event time than its own arrival delay; the
    watermark keeps each day's state for ``lateness`` behind the latest event
    time, longer than any message is promised to lag.
    """
    valid = feed.with_record_fields(feed.classify(first_deliveries(raw)).where(F.col("status") == "valid"))
    upserts = valid.where(F.col("op") == "upsert")
    per_day = upserts.withWatermark("updated_at", lateness).groupBy(
        F.window("updated_at", "1 day").alias("w"), "property_type"
    ).agg(F.count(F.lit(1)).alias("upserts"), F.avg("price").alias("average_price"))
    day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("w.start")) / F.lit(DAY_MICROS)).cast("int"))
    return per_day.select(day.alias("day"), "property_type", "upserts", "average_price")


def start_daily_prices(raw: DataFrame, location: str, checkpoint: str,
                       trigger: dict = ALL_AVAILABLE) -> StreamingQuery:
    def save(batch: DataFrame, batch_id: int) -> None:
        _upsert_result(batch, location, ["day", "property_type"], batch_id)

    with sorted_within_tasks(raw.sparkSession):
        return _start(daily_prices(raw), None, checkpoint, trigger, mode="update", batch_fn=save)


# --- late revisions -------------------------------------------------------------------
#
# <root>/log      every valid message with the newest earlier revision, partitioned by batch_id
# <root>/newest   versioned table of each listing's newest revision, mark = last batch in it
#
# A batch that is replayed appends the same rows again; readers drop repeats.

SEEN_SCHEMA = "feed_id long, id string, updated_at timestamp, newer_updated_at timestamp, batch_id long"
#: Feed id that stands for all earlier batches.
EARLIER = -(1 << 62)


def newest_revisions(spark: SparkSession, root: str, before_batch: int) -> DataFrame:
    """(id, updated_at): the newest revision of listings seen before ``before_batch``; an id may come up repeatedly."""
    commit = current_commit(spark, f"{root}/newest")
    none = spark.range(0).select(F.col("id").cast("string"), F.lit(None).cast("timestamp").alias("updated_at"))
    seen = none if commit is None else spark.read.parquet(commit[0])
    if path_exists(spark, f"{root}/log"):
        after = -1 if commit is None else commit[1]
        log = spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/log")
        seen = seen.unionByName(log.where(F.col("batch_id").between(after + 1, before_batch - 1)).select("id", "updated_at"))
    return seen


def start_late_revisions(valid: DataFrame, root: str, checkpoint: str, trigger: dict = ALL_AVAILABLE,
                         compact_every: int = 10) -> StreamingQuery:
    """Compare each valid message with the newest earlier revision of its listing.

    Earlier batches enter as one more message per listing, and only for
    listings that the batch touches; ``max_before`` spreads busy listings.
    """
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("feed_id", "id", "updated_at")
        earlier = newest_revisions(spark, root, batch_id).join(rows.select("id").distinct(), "id", "left_semi")
        earlier = earlier.groupBy("id").agg(F.max("updated_at").alias("updated_at")).withColumn("feed_id", F.lit(EARLIER))
        seen = max_before(rows.unionByName(earlier), "id", "feed_id", "updated_at", "newer_updated_at")
        seen.where(F.col("feed_id") > EARLIER).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "append").partitionBy("batch_id").parquet(f"{root}/log")
        commit = current_commit(spark, f"{root}/newest")
        if (batch_id + 1) % compact_every == 0 and (commit is None or commit[1] < batch_id):
            publish(newest_revisions(spark, root, batch_id + 1).groupBy("id").agg(F.max("updated_at").alias("updated_at")),
                    f"{root}/newest", mark=batch_id)

    return _start(valid, None, checkpoint, trigger, batch_fn=apply_batch)


def read_late_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages that arrived after a newer revision of the same listing."""
    return spark.read.schema(SEEN_SCHEMA).parquet(f"{root}/log").where(
        F.col("newer_updated_at") > F.col("updated_at")).drop("batch_id").distinct()


def read_result(spark: SparkSession, location: str) -> DataFrame:
    return read_published(spark, location)



# --- final results of the stream jobs stated in DuckDB SQL over the whole tables ---------

STREAM_INGEST_FEED_SQL = feed.PARSE_LISTING_FEED_SQL

STREAM_UPSERT_RECORDS_SQL = feed.MERGE_FEED_INTO_RECORDS_SQL

STREAM_TOP_CITIES_SQL = reports.top_cities_sql("(" + feed.MERGE_FEED_INTO_RECORDS_SQL + ") AS merged", "city.name")

STREAM_LATE_REVISIONS_SQL = feed.STREAM_LATE_REVISIONS_SQL

STREAM_HOURLY_ARRIVALS_SQL = "WITH" + feed.PARSED_CTE + """,
m AS (
  SELECT date_trunc('hour', received_at) AS window_start, source, count(*) AS messages
  FROM listing_feed GROUP BY ALL
), v AS (
  SELECT date_trunc('hour', received_at) AS window_start, source, count(*) AS valid,
         count(DISTINCT id) AS listings
  FROM parsed WHERE status = 'valid' GROUP BY ALL
)
SELECT m.window_start, m.source, m.messages, coalesce(v.valid, 0) AS valid, coalesce(v.listings, 0) AS listings
FROM m LEFT JOIN v ON m.window_start = v.window_start AND m.source = v.source
ORDER BY m.window_start, m.source
"""

STREAM_DAILY_PRICES_SQL = "WITH" + feed.PARSED_CTE + """,
u AS (
  SELECT p.updated_at, p.price, json_extract_string(p.j, '$.property_type') AS property_type
  FROM parsed p WHERE status = 'valid' AND op = 'upsert'
)
SELECT CAST(date_trunc('day', updated_at) AS DATE) AS day, property_type, count(*) AS upserts,
       avg(price) AS average_price
FROM u GROUP BY ALL
ORDER BY day, property_type NULLS LAST
"""
