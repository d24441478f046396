"""The listing message feed: validation, redelivery removal and merging into records.

Each feed row carries one JSON payload.  Payloads are parsed once into
Spark's VARIANT type, whose per-field type tags tell a JSON number from
text holding a number, a JSON null from a missing field, and an object from
any other JSON value, all inside the JVM.

Rules, applied in this order to each row that is not a redelivery (a row
whose payload text equals that of a row with a smaller feed_id):

* ``malformed``     the payload is not one JSON object
* ``missing_id``    id absent, null, empty or not text
* ``bad_op``        op is not ``upsert`` or ``delete``
* ``bad_time``      updated_at absent or not an ISO-8601 UTC timestamp
* ``bad_price``     price present, not null, and neither a number nor text of a plain decimal
* ``bad_bedrooms``  bedrooms present, not null, and neither an integer nor text of digits

The first failing rule is the row's quarantine reason; rows passing all are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope.operators.latest import latest_per_key
from roomscope.operators.running import DEFAULT_BUCKET_WIDTH, max_before
from roomscope.schemas import CITY_TYPE, HOST_TYPE, NESTED_COLUMNS

REASONS = ["malformed", "missing_id", "bad_op", "bad_time", "bad_price", "bad_bedrooms"]

# updated_at must look like 2025-06-01T03:08:44Z (fraction optional, Z or a zero offset).
ISO_UTC = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)\z"
PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
# Text of valid JSON that opens with a brace, after JSON whitespace, is an object.
OBJECT_TEXT = r"\A[ \t\n\r]*\{"
# A payload is parsed as the first element of an array that this text ends, so that nothing can follow its object.
END_MARK = "~end"
PLAIN_DIGITS = r"\A[0-9]+\z"

_INTEGER_TAGS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_NUMBER_TAGS = _INTEGER_TAGS + ["FLOAT", "DOUBLE"]

PARSED_COLUMNS = [
    "feed_id", "received_at", "status", "reason", "id", "op", "updated_at", "price", "bedrooms",
]
PARSED_PAYLOAD = "parsed_payload"


def _tag(v: Column, field: str) -> Column:
    """Type tag of a top-level field: NULL if absent, 'VOID' for JSON null, else e.g. 'STRING'."""
    return F.schema_of_variant(F.variant_get(v, f"$[0].{field}", "variant"))


def _is_number(tag: Column) -> Column:
    return tag.isin(_NUMBER_TAGS) | tag.startswith("DECIMAL")


def _is_integer(tag: Column) -> Column:
    return tag.isin(_INTEGER_TAGS) | tag.rlike(r"^DECIMAL\(\d+,0\)$")


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Drop redeliveries: per payload text keep only the row with the smallest feed_id.

    ``row_number() <= 1`` per payload is planned with a WindowGroupLimit on
    each map task, so repeats of a hot payload are folded before the shuffle.
    """
    return latest_per_key(feed.select("feed_id", "received_at", "source", "payload"), ["payload"],
                          [F.col("feed_id").asc()])


def classify(messages: DataFrame) -> DataFrame:
    """Validate each message; add status, reason and the parsed fields.

    Output columns: the input's columns, then status, reason, id, op,
    updated_at, price, bedrooms, and ``parsed_payload`` (a VARIANT array whose
    first element is the payload, from which ``with_record_fields`` takes the record fields where
    they are needed).

    The payload is parsed once per row by a generator over a one-element
    array.  Generator output cannot be replaced by its defining expression,
    so a filter on the status that the optimizer moves around (for instance
    below a grouping on the payload) reads the parsed value instead of
    parsing the text again for every field it mentions, and the rules
    themselves are evaluated once per row.
    """
    with_v = messages.select(*messages.columns, F.explode(F.array(
        F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(f',"{END_MARK}"]'))))).alias("_v"))
    v = F.col("_v")
    parsed = with_v.select(
        *messages.columns, "_v",
        _tag(v, "id").alias("_id_t"),
        _tag(v, "op").alias("_op_t"),
        _tag(v, "updated_at").alias("_ts_t"),
        _tag(v, "price").alias("_price_t"),
        _tag(v, "bedrooms").alias("_beds_t"),
        F.try_variant_get(v, "$[0].id", "string").alias("_id"),
        F.try_variant_get(v, "$[0].op", "string").alias("_op"),
        F.try_variant_get(v, "$[0].updated_at", "string").alias("_ts"),
        F.try_variant_get(v, "$[0].price", "string").alias("_price_s"),
        F.try_variant_get(v, "$[0].bedrooms", "string").alias("_beds_s"),
    )
    price_t, beds_t = F.col("_price_t"), F.col("_beds_t")
    ts_value = F.col("_ts").try_cast("timestamp")
    price_ok = (
        price_t.isNull() | (price_t == "VOID") | _is_number(price_t)
        | ((price_t == "STRING") & F.col("_price_s").rlike(PLAIN_DECIMAL))
    )
    beds_ok = (
        beds_t.isNull() | (beds_t == "VOID") | _is_integer(beds_t)
        | ((beds_t == "STRING") & F.col("_beds_s").rlike(PLAIN_DIGITS))
    )
    bedrooms = F.col("_beds_s").try_cast("decimal(38,0)").try_cast("long")
    beds_ok = beds_ok & (F.col("_beds_s").isNull() | bedrooms.isNotNull())
    alone = (F.try_variant_get(v, "$[1]", "string") == END_MARK) & F.variant_get(v, "$[2]", "variant").isNull()
    reason = (
        F.when(v.isNull() | ~F.coalesce(alone, F.lit(False)) | ~F.col("payload").rlike(OBJECT_TEXT), "malformed")
        .when(~F.coalesce((F.col("_id_t") == "STRING") & (F.col("_id") != ""), F.lit(False)), "missing_id")
        .when(~F.coalesce((F.col("_op_t") == "STRING") & F.col("_op").isin("upsert", "delete"), F.lit(False)),
              "bad_op")
        .when(~F.coalesce((F.col("_ts_t") == "STRING") & F.col("_ts").rlike(ISO_UTC) & ts_value.isNotNull(),
                          F.lit(False)), "bad_time")
        .when(~F.coalesce(price_ok, F.lit(False)), "bad_price")
        .when(~F.coalesce(beds_ok, F.lit(False)), "bad_bedrooms")
    )
    valid = reason.isNull()
    out = parsed.select(
        *messages.columns,
        F.when(valid, F.lit("valid")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
        F.when(valid, F.col("_id")).alias("id"),
        F.when(valid, F.col("_op")).alias("op"),
        F.when(valid, ts_value).alias("updated_at"),
        F.when(valid, F.col("_price_s").try_cast("double")).alias("price"),
        F.when(valid, bedrooms).alias("bedrooms"),
        v.alias(PARSED_PAYLOAD),
    )
    # Re-emit the finished columns through a generator as well: a filter on the
    # status then stays above the rules instead of being pushed beneath them
    # and evaluating the whole rule chain a second time.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def with_record_fields(messages: DataFrame) -> DataFrame:
    """Replace ``parsed_payload`` by the record fields name, host, city, property_type, room_type, amenities.

    Nested values are read from their JSON values (absent fields NULL, extra
    fields ignored).  Apply it after filtering to the messages that need
    them: the nested casts cost more than the validation itself.
    """
    v = F.col(PARSED_PAYLOAD)
    return messages.select(
        *[c for c in messages.columns if c != PARSED_PAYLOAD],
        F.try_variant_get(v, "$[0].name", "string").alias("name"),
        F.try_variant_get(v, "$[0].host", HOST_TYPE.simpleString()).alias("host"),
        F.try_variant_get(v, "$[0].city", CITY_TYPE.simpleString()).alias("city"),
        F.try_variant_get(v, "$[0].property_type", "string").alias("property_type"),
        F.try_variant_get(v, "$[0].room_type", "string").alias("room_type"),
        F.try_variant_get(v, "$[0].amenities", "array<string>").alias("amenities"),
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Redeliveries dropped, every other message validated (see ``classify``)."""
    return classify(first_deliveries(feed))


def parse_listing_feed(feed: DataFrame) -> DataFrame:
    """One row per first delivery: status, reason and, for valid rows, the parsed fields."""
    return parse_feed(feed).select(*PARSED_COLUMNS)


def feed_quality_by_source(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per source, how many messages were redelivered, valid, or quarantined for each reason.

    One grouped count runs over every raw row (outcome NULL: the source's
    total) together with the first deliveries (outcome: valid or the
    reason); a window over that small result turns each total into the
    redelivery count (total minus first deliveries).  The parsed feed is
    referenced once, so payloads are parsed once.
    """
    parsed = parse_feed(feed) if parsed is None else parsed
    everything = feed.select("source", F.lit(None).cast("string").alias("outcome")).unionByName(
        parsed.select("source", F.coalesce("reason", F.lit("valid")).alias("outcome")))
    counts = everything.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("n"))
    first = F.sum(F.when(F.col("outcome").isNotNull(), F.col("n"))).over(Window.partitionBy("source"))
    is_total = F.col("outcome").isNull()
    out = counts.select(
        "source",
        F.when(is_total, F.lit("redelivery")).otherwise(F.col("outcome")).alias("outcome"),
        F.when(is_total, F.col("n") - F.coalesce(first, F.lit(0))).otherwise(F.col("n")).alias("messages"),
    )
    return out.where(F.col("messages") > 0).orderBy("source", "outcome")


def valid_messages(parsed: DataFrame) -> DataFrame:
    """The valid rows of a parsed feed."""
    return parsed.where(F.col("status") == "valid")


REVISION_COLUMNS = NESTED_COLUMNS + ["op", "updated_at", "feed_id"]


def base_revisions(records: DataFrame) -> DataFrame:
    """Records as revisions older than any message: op upsert, no time or feed id.

    Copies of a record (rows equal in id are equal) need no separate
    de-duplication: the per-id pick of the latest revision keeps one of them,
    which saves a full shuffle of the records.
    """
    return records.select(
        *NESTED_COLUMNS,
        F.lit("upsert").alias("op"),
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("long").alias("feed_id"),
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Each id's winning revision, deletes included: greatest (updated_at, feed_id), NULL oldest.

    One ``latest_per_key``: a single shuffle by id with a partial top-1 on
    each map task.  The winner is a maximum, so repeated or reordered
    revisions give the same result.
    """
    return latest_per_key(
        revisions.select(*REVISION_COLUMNS), ["id"],
        [F.col("updated_at").desc_nulls_last(), F.col("feed_id").desc_nulls_last()],
    )


def surviving_records(latest: DataFrame) -> DataFrame:
    """Records whose winning revision is an upsert (winning deletes remove the id)."""
    return latest.where(F.col("op") == "upsert").select(*NESTED_COLUMNS)


def apply_messages(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Apply valid upserts and deletes to nested records by id; the latest revision wins.

    The base rows enter as revisions older than every message.  Applying the
    same messages again, or in any grouping or order, gives the same table.
    """
    return surviving_records(latest_revisions(base_revisions(records).unionByName(messages.select(*REVISION_COLUMNS))))


def merge_feed_into_records(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Nested records after applying every valid message of the raw feed."""
    return apply_messages(records, with_record_fields(valid_messages(parse_feed(feed))))


def late_revisions(valid: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Valid messages that arrived after a newer revision of the same listing.

    For each message, the greatest updated_at among the same id's messages
    with a smaller feed_id (``max_before``, balanced even when one listing
    has a huge number of messages); the message is late when that is greater
    than its own.
    """
    seen = max_before(valid.select("feed_id", "id", "updated_at"), "id", "feed_id", "updated_at",
                      "newer_updated_at", bucket_width)
    return seen.where(F.col("newer_updated_at") > F.col("updated_at")).orderBy("feed_id")


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL, over listing_feed and listing_records.

PARSED_CTE = r"""
firsts AS (
  SELECT * FROM listing_feed
  QUALIFY row_number() OVER (PARTITION BY payload ORDER BY feed_id) = 1
), j AS (
  SELECT feed_id, received_at, source, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM firsts
), t AS (
  SELECT *,
         json_type(j, '$.id') AS id_t, json_extract_string(j, '$.id') AS id_s,
         json_type(j, '$.op') AS op_t, json_extract_string(j, '$.op') AS op_s,
         json_type(j, '$.updated_at') AS ts_t, json_extract_string(j, '$.updated_at') AS ts_s,
         json_type(j, '$.price') AS price_t, json_extract_string(j, '$.price') AS price_s,
         json_type(j, '$.bedrooms') AS beds_t, json_extract_string(j, '$.bedrooms') AS beds_s
  FROM j
), r AS (
  SELECT *,
    CASE
      WHEN j IS NULL THEN 'malformed'
      WHEN NOT coalesce(id_t = 'VARCHAR' AND id_s <> '', false) THEN 'missing_id'
      WHEN NOT coalesce(op_t = 'VARCHAR' AND op_s IN ('upsert', 'delete'), false) THEN 'bad_op'
      WHEN NOT coalesce(ts_t = 'VARCHAR'
                        AND regexp_full_match(ts_s, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)')
                        AND TRY_CAST(ts_s AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_time'
      WHEN NOT (price_t IS NULL OR price_t = 'NULL' OR price_t IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                OR (price_t = 'VARCHAR' AND regexp_full_match(price_s, '[0-9]+(\.[0-9]+)?'))) THEN 'bad_price'
      WHEN NOT (beds_t IS NULL OR beds_t = 'NULL' OR beds_t IN ('UBIGINT', 'BIGINT')
                OR (beds_t = 'VARCHAR' AND regexp_full_match(beds_s, '[0-9]+'))) THEN 'bad_bedrooms'
    END AS reason
  FROM t
), parsed AS (
  SELECT feed_id, received_at, source, j,
         CASE WHEN reason IS NULL THEN 'valid' ELSE 'quarantined' END AS status, reason,
         CASE WHEN reason IS NULL THEN id_s END AS id,
         CASE WHEN reason IS NULL THEN op_s END AS op,
         CASE WHEN reason IS NULL THEN CAST(TRY_CAST(ts_s AS TIMESTAMPTZ) AS TIMESTAMPTZ) END AS updated_at,
         CASE WHEN reason IS NULL THEN TRY_CAST(price_s AS DOUBLE) END AS price,
         CASE WHEN reason IS NULL THEN TRY_CAST(beds_s AS BIGINT) END AS bedrooms
  FROM r
)"""

PARSE_LISTING_FEED_SQL = "WITH" + PARSED_CTE + """
SELECT feed_id, received_at, status, reason, id, op, updated_at, price, bedrooms
FROM parsed ORDER BY feed_id
"""

FEED_QUALITY_BY_SOURCE_SQL = "WITH" + PARSED_CTE + """,
kept AS (
  SELECT source, coalesce(reason, 'valid') AS outcome, count(*) AS messages FROM parsed GROUP BY ALL
), redelivered AS (
  SELECT f.source, 'redelivery' AS outcome, f.n - coalesce(k.n, 0) AS messages
  FROM (SELECT source, count(*) AS n FROM listing_feed GROUP BY source) f
  LEFT JOIN (SELECT source, count(*) AS n FROM parsed GROUP BY source) k USING (source)
)
SELECT * FROM kept
UNION ALL
SELECT * FROM redelivered WHERE messages > 0
ORDER BY source, outcome
"""

STREAM_LATE_REVISIONS_SQL = "WITH" + PARSED_CTE + """,
v AS (SELECT * FROM parsed WHERE status = 'valid'),
w AS (
  SELECT feed_id, id, updated_at,
         max(updated_at) OVER (PARTITION BY id ORDER BY feed_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_updated_at
  FROM v
)
SELECT * FROM w WHERE newer_updated_at > updated_at ORDER BY feed_id
"""

MERGE_FEED_INTO_RECORDS_SQL = "WITH" + PARSED_CTE + """,
msgs AS (
  SELECT id,
         json_extract_string(j, '$.name') AS name,
         TRY_CAST(json_extract(j, '$.host') AS STRUCT(id VARCHAR, name VARCHAR, location VARCHAR,
                                                      response_rate DOUBLE)) AS host,
         TRY_CAST(json_extract(j, '$.city') AS STRUCT(name VARCHAR, country VARCHAR)) AS city,
         price, bedrooms,
         json_extract_string(j, '$.property_type') AS property_type,
         json_extract_string(j, '$.room_type') AS room_type,
         TRY_CAST(json_extract(j, '$.amenities') AS VARCHAR[]) AS amenities,
         op, updated_at, feed_id
  FROM parsed WHERE status = 'valid'
), base AS (
  SELECT DISTINCT ON (id) id, name, host, city, price, bedrooms, property_type, room_type, amenities,
         'upsert' AS op, CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS BIGINT) AS feed_id
  FROM listing_records
), latest AS (
  SELECT * FROM (SELECT * FROM base UNION ALL SELECT * FROM msgs)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST,
                                                   feed_id DESC NULLS LAST) = 1
)
SELECT id, name, host, city, price, bedrooms, property_type, room_type, amenities
FROM latest WHERE op = 'upsert'
"""
