"""Repeatable synthetic nested listings, generated as a Spark job of any size.

Rows come from ``spark.range`` and every value is a hash-keyed draw (see
``roomscope.functions.draws``), so a (n, seed) pair gives the same rows on
any cluster, partition count or execution order, and no value is produced on
the driver.  Names are composed from small syllable lists rather than taken
from a fixed list of real places or people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomscope.functions.draws import choice, shuffled_prefix, uniform, uniform_int, uuid4_text
from roomscope.plans.views import listing_preview
from roomscope.schemas import NESTED_COLUMNS
from roomscope.sources.listing_json import write_listing_json, write_listing_sample

# The eight amenities a generated listing draws from, and the three room types.
AMENITIES = ["Wifi", "Kitchen", "Washer", "Dryer", "Air conditioning", "Heating", "TV", "Pool"]
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room"]

# Domain bounds of generated values.
MIN_AMENITIES, MAX_AMENITIES = 3, 8
MIN_BEDROOMS, MAX_BEDROOMS = 1, 5
MIN_RESPONSE_RATE, MAX_RESPONSE_RATE = 0.5, 1.0
# A listing's band is stretched by m in [0.8, 1.2], then its price by a factor in [0.9, 1.1].
BAND_STRETCH = (0.8, 1.2)
PRICE_NOISE = (0.9, 1.1)
PRICE_FLOOR_FACTOR = round(BAND_STRETCH[0] * PRICE_NOISE[0], 6)
PRICE_CEILING_FACTOR = round(BAND_STRETCH[1] * PRICE_NOISE[1], 6)

# Syllables for invented place and person names.
_PLACE_HEADS = ["North", "South", "East", "West", "Lake", "River", "Stone", "Green", "Fair", "High",
                "Low", "Oak", "Ash", "Red", "Bright", "Cold", "Fort", "Port", "Mount", "New"]
_PLACE_TAILS = ["ford", "field", "haven", "wood", "bury", "ton", "ridge", "dale", "port", "mouth",
                "view", "stead", "shire", "brook", "cliff", "gate", "hill", "moor", "water", "well"]
_GIVEN = ["Ada", "Bela", "Caro", "Dima", "Elin", "Faro", "Gala", "Hugo", "Ines", "Jory", "Kira", "Lune",
          "Mira", "Nils", "Otto", "Pia", "Quin", "Rosa", "Sami", "Tova", "Ugo", "Vera", "Wim", "Xeni"]
_FAMILY_HEADS = ["Dal", "Fal", "Gor", "Hes", "Ivo", "Kel", "Mar", "Nor", "Orl", "Pel", "Ros", "Sel", "Tor"]
_FAMILY_TAILS = ["sen", "well", "mont", "by", "feld", "ova", "ton", "den", "holm", "ley"]
_COUNTRY_HEADS = ["Bre", "Fal", "Hol", "Kal", "Mor", "Ner", "Pel", "Gres", "Val", "Ost"]
_COUNTRY_TAILS = ["vonia", "lowen", "lin", "tberg", "avel", "ith", "lucia", "ham Isles", "moria", "ria"]


def _place(seed: int, salt: str, key: Column) -> Column:
    return F.concat(choice(seed, f"{salt}:head", key, _PLACE_HEADS), choice(seed, f"{salt}:tail", key, _PLACE_TAILS))


def _person(seed: int, salt: str, key: Column) -> Column:
    return F.concat(
        choice(seed, f"{salt}:given", key, _GIVEN), F.lit(" "),
        choice(seed, f"{salt}:fhead", key, _FAMILY_HEADS), choice(seed, f"{salt}:ftail", key, _FAMILY_TAILS),
    )


def _country(seed: int, key: Column) -> Column:
    return F.concat(choice(seed, "country:head", key, _COUNTRY_HEADS), choice(seed, "country:tail", key, _COUNTRY_TAILS))


def numbered_bands(bands: DataFrame) -> DataFrame:
    """Price bands with ``type_index`` 1..n in property-type order (one row per type)."""
    types = bands.select("property_type", "low_price", "high_price").dropDuplicates(["property_type"])
    return types.withColumn("type_index", F.row_number().over(Window.orderBy("property_type")))


def price_draw(seed: int, key: Column, low: Column, high: Column) -> Column:
    """m ~ U(0.8, 1.2); p ~ U(low*m, high*m); price = round(p * U(0.9, 1.1), 2)."""
    m = F.lit(BAND_STRETCH[0]) + F.lit(BAND_STRETCH[1] - BAND_STRETCH[0]) * uniform(seed, "price:stretch", key)
    p = low * m + (high * m - low * m) * uniform(seed, "price:level", key)
    noise = F.lit(PRICE_NOISE[0]) + F.lit(PRICE_NOISE[1] - PRICE_NOISE[0]) * uniform(seed, "price:noise", key)
    return F.round(p * noise, 2)


def amenities_draw(seed: int, key: Column) -> Column:
    """3 to 8 distinct amenities in random order (size uniform, then a random permutation's prefix)."""
    k = uniform_int(seed, "amenities:count", key, MIN_AMENITIES, MAX_AMENITIES).cast("int")
    return shuffled_prefix(seed, "amenities:order", key, AMENITIES, k)


def generate_listings(spark: SparkSession, bands: DataFrame, n: int, seed: int,
                      start: int = 0, keep_sequence: bool = False) -> DataFrame:
    """``n`` nested listings (rows ``start`` .. ``start + n - 1`` of the seed's sequence).

    Property types are uniform over the price band table's types: each row
    draws a type number and joins the numbered bands on it, so the type list
    never passes through the driver; adaptive execution broadcasts the bands
    when they are measured to be small.
    """
    numbered = numbered_bands(bands)
    n_types = numbered.count()
    seq = F.col("seq")
    rows = spark.range(start, start + n).withColumnRenamed("id", "seq").select(
        "seq",
        uuid4_text(seed, "id", seq).alias("id"),
        _place(seed, "name", seq).alias("name"),
        F.struct(
            uuid4_text(seed, "host:id", seq).alias("id"),
            _person(seed, "host:name", seq).alias("name"),
            _place(seed, "host:location", seq).alias("location"),
            F.round(F.lit(MIN_RESPONSE_RATE) + F.lit(MAX_RESPONSE_RATE - MIN_RESPONSE_RATE)
                    * uniform(seed, "host:rate", seq), 2).alias("response_rate"),
        ).alias("host"),
        F.struct(_place(seed, "city", seq).alias("name"), _country(seed, seq).alias("country")).alias("city"),
        uniform_int(seed, "bedrooms", seq, MIN_BEDROOMS, MAX_BEDROOMS).alias("bedrooms"),
        uniform_int(seed, "property_type", seq, 1, n_types).cast("int").alias("type_index"),
        choice(seed, "room_type", seq, ROOM_TYPES).alias("room_type"),
        amenities_draw(seed, seq).alias("amenities"),
    )
    priced = rows.join(numbered, "type_index")
    out = priced.select(
        "seq", "id", "name", "host", "city",
        price_draw(seed, F.col("seq"), F.col("low_price"), F.col("high_price")).alias("price"),
        "bedrooms", "property_type", "room_type", "amenities",
    )
    return out if keep_sequence else out.drop("seq")


def generate_prices(records: DataFrame, bands: DataFrame, seed: int) -> DataFrame:
    """A repeatable price per distinct listing id from its type's band; NULL for an unknown type.

    Draws are keyed by the listing id, so a listing's price does not depend on
    what else is in the input.
    """
    listings = records.select("id", "property_type").dropDuplicates(["id"])
    banded = listings.join(bands.select("property_type", "low_price", "high_price"), "property_type", "left")
    return banded.select("id", price_draw(seed, F.col("id"), F.col("low_price"), F.col("high_price")).alias("price"))


def generate_amenities(records: DataFrame, seed: int) -> DataFrame:
    """A repeatable amenity list per distinct listing id."""
    return records.select("id").distinct().select("id", amenities_draw(seed, F.col("id")).alias("amenities"))


def record_json_bytes() -> Column:
    """UTF-8 size of a nested record written as compact JSON plus its newline."""
    return F.octet_length(F.to_json(F.struct(*NESTED_COLUMNS), {"ignoreNullFields": "false"})) + F.lit(1)


BLOCK = 1024


def _first_crossing(sizes: DataFrame, order: str, size: str, target: int, carried: int):
    """(order value, running total) of the first row whose running total reaches ``target``, or None.

    A running sum over an ordered window of ``sizes`` (a small table).
    """
    running = sizes.withColumn(
        "run", F.lit(carried) + F.sum(size).over(
            Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    hit = running.where(F.col("run") >= target).agg(F.min(F.struct(order, "run")).alias("h")).first()["h"]
    return None if hit is None else (int(hit[order]), int(hit["run"]))


def batches_to_target(spark: SparkSession, bands: DataFrame, seed: int, target_bytes: int,
                      batch: int) -> tuple[int, int]:
    """(number of whole batches, their JSON size): the fewest batches reaching ``target_bytes``.

    A one-batch pilot gives a first guess of the batch count.  Sizes are then
    summed per batch in one distributed aggregate and per block of 1,024
    batches; a running total over the blocks finds the block where the target
    is crossed, and a running total inside that block finds the batch.  Both
    running totals cover small tables whatever the target.  If the guess
    falls short, the next batches are generated and the total carries on.
    """
    pilot = generate_listings(spark, bands, batch, seed).agg(F.sum(record_json_bytes()).alias("b")).first()["b"]
    guess = max(1, -(-target_bytes // max(int(pilot), 1))) + 2
    start, carried = 0, 0
    while True:
        more = generate_listings(spark, bands, guess * batch, seed, start=start * batch, keep_sequence=True)
        per_batch = more.groupBy(F.floor(F.col("seq") / batch).alias("b")).agg(
            F.sum(record_json_bytes()).alias("size")
        ).withColumn("block", F.floor(F.col("b") / BLOCK))
        per_block = per_batch.groupBy("block").agg(F.sum("size").alias("size"))
        block_hit = _first_crossing(per_block, "block", "size", target_bytes, carried)
        if block_hit is not None:
            block, through_block = block_hit
            block_size = per_block.where(F.col("block") == block).first()["size"]
            inside = per_batch.where(F.col("block") == block)
            b, total = _first_crossing(inside, "b", "size", target_bytes, through_block - int(block_size))
            return b + 1, total
        carried += int(per_batch.agg(F.sum("size")).first()[0])
        start += guess
        guess = max(1, guess // 2)


def generate_listing_files(spark: SparkSession, bands: DataFrame, full_location: str, sample_location: str,
                           seed: int, target_bytes: int = 73_400_320, batch: int = 1_000,
                           sample_size: int = 50, preview: bool = True) -> DataFrame:
    """Generate whole batches until their JSON reaches ``target_bytes``; write the set and a sample.

    Returns (dataset, records, bytes) for the full set and the sample, sizes
    as compact JSON lines.  The sample is the first ``sample_size`` records in
    generation order, written as an indented JSON array.
    """
    batches, full_bytes = batches_to_target(spark, bands, seed, target_bytes, batch)
    records = batches * batch
    listings = generate_listings(spark, bands, records, seed, keep_sequence=True)
    write_listing_json(listings.drop("seq"), full_location)
    write_listing_sample(listings, sample_location, [F.col("seq")], n=sample_size)
    sample = listings.where(F.col("seq") < sample_size)
    if preview:
        listing_preview(sample.drop("seq")).show(truncate=False)
    sample_stats = sample.agg(F.count(F.lit(1)).alias("records"), F.sum(record_json_bytes()).alias("bytes"))
    full = spark.createDataFrame([("full", records, full_bytes)], "dataset string, records long, bytes long")
    return full.unionByName(sample_stats.select(F.lit("sample").alias("dataset"), "records", "bytes"))


# --- checking records against the generator's domains ---------------------------------

UUID4 = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}\z"
DOMAIN_RULES = ["price", "type", "room", "bedrooms", "rate", "amenities", "ids", "place"]


def domain_failures(records: DataFrame, bands: DataFrame) -> DataFrame:
    """Every record with one boolean column per rule: true where the rule fails."""
    banded = records.join(
        bands.select("property_type", "low_price", "high_price", F.lit(True).alias("_banded")),
        "property_type", "left",
    )
    price, am, rate = F.col("price"), F.col("amenities"), F.col("host.response_rate")
    fails = {
        "price": price.isNull() | F.col("_banded").isNull()
        | (price < F.round(F.col("low_price") * PRICE_FLOOR_FACTOR, 6))
        | (price > F.round(F.col("high_price") * PRICE_CEILING_FACTOR, 6)),
        "type": F.col("_banded").isNull(),
        "room": ~F.coalesce(F.col("room_type").isin(ROOM_TYPES), F.lit(False)),
        "bedrooms": ~F.coalesce(F.col("bedrooms").between(MIN_BEDROOMS, MAX_BEDROOMS), F.lit(False)),
        "rate": ~F.coalesce(rate.between(MIN_RESPONSE_RATE, MAX_RESPONSE_RATE), F.lit(False)),
        "amenities": am.isNull() | (F.size(am) < MIN_AMENITIES) | (F.size(am) > MAX_AMENITIES)
        | (F.size(F.array_distinct(am)) != F.size(am))
        | F.exists(am, lambda x: x.isNull() | ~x.isin(AMENITIES)),
        "ids": ~F.coalesce(F.col("id").rlike(UUID4), F.lit(False)),
        "place": F.col("city").isNull() | F.col("city.name").isNull(),
    }
    return banded.select(*NESTED_COLUMNS, *[F.coalesce(c, F.lit(True)).alias(f"fails_{r}") for r, c in fails.items()])


def listing_domain_check(failures: DataFrame) -> DataFrame:
    """(rule, failing, total) for every rule, zero counts included: one aggregate, then unpivot."""
    counts = failures.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(f"fails_{r}")).alias(r) for r in DOMAIN_RULES],
    )
    pairs = ", ".join(f"'{r}', `{r}`" for r in DOMAIN_RULES)
    return counts.selectExpr(f"stack({len(DOMAIN_RULES)}, {pairs}) AS (rule, failing)", "total").select(
        "rule", F.col("failing").cast("long").alias("failing"), F.col("total").cast("long").alias("total")
    )


def failing_rows(failures: DataFrame) -> DataFrame:
    """Records failing at least one rule, with the names of the rules they fail."""
    names = F.filter(
        F.array(*[F.when(F.col(f"fails_{r}"), F.lit(r)) for r in DOMAIN_RULES]), lambda x: x.isNotNull()
    )
    return failures.select(*NESTED_COLUMNS, names.alias("failed_rules")).where(F.size("failed_rules") > 0)


LISTING_DOMAIN_CHECK_SQL = r"""
WITH b AS (
  SELECT r.*, p.low_price, p.high_price, p.property_type IS NOT NULL AS banded
  FROM listing_records r LEFT JOIN price_bands p ON r.property_type = p.property_type
), f AS (
  SELECT
    coalesce(price IS NULL OR NOT banded OR price < low_price * 0.72 OR price > high_price * 1.32, true) AS price,
    NOT banded AS type,
    NOT coalesce(room_type IN ('Entire home/apt', 'Private room', 'Shared room'), false) AS room,
    NOT coalesce(bedrooms BETWEEN 1 AND 5, false) AS bedrooms,
    NOT coalesce(host.response_rate BETWEEN 0.5 AND 1.0, false) AS rate,
    coalesce(amenities IS NULL OR len(amenities) < 3 OR len(amenities) > 8
             OR len(list_distinct(amenities)) <> len(amenities)
             OR len(list_filter(amenities, lambda x: x IS NULL OR x NOT IN
                    ('Wifi', 'Kitchen', 'Washer', 'Dryer', 'Air conditioning', 'Heating', 'TV', 'Pool'))) > 0,
             true) AS amenities,
    NOT coalesce(regexp_full_match(id,
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-4[0-9a-fA-F]{3}-[89abAB][0-9a-fA-F]{3}-[0-9a-fA-F]{12}'), false) AS ids,
    city IS NULL OR city.name IS NULL AS place
  FROM b
)
SELECT rule, CAST(failing AS BIGINT) AS failing, CAST((SELECT count(*) FROM f) AS BIGINT) AS total
FROM (
  SELECT 'price' AS rule, count_if(price) AS failing FROM f UNION ALL
  SELECT 'type', count_if(type) FROM f UNION ALL
  SELECT 'room', count_if(room) FROM f UNION ALL
  SELECT 'bedrooms', count_if(bedrooms) FROM f UNION ALL
  SELECT 'rate', count_if(rate) FROM f UNION ALL
  SELECT 'amenities', count_if(amenities) FROM f UNION ALL
  SELECT 'ids', count_if(ids) FROM f UNION ALL
  SELECT 'place', count_if(place) FROM f
)
"""

