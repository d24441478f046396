"""Groups of sets that have most of their members in common."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from roomscope.operators.components import connected_components
from roomscope.operators.lookup import look_up
from roomscope.session import run_folder

#: MinHash bands and hashes in each: sets of similarity 0.8 share a band with a chance of 0.998, those of 0.5 with one of 0.27.
BANDS, ROWS = 20, 6
#: Sets that each is compared with in a band key, at most: those before it in the order of further hashes, which alike sets share.
NEAR = 50
#: Members with a short code, the most frequent ones; others take four times the room.
SHORT = 1 << 15

_DRAW = np.random.default_rng(7)
_FACTORS, _TERMS = (_DRAW.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _encoded(hashes: pa.ListArray, frequent: np.ndarray) -> pa.Array:
    """Sets of 64-bit hashes as bytes: two for each of the ``frequent`` ones (sorted), eight with 60 bits of the hash for others."""
    flat, sizes = hashes.flatten().to_numpy(), hashes.value_lengths().to_numpy()
    place = np.minimum(np.searchsorted(frequent, flat), len(frequent) - 1)
    rare = frequent[place] != flat
    units = np.where(rare, 4, 1)
    ends = np.cumsum(units)
    code = np.zeros(int(ends[-1]) if len(ends) else 0, "<u2")
    code[(ends - units)[~rare]] = place[~rare]
    for n in range(4):
        code[(ends - units)[rare] + n] = SHORT | (flat[rare] >> (15 * n)) & (SHORT - 1)
    bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes)])] * 2
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(code)])


def _decoded(codes: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """(members, bounds): a number for each member of the sets in turn, and where each set begins and the last ends."""
    codes = codes.to_pylist()
    code = np.frombuffer(b"".join(codes), "<u2").astype(np.uint64)
    lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 2
    long = np.flatnonzero(code >= SHORT).reshape(-1, 4)
    first = code < SHORT
    first[long[:, 0]] = True
    for n in range(1, 4):
        code[long[:, 0]] |= code[long[:, n]] << np.uint64(16 * n)
    bounds = np.concatenate([[0], np.cumsum(first)])[np.concatenate([[0], np.cumsum(lengths)])]
    return code[first], bounds


def _with_bands(batches):
    """Adds to each set its band keys and, for each, its place among the sets with that key: further hashes, a byte of each."""
    for batch in batches:
        members, bounds = _decoded(batch.column("members"))
        hashes = _mixed(members)
        lowest = np.stack([np.minimum.reduceat(hashes * a + b, bounds[:-1]) for a, b in zip(_FACTORS, _TERMS)]) if len(hashes) else np.zeros((BANDS * ROWS, 0), np.uint64)
        bands, orders = np.zeros((2, batch.num_rows, BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(batch.num_rows, band, np.uint64)
            for row in lowest[band * ROWS: (band + 1) * ROWS]:
                key = _mixed(key ^ row) + np.uint64(1)
            bands[:, band] = key
            for n in range(8):
                orders[:, band] = orders[:, band] << np.uint64(8) | lowest[((band + 1) * ROWS + n) % len(lowest)] & np.uint64(255)
        starts = pa.array(np.arange(batch.num_rows + 1) * BANDS, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *(pa.ListArray.from_arrays(starts, pa.array(x.ravel().view(np.int64))) for x in (bands, orders))],
            [*batch.schema.names, "bands", "orders"])


def _linked(rows: pa.RecordBatch, similarity: float) -> pa.RecordBatch:
    """(set, root) for sets joined by chains of similar ones, among neighbours with one band key; ``rows`` are sorted."""
    band = rows.column("band").to_numpy()
    same = band[1:] == band[:-1]
    rows = rows.filter(pa.array(np.concatenate([same, [False]]) | np.concatenate([[False], same])))
    band, number = rows.column("band").to_numpy(), rows.column("set").to_numpy()
    members, bounds = _decoded(rows.column("members"))
    sizes, group = np.diff(bounds), np.arange(len(band))
    starts = np.flatnonzero(np.diff(band, prepend=~band[:1]))
    position = group - starts[np.searchsorted(starts, group, "right") - 1] if len(band) else group
    # Sets differ in at least as many members as these sums of one bit a member differ in bits.
    bit = _mixed(members) & np.uint64(255)
    sums = np.stack([np.bitwise_xor.reduceat(np.where(bit >> np.uint64(6) == n, np.uint64(1) << (bit & np.uint64(63)), np.uint64(0)), bounds[:-1])
                     for n in range(4)], axis=1) if len(band) else np.zeros((0, 4), np.uint64)
    sets: dict[int, frozenset] = {}

    def content(k: int) -> frozenset:
        if k not in sets:
            sets[k] = frozenset(members[bounds[k]: bounds[k + 1]].tolist())
        return sets[k]

    def similar(a: int, b: int) -> bool:
        shared = len(content(a) & content(b))
        return shared >= similarity * (len(content(a)) + len(content(b)) - shared) - 1e-9

    later = group
    for step in range(1, NEAR + 1):
        later = later[position[later] >= step]
        if not len(later):
            break
        apart = later[group[later] != group[later - step]]
        most = (sizes[apart] + sizes[apart - step]) * (1 - similarity) / (1 + similarity) + 1e-6
        apart = apart[np.bitwise_count(sums[apart] ^ sums[apart - step]).sum(axis=1) <= most]
        ends = np.array([k for k in apart.tolist() if similar(k, k - step)], np.int64)
        while (group[ends] != group[ends - step]).any():
            low = np.minimum(group[ends], group[ends - step])
            np.minimum.at(group, group[ends], low)
            np.minimum.at(group, group[ends - step], low)
            while (group != group[group]).any():
                group = group[group]
    root = np.full(len(band), np.iinfo(np.int64).max)
    np.minimum.at(root, group, number)
    joined = root[group] != number
    return pa.RecordBatch.from_arrays([pa.array(number[joined]), pa.array(root[group][joined])], ["set", "root"])


def similar_groups(sets: DataFrame, key: str, members: str, similarity: float) -> DataFrame:
    """(key, group): rows of ``sets`` linked by chains of similar ones, with the smallest key of their group.

    ``members`` holds distinct text; two rows are similar if what they
    share is at least ``similarity`` of what either has.  Only groups of two
    or more are returned.  Equal sets are compared once and always share a
    group.  Candidates come from MinHash bands, and each is checked by all its
    members, so links can be missed but not invented.

    Sets travel to their band keys in a short code and are compared there with
    up to NEAR neighbours.  What leaves a band key is one link for each set, so
    the data moved grows with the sets, not with the pairs that are alike.
    """
    spark, folder = sets.sparkSession, run_folder(sets.sparkSession, "similar-groups")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    hashed = store(sets.where(F.size(members) > 0).select(
        F.col(key), F.array_sort(F.transform(members, lambda x: F.xxhash64(x))).alias("members")), "hashed")
    counts = hashed.select(F.explode("members").alias("member")).groupBy("member").count()
    frequent = np.sort(np.array([r["member"] for r in counts.orderBy(F.desc("count"), "member").limit(SHORT).collect()] or [0], np.int64))

    def encode(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _encoded(batch.column(1), frequent)], [key, "members"])

    named = store(hashed.mapInArrow(encode, hashed.select(key).schema.add("members", "binary")), "named")
    distinct = named.groupBy("members").agg(F.min(key).alias("low"), F.count(F.lit(1)).alias("rows")).withColumn("set", F.monotonically_increasing_id())
    keys = [StructField(name, ArrayType(LongType())) for name in ("bands", "orders")]
    distinct = store(distinct.mapInArrow(_with_bands, StructType([*distinct.schema, *keys])), "distinct")

    def link(batches):
        last = []
        for batch in batches:
            rows = pa.Table.from_batches([*last, batch]).combine_chunks().to_batches()
            yield from (_linked(x, similarity) for x in rows)
            last = [x.slice(max(0, x.num_rows - NEAR)) for x in rows]

    keyed = distinct.select("set", "members", F.inline(F.arrays_zip("bands", "orders")).alias("band", "order"))
    near = keyed.repartitionByRange("band", "order").sortWithinPartitions("band", "order", "set")
    links = store(near.mapInArrow(link, "set long, root long"), "links")
    groups = connected_components(links, "set", "root").withColumnRenamed("node", "set")
    labelled = distinct.select("set", "members", "low", "rows").join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
    found = labelled.groupBy("component").agg(F.min("low").alias("group"), F.sum("rows").alias("all")).where(F.col("all") > 1)
    table = store(labelled.join(found, "component").select("members", "group", "rows"), "groups")
    return look_up(named, table, ["members"], "rows").select(key, "group")
