"""Near-duplicate detection with SimHash fingerprints and a Gray-order index."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.operators.components import connected_components
from roomscope.llm.common import give_up, stored

_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b" " * 5)
#: Children of an index node.
FAN_OUT = 8
#: Fingerprints with one block value that meet in one task; larger sets are compared cell by cell.
CELL_ROWS = 32_768
#: Fingerprint and node pairs examined at once, which bounds a task's memory.
_PAIRS_AT_ONCE = 2_000_000


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash: a bit is set if over half of the shingles' XXH64 hashes (seed 42) have it.

    A-Z become a-z; words are separated by white space; repeated shingles count
    each time.  Fewer words than ``shingle`` form one shingle, none give 0.
    """
    words = (text or b"").translate(_FOLD).split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(min(shingle, len(words))))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        some = np.fromiter(islice(hashes, 1 << 16), "<u8", min(1 << 16, count - start))
        ones += np.unpackbits(some.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint): each document's fingerprint as a signed 64-bit number."""
    def hashed(batches):
        give_up()
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [key, "fingerprint"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(hashed, rows.select(key).schema.add("fingerprint", "long"))


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit number in Gray order, where neighbours differ in one bit."""
    x = x.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        x ^= x >> np.uint64(shift)
    return x


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same label, the smallest position of their group."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(label, label[label]):
            label[:] = label[label]


class GrayIndex:
    """Index of fingerprints in groups, for finding the members of a group within some bits.

    Fingerprints are sorted by group and Gray rank.  Every FAN_OUT neighbours
    form a node, and every FAN_OUT nodes one above it, up to one root a group.
    A node holds the bits in which all that lies below it agree, less those its
    parents hold already.  A search adds up the bits that differ from root to
    leaf and leaves a node, with all below it, once they are more than allowed.
    """

    def __init__(self, group: np.ndarray, prints: np.ndarray):
        order = np.lexsort((gray_rank(prints), group))
        self.group, self.prints = group[order], prints[order]
        ends = np.arange(len(order)) + 1
        level = {"group": self.group, "all": self.prints, "any": self.prints, "last": ends - 1}
        self.levels = [level]
        while len(np.unique(level["group"])) < len(level["group"]):
            first = np.flatnonzero(np.r_[True, np.diff(level["group"]) != 0])
            within = np.arange(len(level["group"])) - np.repeat(first, np.diff(np.r_[first, len(level["group"])]))
            starts = np.flatnonzero(within % FAN_OUT == 0)
            stops = np.r_[starts[1:], len(within)]
            level = {
                "group": level["group"][starts], "starts": starts, "stops": stops, "last": level["last"][stops - 1],
                "all": np.bitwise_and.reduceat(level["all"], starts), "any": np.bitwise_or.reduceat(level["any"], starts),
            }
            self.levels.append(level)
        known = np.zeros(len(level["group"]), np.uint64)
        for upper, level in zip([None, *self.levels[::-1]], self.levels[::-1]):
            if upper is not None:
                known = np.repeat(known | upper["own"], upper["stops"] - upper["starts"])
            level["own"] = ~(level["all"] ^ level["any"]) & ~known

    def groups(self, distance: int) -> np.ndarray:
        """For each fingerprint the position of the first one that it is linked to, directly or by others."""
        label = np.arange(len(self.prints))
        sizes = np.diff(np.r_[np.flatnonzero(np.r_[True, np.diff(self.group) != 0]), len(self.group)])
        cost = np.cumsum(np.repeat(sizes, sizes))
        roots = np.searchsorted(self.levels[-1]["group"], self.group)
        start = 0
        while start < len(label):
            spent = cost[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(cost, spent + _PAIRS_AT_ONCE, "right")))
            query = np.arange(start, stop)
            node, differ = roots[query], np.zeros(len(query), np.uint8)
            for depth in range(len(self.levels) - 1, -1, -1):
                level = self.levels[depth]
                differ = differ + np.bitwise_count((self.prints[query] ^ level["all"][node]) & level["own"][node])
                near = (differ <= distance) & (level["last"][node] > query)
                query, node, differ = query[near], node[near], differ[near]
                if depth:
                    fan = level["stops"][node] - level["starts"][node]
                    shift = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
                    query, differ = np.repeat(query, fan), np.repeat(differ, fan)
                    node = np.repeat(level["starts"][node], fan) + shift
            _merge(label, query, node)
            start = stop
        return label


def _blocks(distance: int) -> list[Column]:
    """A fingerprint's bits in distance + 1 blocks: two that differ in ``distance`` bits agree in a block."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("value"))
        for k, (low, high) in enumerate(zip(edges, edges[1:]))
    ]


def near_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """(fingerprint, root): links that join all fingerprints within ``distance`` bits of each other.

    ``prints`` holds distinct fingerprints.  Those that share a block of bits
    meet in one task, which indexes them and returns one link for each instead
    of all pairs.  If more than CELL_ROWS share a block, as with thousands of
    copies of one text, they are dealt into parts and each two parts meet in a
    task of their own, so no task grows with the largest group.
    """
    keyed = prints.select("fingerprint", F.explode(F.array(*_blocks(distance))).alias("at")).select("fingerprint", "at.*")
    crowded = keyed.groupBy("block", "value").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    celled = (
        keyed.join(crowded, ["block", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("fingerprint", F.xxhash64("block", "value", F.least("part", "other"), F.greatest("part", "other")).alias("cell"))
    )

    def linked(cell, found):
        index = GrayIndex(cell, found.view(np.uint64))
        label = index.groups(distance)
        own = np.flatnonzero(label != np.arange(len(label)))
        values = index.prints.view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(values[own]), pa.array(values[label[own]])], ["fingerprint", "root"])

    def searched(batches):
        """Batches come sorted by cell; the last cell of a batch may go on in the next."""
        cells, founds, rows = [], [], 0
        for batch in batches:
            cell, found = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 0))
            cells.append(cell)
            founds.append(found)
            rows += len(cell)
            if rows >= 8 * CELL_ROWS:
                cell, found = np.concatenate(cells), np.concatenate(founds)
                cut = int(np.searchsorted(cell, cell[-1]))
                if cut:
                    yield linked(cell[:cut], found[:cut])
                cells, founds, rows = [cell[cut:]], [found[cut:]], len(cell) - cut
        if rows:
            yield linked(np.concatenate(cells), np.concatenate(founds))

    return celled.repartition("cell").sortWithinPartitions("cell").mapInArrow(searched, "fingerprint long, root long")


def near_copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: (key, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest key that links lead to, the
    document's own included (NULL only if all keys of the group are NULL).
    ``fingerprint`` is written as 16 hexadecimal digits.  NULL and empty texts
    have fingerprint zero and are linked like any other.  Documents that share
    a fingerprint are one entry of the search however many they are.
    """
    rows = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    joined = connected_components(near_links(prints, distance), "fingerprint", "root").withColumnRenamed("node", "fingerprint")
    grouped = prints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(lowest, "component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
