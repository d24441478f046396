"""The trie of conversation beginnings: which conversations share their first turns, and what that saves."""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomscope.llm.common import stored

#: Turns of one conversation that a task puts in order, and levels of it in a shard, at most.
BAND = 1_000_000
#: Nodes in a shard, about, which bounds what a task's queue can hold.
SHARD_NODES = 500_000
#: Ids in one piece of the list of conversations that end at a node, at most.
PIECE = 512
#: A parent of more than one in this many of all nodes is sent to its children, so at most this many are.
FREQUENT = 1_000
_NODE = ["depth", "high", "low"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


def running(rows: DataFrame, key: str, order: str, ties: list[Column], fold, values: dict[str, Column], band: int = BAND) -> DataFrame:
    """``rows`` with a column for each of ``values``: its fold over the key's rows up to this one.

    ``fold`` is ``F.sum`` or ``F.bit_xor``; the whole number ``order`` sorts the
    rows, NULL first, then ``ties``.  Rows are folded in bands of ``band``
    consecutive numbers, whose totals are carried on, so that a key with very
    many rows is no single task's work.
    """
    place = [F.col(order).asc_nulls_first(), *ties]
    banded = rows.withColumn("_band", F.coalesce(F.floor(F.col(order) / band), F.lit(-(2**62))))
    for name, value in values.items():
        banded = banded.withColumn(f"_{name}", value)
    before = Window.partitionBy(key).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(key, "_band").orderBy(*place).rowsBetween(Window.unboundedPreceding, 0)
    carried = banded.groupBy(key, "_band").agg(*[fold(f"_{x}").alias(f"_{x}") for x in values]).select(
        key, "_band", *[F.coalesce(fold(f"_{x}").over(before), F.lit(0)).alias(f"_{x}_before") for x in values])
    joined = banded.join(carried, [key, "_band"])
    folded = {x: (F.col(f"_{x}_before"), fold(f"_{x}").over(so_far)) for x in values}
    return joined.select(
        *rows.columns, *[(a + b if fold is F.sum else a.bitwiseXOR(b)).alias(x) for x, (a, b) in folded.items()])


def _beginnings(turns: DataFrame, band: int) -> DataFrame:
    """One row per conversation and number of first turns: (conv, depth, high, low, parent_high, parent_low, chars).

    ``high`` and ``low`` tell a sequence of turns from all others: 128 bits
    that combine a hash of each turn and its place.
    """
    numbered = stored(running(turns, "conv", "turn", [F.col("digest")], F.sum, {"depth": F.lit(1).cast("long")}, band), "turns")
    terms = {name: F.xxhash64(F.lit(seed), "depth", "digest") for seed, name in enumerate(("high", "low"))}
    hashed = running(numbered.drop("turn"), "conv", "depth", [], F.bit_xor, terms, band)
    return hashed.select("conv", *_NODE, *[F.col(x).bitwiseXOR(term).alias(f"parent_{x}") for x, term in terms.items()], "chars")


def _forward(batches):
    """Subtree totals of the nodes of one shard, which come deepest level first.

    Each node takes the messages of its children from a priority queue and
    sends its own totals to its parent.  A message whose parent the shard
    doesn't have comes out as a row without ``n_convs``.
    """
    queue: list[tuple] = []
    names = ["conv", *_NODE, "parent_high", "parent_low", "n_convs", *_TOTALS]

    def lost(message):
        _, _, _, conv, depth, leaves, saved = message
        return conv, depth, None, None, None, None, None, None, leaves, saved

    def batch_of(rows):
        columns = list(zip(*rows)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    for batch in batches:
        rows = []
        for conv, depth, high, low, parent_high, parent_low, n_convs, childless, own in zip(*(x.to_pylist() for x in batch.columns)):
            here = (-depth, high, low)
            while queue and queue[0][:3] < here:
                rows.append(lost(heapq.heappop(queue)))
            children, leaves, saved = 0, int(childless), own
            while queue and queue[0][:3] == here:
                message = heapq.heappop(queue)
                children, leaves, saved = children + 1, leaves + message[5], saved + message[6]
            rows.append((conv, depth, high, low, parent_high, parent_low, n_convs, children, leaves, saved))
            if depth:
                heapq.heappush(queue, (1 - depth, parent_high, parent_low, conv, depth, leaves, saved))
        yield batch_of(rows)
    yield batch_of([lost(x) for x in queue])


def _from_other_shards(beginnings: DataFrame, roots: DataFrame, band: int) -> DataFrame:
    """What each shard root adds to the nodes above it: rows of (depth, high, low) and totals.

    The nodes above a root are the shorter beginnings of its conversation.  A
    very long conversation has a root in several shards: a node above some of
    them gets their sum, from the nearest.
    """
    deepest_first = Window.partitionBy("conv").orderBy(F.col("root").desc())
    spans = roots.withColumnRenamed("depth", "root").select(
        "conv", "root", F.coalesce(F.lead("root").over(deepest_first), F.lit(0)).alias("first"),
        *[F.sum(x).over(deepest_first).alias(x) for x in _TOTALS[1:]])
    spans = spans.withColumn("_band", F.explode(F.sequence(F.floor(F.col("first") / band), F.floor((F.col("root") - 1) / band))))
    reached = beginnings.withColumn("_band", F.floor(F.col("depth") / band)).join(spans, ["conv", "_band"]).where(
        (F.col("depth") >= F.col("first")) & (F.col("depth") < F.col("root")))
    return reached.select(*_NODE, (F.col("depth") == F.col("root") - 1).cast("long").alias("n_children"), *_TOTALS[1:])


def _ends(last: DataFrame) -> DataFrame:
    """(depth, high, low, ends_sha256): SHA-256 of the ids that end at a node, ascending and joined by commas."""
    pieces = last.groupBy(*_NODE, F.floor(F.col("conv") / PIECE).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda x: x.cast("string")), ",").alias("ids"))

    def digests(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*(batch.column(x).to_pylist() for x in (*_NODE, "ids"))):
                if here == node:
                    digest.update(b"," + ids.encode())
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = here, hashlib.sha256(ids.encode())
            yield rows_of(done)
        yield rows_of([(*node, digest.hexdigest())] if node else [])

    def rows_of(done):
        *node, digest = list(zip(*done)) or [[]] * 4
        return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in node), pa.array(digest, pa.string())], [*_NODE, "ends_sha256"])

    return pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").mapInArrow(
        digests, "depth long, high long, low long, ends_sha256 string")


def prefix_trie(conversations: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
                ids: DataFrame | None = None, band: int = BAND, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    Columns: ``conv_id``, the smallest id of the conversations that begin so;
    ``depth``, its number of turns; ``parent_conv_id``, that of the beginning
    one turn shorter; ``n_convs``, conversations that begin so; ``n_children``
    and ``n_leaves``, beginnings one turn longer and those that none continues;
    ``saved_tokens``, characters that needn't be processed again if this and
    all longer beginnings are processed once each; ``ends_sha256``, a digest of
    the ids of conversations that end here.

    Ids and ``order`` are whole numbers.  Turns are sorted by ``order``, NULL
    first; turns with the same number come in any order that depends on their
    content only, so repeated rows are turns said again.  A NULL role or text
    counts as empty, a row without id as none.  Conversations without a turn
    count if ``ids`` lists them.  Without any conversation there are no rows.

    Nodes are dealt to shards by their smallest conversation, so most have
    their parent with them.  Each shard passes totals upwards from its deepest
    level; what reaches the root of a shard's subtree is then added to all
    nodes above it.
    """
    part = [F.coalesce(F.col(x), F.lit("")) for x in (role, text)]
    turns = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("conv"), F.col(order).cast("long").alias("turn"),
        F.sha2(F.concat(F.length(part[0]).cast("string"), F.lit(":"), *part), 256).alias("digest"), F.length(part[1]).cast("long").alias("chars"))
    everyone = turns.select("conv") if ids is None else turns.select("conv").union(ids.where(F.col(key).isNotNull()).select(F.col(key).cast("long")))
    nothing, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    empty = everyone.distinct().select("conv", *[nothing.alias(x) for x in _NODE], none.alias("parent_high"), none.alias("parent_low"), nothing.alias("chars"))
    beginnings = stored(_beginnings(turns, band).unionByName(empty), "beginnings")
    last = beginnings.groupBy("conv").agg(F.max(F.struct(*_NODE)).alias("node")).select("conv", "node.*")

    counted = beginnings.withColumn("n_ends", nothing).unionByName(
        last.withColumn("n_ends", F.lit(1).cast("long")), allowMissingColumns=True)
    nodes = stored(counted.groupBy(*_NODE).agg(
        F.min("conv").alias("conv"), F.max("parent_high").alias("parent_high"), F.max("parent_low").alias("parent_low"),
        F.count("chars").alias("n_convs"), F.sum("n_ends").alias("n_ends"), F.max("chars").alias("chars")), "nodes")
    count = nodes.count()
    passed = stored(
        nodes.select("conv", *_NODE, "parent_high", "parent_low", "n_convs", (F.col("n_ends") == F.col("n_convs")).alias("childless"),
                     ((F.col("n_convs") - 1) * F.col("chars")).alias("own"))
        .repartitionByRange(-(-count // shard_nodes) or 1, "conv", F.floor(F.col("depth") / band)).sortWithinPartitions(F.col("depth").desc(), "high", "low")
        .mapInArrow(_forward, ", ".join(f"{x} long" for x in ["conv", *_NODE, "parent_high", "parent_low", "n_convs", *_TOTALS])), "shard-totals")
    below = _from_other_shards(beginnings, passed.where(F.col("n_convs").isNull()), band)
    totals = stored(passed.where(F.col("n_convs").isNotNull()).unionByName(below, allowMissingColumns=True).groupBy(*_NODE).agg(
        *[F.max(x).alias(x) for x in ("conv", "parent_high", "parent_low", "n_convs")], *[F.sum(x).alias(x) for x in _TOTALS]), "totals")

    often = F.col("n_children") * FREQUENT > count
    parents = totals.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                            F.col("conv").alias("parent_conv_id"), often.alias("often"))
    link = ["depth", "parent_high", "parent_low"]
    frequent, rare = F.broadcast(parents.where("often").drop("often")), parents.where("not often").drop("often")
    joined = totals.join(frequent, link, "left")
    settled = F.col("parent_conv_id").isNotNull() | (F.col("depth") == 0)
    linked = joined.where(settled).unionByName(joined.where(~settled).drop("parent_conv_id").join(rare, link))
    return linked.join(_ends(last), _NODE, "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", *_TOTALS,
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
