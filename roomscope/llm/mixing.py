"""Mixing sources to target weights: quotas by min-cost flow, then a seeded choice of documents."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope.llm.common import SPACES, stored

#: Leading bits of a document's random place that split a pattern into parts of bounded size.
_PART_BITS = 16
#: Rows of a table with one row a pattern that is broadcast, at most.
MOST_BROADCAST = 100_000


def quotas(sizes: list[int], weights: list[float], total: float, limit: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``limit`` times its size; what is cut is shared again."""
    target, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left, weight = total - sum(target[i] for i in range(len(sizes)) if i not in free), sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= limit * sizes[i]}
        for i in full or free:
            target[i] = limit * sizes[i] if full else left * weights[i] / weight
        free = free - full if full else set()
    return target


def route(capacity: list[int], members: list[list[int]], quota: list[float], repeats: int) -> list[int]:
    """Words that each pattern of sources gives, so that the quotas are met at the least cost.

    ``members[p]`` are the sources that count words of pattern ``p`` as theirs.
    The n-th use of a pattern's words costs n, so every pattern is used once
    before any is repeated where the quotas allow.  The source that can get
    more words at the least cost is served next: by a pattern of its own, or
    by one that takes over from another source, which frees words for it.
    Only existing links are looked at, so sources that share no words cost
    next to nothing.
    """
    flow: list[dict[int, int]] = [{} for _ in capacity]
    given, missing = [0] * len(capacity), [round(q) for q in quota]
    patterns: list[list[int]] = [[] for _ in quota]
    for p, sources in enumerate(members):
        for s in sources if capacity[p] else ():
            patterns[s].append(p)
    cheapest = [[(1, p) for p in own] for own in patterns]

    def own(s: int) -> tuple[int, int] | None:
        """Cost and number of the cheapest pattern of a source that has words left."""
        while cheapest[s]:
            cost, p = cheapest[s][0]
            now = given[p] // capacity[p] + 1
            if now == cost:
                return cost, p
            heapq.heappop(cheapest[s])
            if now <= repeats:
                heapq.heappush(cheapest[s], (now, p))
        return None

    def way(s: int, least: int) -> tuple[int, int, list[tuple[int, int]]] | None:
        """Cost and first pattern of the cheapest way to words for ``s``, and who then gives more to whom, from that pattern on."""
        best, reached, seen, queue = None, {s: None}, set(), [s]
        for source in queue:
            found = own(source)
            if found and (best is None or found[0] < best[0]):
                best = (*found, source)
                if best[0] <= least:
                    break
            for p in patterns[source]:
                if p not in seen:
                    seen.add(p)
                    for other, amount in flow[p].items():
                        if amount and other not in reached:
                            reached[other] = (p, source)
                            queue.append(other)
        if best is None:
            return None
        cost, first, source = best
        path = [(first, source)]
        while reached[path[-1][1]]:
            path.append(reached[path[-1][1]])
        return cost, first, path

    waiting = [(1, s) for s, amount in enumerate(missing) if amount > 0]
    while waiting:
        least, s = heapq.heappop(waiting)
        found = way(s, least)
        if found is None:
            continue
        cost, first, path = found
        if cost == least:
            left = [(p, source) for (_, source), (p, _) in zip(path, path[1:])]
            amount = min(missing[s], capacity[first] - given[first] % capacity[first], *(flow[p][source] for p, source in left))
            for p, source in path:
                flow[p][source] = flow[p].get(source, 0) + amount
            for p, source in left:
                flow[p][source] -= amount
            given[first] += amount
            missing[s] -= amount
        if missing[s] > 0:
            heapq.heappush(waiting, (cost, s))
    return given


def _broadcast(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has few enough ``rows``; a larger one is shuffled."""
    return F.broadcast(table) if rows <= MOST_BROADCAST else table


def mixture(docs: DataFrame, sources: str, key: str = "doc_id", text: str = "text", weights: tuple = (3, 1, 2),
            share: float = 1.5, repeats: int = 2, seed: int = 7) -> DataFrame:
    """One row per document: (key, sources, size, source_sizes, targets, copies).

    ``sources`` is an array column: all the sources that a document belongs to
    (a NULL element is a source too, a NULL array counts as one).  A
    document's size is its number of words.  Sources, in code point order with
    NULL last, weigh ``weights`` in turn and share ``share`` times all words;
    no target exceeds ``repeats`` times its source's size.  ``copies`` says how
    often the mix takes the document, 0 to ``repeats``; the choice depends on
    the key and ``seed`` only.  ``source_sizes`` and ``targets`` follow the
    order of ``sources``.

    Word capacity is summed by membership pattern, and only these totals, one
    row a pattern, reach the driver; sources are few next to documents.
    Within a pattern, documents are taken in a random order up to its share.
    The place where that order is cut comes from sums over 65,536 parts of it
    and the rows of one part, so no task reads a whole source.  One more
    document, whose size is nearest to what is missing, closes the gap.
    """
    known = F.coalesce(F.col(sources), F.array(F.lit(None).cast("string")))
    rows = stored(docs.select(
        F.col(key).alias("id"), F.array_sort(F.array_distinct(known)).alias("pattern"),
        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES.replace("[", "[^"))).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
        F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(2**63 - 1)).alias("draw"),
    ), "document-sizes")
    spark = docs.sparkSession
    patterns = [(tuple(r["pattern"]), r["size"]) for r in rows.groupBy("pattern").agg(F.sum("size").alias("size")).collect()]
    patterns.sort(key=lambda x: [(s is None, s or "") for s in x[0]])
    names = sorted({s for pattern, _ in patterns for s in pattern}, key=lambda s: (s is None, s or ""))
    place = {name: k for k, name in enumerate(names)}
    members = [[place[s] for s in pattern] for pattern, _ in patterns]
    capacity = [size for _, size in patterns]
    sizes = [0] * len(names)
    for size, own in zip(capacity, members):
        for k in own:
            sizes[k] += size
    target = quotas(sizes, [weights[k % len(weights)] for k in range(len(names))], share * sum(capacity), repeats)
    given = route(capacity, members, target, repeats)

    plan = spark.createDataFrame(
        [(list(p), g // max(c, 1), g % max(c, 1), [sizes[k] for k in m], [float(target[k]) for k in m])
         for (p, c), m, g in zip(patterns, members, given)],
        "pattern array<string>, whole long, rest long, source_sizes array<long>, targets array<double>")
    planned = rows.join(_broadcast(plan, len(patterns)), "pattern")
    order = F.struct("draw", "row")

    # Where the random order of each pattern is cut: first the part, then the row within it.
    part = F.shiftright("draw", 63 - _PART_BITS)
    before = Window.partitionBy("pattern").orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = (
        planned.where("rest > 0").groupBy("pattern", "rest", part.alias("part")).agg(F.sum("size").alias("size"))
        .withColumn("reached", F.sum("size").over(before)).where("reached > rest")
        .groupBy("pattern").agg(F.min("part").alias("part"), F.min_by(F.col("rest") - F.col("reached") + F.col("size"), "part").alias("room"))
    )
    within = Window.partitionBy("pattern").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = _broadcast(spark.createDataFrame(cuts.collect(), "pattern array<string>, part long, room long"), len(patterns))
    ends = (
        rows.join(cut, "pattern").where(part == F.col("part"))
        .withColumn("reached", F.sum("size").over(within)).where("reached > room")
        .groupBy("pattern").agg(F.min(order).alias("end"), F.min_by(F.col("room") - F.col("reached") + F.col("size"), order).alias("gap"))
    )
    end = _broadcast(spark.createDataFrame(ends.collect(), "pattern array<string>, end struct<draw long, row long>, gap long"), len(patterns))
    misses = F.abs(F.col("size") - F.col("gap"))
    closing = (
        rows.join(end, "pattern").where((order >= F.col("end")) & (misses < F.col("gap")))
        .groupBy("pattern").agg(F.min_by("row", F.struct(misses, "draw", "row")).alias("closing"))
    )
    closing = _broadcast(spark.createDataFrame(closing.collect(), "pattern array<string>, closing long"), len(patterns))
    closes = F.coalesce(F.col("row") == F.col("closing"), F.lit(False))
    chosen = (F.col("rest") > 0) & ((order < F.col("end")) | closes)
    return planned.join(end, "pattern", "left").join(closing, "pattern", "left").select(
        F.col("id").alias(key), F.col("pattern").alias("sources"), "size", "source_sizes", "targets",
        (F.col("whole") + chosen.cast("long")).alias("copies"))
