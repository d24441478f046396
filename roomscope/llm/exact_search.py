"""Exact top-k search by inner product over whole tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a candidate block and of a query block: what one task holds at a time.
CANDIDATES = 8_192
QUERIES = 512


def integer_vectors(vectors: DataFrame, key: str = "vec_id", values: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, weights): each component times ``scale``, rounded down.

    Vectors that are NULL or have a NULL, infinite or NaN component are left out.
    """
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(values).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(key).alias("id"), F.transform(values, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights"))


def _in_blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Distinct vectors dealt into blocks of about ``size``, one row a block, and the number of blocks.

    Equal rows have one id and so meet in one block.  A digest of its weights
    tells a vector from others with the same id.
    """
    blocks = max(1, -(-vectors.count() // size))
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(name)).agg(
        F.collect_set(F.struct("id", "weights")).alias("rows")).select(
        name, F.col("rows.id").alias(f"{name}_ids"), F.transform("rows", lambda x: F.size(x["weights"])).alias(f"{name}_sizes"),
        F.transform("rows", lambda x: F.xxhash64(x["weights"])).alias(f"{name}_digests"),
        F.flatten("rows.weights").alias(f"{name}_weights")), blocks


def _by_term(column: pa.ListArray, sizes: pa.ListArray) -> np.ndarray:
    """Weights of a block as one row a term; a shorter vector weighs 0 in the terms it lacks."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = sizes.flatten().to_numpy(zero_copy_only=False)
    table = np.zeros((lengths.max(initial=0), len(lengths)), np.int64)
    vector = np.repeat(np.arange(len(lengths)), lengths)
    table[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), vector] = flat
    return table


def best_in_block(query_ids, queries, ids, postings, k: int):
    """(place of the query, vector, score) of each query's k best vectors in a block, ties to the smaller id.

    Term at a time: each nonzero term of a query adds its weight times the
    term's postings to the query's array of scores.  A term that most vectors
    have keeps its postings as a full row, any other as positions and weights.
    """
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(postings).max(initial=0)) * max(1, len(postings))
    kind = np.int32 if largest < 2**31 else np.int64
    terms = []
    for row in postings.astype(kind):
        places = np.flatnonzero(row)
        terms.append((None, row) if 4 * len(places) > len(row) else (places, row[places]))
    scores, product = np.empty(len(ids), kind), np.empty(len(ids), kind)
    found = []
    for query, query_id in enumerate(query_ids):
        scores[:] = 0
        for term in np.flatnonzero(queries[: len(terms), query]):
            places, weights = terms[term]
            weight = kind(queries[term, query])
            if places is None:
                np.multiply(weights, weight, out=product)
                np.add(scores, product, out=scores)
            else:
                scores[places] += weights * weight
        own = ids == query_id
        scores[own] = np.iinfo(kind).min
        best = np.arange(len(ids))
        if len(ids) > k:
            least = np.partition(scores, len(ids) - k)[len(ids) - k]
            best = np.flatnonzero(scores >= least)
        best = best[~own[best]]
        best = best[np.lexsort((ids[best], -scores[best].astype(np.int64)))][:k]
        found.append((np.full(len(best), query), ids[best], scores[best].astype(np.int64)))
    return [np.concatenate(x) for x in zip(*found)]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products over all vectors.

    Both inputs are (id long, weights array<long>), as :func:`integer_vectors`
    makes them.  Every query meets every vector but those with its own id; ties
    go to the smaller id, and a query with fewer vectors than ``k`` gets all.
    Rows with equal id and weights count as one, both as queries and as
    matches.  Different vectors with one id each ask for their own ``k``
    matches, and each may be a match.
    Scores are exact as long as they fit into 64 bits.

    Both sides are dealt into blocks of bounded size.  A task scores one block
    of queries against one block of vectors and keeps ``k`` rows a query; these
    partial results are merged by a ranking per query.
    """
    asked, query_blocks = _in_blocks(queries, QUERIES, "query")
    held, vector_blocks = _in_blocks(vectors, CANDIDATES, "vector")
    met = held.withColumn("query", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(
        asked.withColumn("vector", F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)))), ["query", "vector"])

    def scored(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name).slice(at, 1) for name in batch.schema.names}
                query_ids, ids = (row[f"{x}_ids"].flatten().to_numpy(zero_copy_only=False) for x in ("query", "vector"))
                sides = [_by_term(row[f"{x}_weights"], row[f"{x}_sizes"]) for x in ("query", "vector")]
                place, found, scores = best_in_block(query_ids, sides[0], ids, sides[1], k)
                digests = row["query_digests"].flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (query_ids[place], digests[place], found, scores)],
                    ["query_id", "digest", "vec_id", "score"])

    best = Window.partitionBy("query_id", "digest").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(scored, "query_id long, digest long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
