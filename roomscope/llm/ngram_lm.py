"""Stupid-backoff language-model scores of documents from n-gram counts over the whole corpus."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import stored
from roomscope.llm.simhash import _FOLD

#: What a lower order's probability is multiplied by for each step of backing off.
BACKOFF = 0.4
#: Distinct n-grams of one order that a range of hashes holds on average, which bounds a task's memory.
RANGE_GRAMS = 2_000_000
#: Bits of an n-gram's hash beyond those that count all words: one n-gram in a million is taken for another.
SPARE_BITS = 20
#: Documents and words in a batch, about; a document is never split.
BATCH_DOCUMENTS, BATCH_WORDS = 4_000, 1_500_000


def _squeezed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueezed(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, count).T).view("<u8").ravel()


def _grams(words: np.ndarray, sizes: np.ndarray, vocabulary: np.ndarray, order: int, unused: np.uint64):
    """For n = 1 to ``order``: hash of the n-gram that ends at each word, and whether the document has one there.

    The last ``unused`` bits of the hashes are 0.
    """
    hashes = gram = vocabulary[words]
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    yield gram >> unused << unused, place >= 0
    for n in range(2, order + 1):
        gram = np.r_[np.zeros(1, np.uint64), gram[:-1]] * np.uint64(0x9E3779B97F4A7C15) ^ hashes
        gram = (gram ^ gram >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        yield gram >> unused << unused, place >= n - 1


def document_scores(docs: DataFrame, key: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """One row per document: (key, words, log_score, mean_log_score).

    Words are separated by white space, A-Z count as a-z.  A word's score is
    the share of its n-gram among those with the same first n - 1 words; where
    that n-gram occurs in no other document, it is BACKOFF times the score of
    the next shorter one.  A word found in no other document counts as half an
    occurrence.  Counts cover the whole corpus less the document itself, so a
    text can't vouch for itself.  ``log_score`` is the sum of natural
    logarithms, 0 for a text without words, whose mean is NULL.

    Documents are taken in batches.  A batch's distinct n-grams with their
    counts go to count tables split by ranges of the n-gram's hash, meet those
    of all other batches there, and return with the totals.  An n-gram thus
    travels once a batch, however frequent it is.
    """
    def encode(keys, split):
        number = defaultdict(count().__next__)
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.uint32)
        vocabulary = np.fromiter(map(xxhash.xxh64_intdigest, number, repeat(0)), np.uint64, len(number))
        lists = [keys, pa.array(map(len, split), pa.int64()), pa.array(vocabulary.view(np.int64))]
        return pa.RecordBatch.from_arrays(
            [*(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists), pa.array([_squeezed(words)], pa.binary())],
            ["keys", "sizes", "vocabulary", "words"])

    def encoded(batches):
        for batch in batches:
            start, split, size = 0, [], 0
            for at, x in enumerate(batch.column(1), 1):
                split.append((x.as_py() or b"").translate(_FOLD).split())
                size += len(split[-1])
                if len(split) == BATCH_DOCUMENTS or size >= BATCH_WORDS or at == batch.num_rows:
                    yield encode(batch.column(0).slice(start, at - start), split)
                    start, split, size = at, [], 0

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    kind = rows.schema[key].dataType.simpleString()
    batches = stored(
        rows.mapInArrow(encoded, f"keys array<{kind}>, sizes array<long>, vocabulary array<long>, words binary")
        .withColumn("batch", F.monotonically_increasing_id()), "encoded-batches")
    total = batches.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 0
    ranges = max(1, -(-total // RANGE_GRAMS))
    unused = np.uint64(max(0, 64 - SPARE_BITS - int(total).bit_length()))

    def unpack(batch, at):
        sizes, vocabulary = (batch.column(x).slice(at, 1).flatten().to_numpy(zero_copy_only=False) for x in ("sizes", "vocabulary"))
        return _unsqueezed(batch.column("words")[at].as_py(), int(sizes.sum())).astype(np.int64), sizes, vocabulary

    def distinct(batches):
        """A batch's n-grams and their counts, one row for each order and range."""
        for batch in batches:
            for at in range(batch.num_rows):
                words, sizes, vocabulary = unpack(batch, at)
                for n, (gram, there) in enumerate(_grams(words, sizes, vocabulary.view(np.uint64), order, unused), 1):
                    gram, uses = np.unique(gram[there], return_counts=True)
                    part = ((gram >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                    ends = np.searchsorted(part, np.arange(ranges + 1))
                    steps = np.diff(gram, prepend=np.uint64(0))  # sorted, so that steps are smaller numbers
                    steps[ends[:-1][ends[:-1] < ends[1:]]] = gram[ends[:-1][ends[:-1] < ends[1:]]]
                    cuts = list(zip(ends, ends[1:]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(ranges, batch.column("batch")[at].as_py())), pa.array(np.full(ranges, n, np.int32)),
                         pa.array(np.arange(ranges, dtype=np.int32)), pa.array(np.diff(ends)),
                         pa.array([_squeezed(steps[a:b] >> unused) for a, b in cuts], pa.binary()),
                         pa.array([_squeezed(uses[a:b]) for a, b in cuts], pa.binary())],
                        ["batch", "n", "range", "kinds", "steps", "uses"])

    def totalled(key, table):
        """Totals over all batches for one order and range, in each batch's own order of n-grams."""
        sizes = table.column("kinds").to_pylist()
        steps, uses = ([_unsqueezed(x, size) for x, size in zip(table.column(name).to_pylist(), sizes)] for name in ("steps", "uses"))
        grams, place = np.unique(np.concatenate([np.cumsum(x << unused, dtype=np.uint64) for x in steps]), return_inverse=True)
        totals = np.bincount(place, np.concatenate(uses), len(grams)).astype(np.int64)[place]
        ends = np.cumsum([0, *sizes])
        order, part = (pa.array(np.full(len(sizes), x.as_py()), pa.int32()) for x in key)
        return pa.table({"batch": table.column("batch"), "n": order, "range": part, "kinds": table.column("kinds"),
                         "totals": pa.array([_squeezed(totals[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())})

    counted = batches.select("batch", "words", "sizes", "vocabulary").mapInArrow(
        distinct, "batch long, n int, range int, kinds long, steps binary, uses binary"
    ).groupBy("n", "range").applyInArrow(totalled, "batch long, n int, range int, kinds long, totals binary")
    # By order, then range: the ascending order of hashes that a batch's distinct n-grams have.
    answers = counted.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("n", "range", "kinds", "totals"))).alias("totals"))

    def scored(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                words, sizes, vocabulary = unpack(batch, at)
                answer = batch.column("totals")[at].as_py() or []
                totals = np.concatenate([np.zeros(0, np.int64), *(_unsqueezed(x["totals"], x["kinds"]).astype(np.int64) for x in answer)])
                doc, start = np.repeat(np.arange(len(sizes)), sizes), 0
                others = total - np.repeat(sizes, sizes)
                score = shorter = None
                for gram, there in _grams(words, sizes, vocabulary.view(np.uint64), order, unused):
                    kinds, kind_at = np.unique(gram[there], return_inverse=True)
                    _, own_at, own = np.unique(doc[there] * len(kinds) + kind_at, return_inverse=True, return_counts=True)
                    elsewhere = np.zeros(len(words))
                    elsewhere[there] = totals[start: start + len(kinds)][kind_at] - own[own_at]
                    start += len(kinds)
                    if score is None:
                        score = np.log(np.maximum(elsewhere, 0.5) / np.maximum(others, 1))
                    else:
                        context = np.r_[np.zeros(1), shorter[:-1]]
                        seen = (elsewhere > 0) & (context > 0)
                        score = np.where(seen, np.log(np.where(seen, elsewhere, 1) / np.where(seen, context, 1)),
                                         score + np.where(there, np.log(BACKOFF), 0))
                    shorter = elsewhere
                sums = np.bincount(doc, score, len(sizes)) if len(doc) else np.zeros(len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys").slice(at, 1).flatten(), pa.array(sizes), pa.array(sums)], [key, "words", "log_score"])

    return (
        batches.join(answers, "batch", "left").mapInArrow(scored, rows.select(key).schema.add("words", "long").add("log_score", "double"))
        .withColumn("mean_log_score", F.when(F.col("words") > 0, F.col("log_score") / F.col("words")))
    )
