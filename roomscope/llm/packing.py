"""Best-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope.llm.common import kept, stored

#: Words whose ids a Python worker keeps; others are encoded again when they return.
KEPT_WORDS = 400_000
#: Bytes of text that a worker encodes at a time, about; a text is never split.
BATCH_BYTES = 4_000_000
#: Distinct words that are encoded together.
WORDS_AT_ONCE = 2_000
#: Parts that the pieces of one length are ranked in, so that a common length is no single task's work.
PARTS = 64
_MARK = "\x01"


def _lower(words: pa.Array) -> pa.Array:
    """Words in lower case, if that surely doesn't change their ids.

    Before some accents it would, as "ǰ" is one character and "J̌" is two; and special tokens such as <|endoftext|> have a case.
    """
    plain = pc.and_not(pc.string_is_ascii(words), pc.match_substring(words, "<|"))
    return pc.if_else(plain, pc.ascii_lower(words), words)


class WordEncoder:
    """Token ids of whole texts for a tokenizer that ignores case, drops white space and sets words apart.

    The ids of a text are then those of its words in turn.  The distinct words
    of some texts are looked up once; those not yet seen are encoded together,
    with a mark between them.  Known words and their ids are held in two
    columns, which take a few bytes a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._encode(_MARK)[0]
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.uint32()))

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: pa.Array) -> None:
        ids, sizes = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
        for start in range(0, len(words), WORDS_AT_ONCE):
            some = [w.decode("utf-8", "replace") for w in words.slice(start, WORDS_AT_ONCE).to_pylist()]
            if any(_MARK in w for w in some):
                each = [self._encode(w) for w in some]
                ids += each
                sizes.append(np.array([len(x) for x in each]))
            else:
                found = self._encode(f" {_MARK} ".join(some))
                marks = found == self.mark
                ids.append(found[~marks])
                sizes.append(np.diff(np.flatnonzero(marks), prepend=-1, append=len(found)) - 1)
        found = pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(ids)))
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, found])

    def _places(self, words: pa.Array) -> pa.Array:
        """Where each of these distinct words is among the known ones."""
        if len(self.words) > KEPT_WORDS:
            self._forget()
        known, at = len(self.words), pc.index_in(words, value_set=self.words)
        new = at.is_null()
        self._learn(words.filter(new))
        at = at.fill_null(0).to_numpy().copy()
        at[new.to_numpy(zero_copy_only=False)] = np.arange(known, len(self.words))
        return pa.array(at)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ends): the ids of all texts in turn, and where those of each text end; ``texts`` are bytes, none of them NULL."""
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        last = np.cumsum(words.value_lengths().to_numpy(zero_copy_only=False))
        coded = words.flatten().dictionary_encode()
        del words
        lower = _lower(coded.dictionary).dictionary_encode()
        which = self._places(lower.dictionary.view(pa.binary())).take(lower.indices).take(coded.indices)
        ends = np.zeros(len(which) + 1, np.int64)
        np.cumsum(self.ids.value_lengths().take(which).to_numpy(), out=ends[1:])
        return self.ids.take(which).flatten().to_numpy(), ends[last]


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: (key, piece, start, length, ids_crc32).

    A document is its token ids and ``end_id``; one of more than ``length`` ids
    is cut into pieces of that length, the last of which may be shorter.
    ``tokenizer`` is the path of a tokenizer file, the same on every machine.
    """
    def pieces(batches):
        encoder = kept(tokenizer, lambda: WordEncoder(tokenizer))
        for batch in batches:
            size = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1).tolist(), batch.num_rows]
            for first, stop in zip(cuts, cuts[1:]):
                ids, ends = encoder.encode(batch.column(1).slice(first, stop - first))
                ids = np.insert(ids, ends, end_id).astype("<u4")
                ends = ends + np.arange(1, len(ends) + 1)
                sizes = np.diff(ends, prepend=0)
                number = -(-sizes // length)
                at = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(at)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * length
                part = np.minimum(sizes[at] - start, length)
                raw, begin = memoryview(ids).cast("B"), 4 * (ends[at] - sizes[at] + start)
                sums = [zlib.crc32(raw[a: a + n]) for a, n in zip(begin.tolist(), (4 * part).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at + first)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, part, sums))],
                    [key, "piece", "start", "length", "ids_crc32"])
                del ids, raw
                pa.default_memory_pool().release_unused()

    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    schema = rows.select(key).schema
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(pieces, schema)


def best_fit(counts: dict[int, int], size: int) -> np.ndarray:
    """Best-fit packing of pieces given by how many there are of each length.

    Pieces of one length are alike, so a step settles all of them that meet
    sequences with one size of gap.  Lengths go from the longest down.  Each
    takes the smallest gap that it fits, by the rank of its pieces and of the
    sequences; the gaps shrink and the next step follows.  New sequences open
    when no gap is large enough.  The result equals placing piece by piece.

    Returns rows (pieces placed before, sequence, pieces in each sequence,
    offset, length): from that rank on, pieces go to ``sequence`` and those
    after it, so many in each, beginning at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    steps, rank, opened = [], 0, 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, count = size, opened, -(-left // (size // length))
                opened += count
            fit = gap // length
            steps.append((rank, first, fit, size - gap, length))
            full = min(count, left // fit)
            rest = min(left - full * fit, fit) if full < count else 0
            leave(gap - fit * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), count - full - bool(rest))
            rank += full * fit + rest
            left -= full * fit + rest
    return np.array(steps, np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text",
           length: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece of a document with its place: the columns of :func:`token_pieces`, sequence_id, offset.

    Only documents of more than ``length`` ids are cut.  A sequence holds at
    most ``length`` ids without gaps between its pieces.  A NULL or empty text
    is the end id alone; a repeated row is packed each time that it occurs.
    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.

    Pieces are sorted by length across the cluster and get their rank there.
    What the driver sees is the number of pieces of each length in each of
    PARTS parts: at most ``length`` x PARTS counts, whatever the input.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(
        token_pieces(docs, tokenizer, key, text, length, end_id).withColumn("_row", F.monotonically_increasing_id()), "pieces"
    ).withColumn("_part", F.pmod("_row", F.lit(PARTS)).cast("int"))
    counts = np.zeros((length + 1, PARTS), np.int64)
    for row in pieces.groupBy("length", "_part").count().toLocalIterator():
        counts[row["length"], row["_part"]] = row["count"]
    longest_first = counts[::-1].ravel()
    before = (np.cumsum(longest_first) - longest_first).reshape(counts.shape)[::-1]
    steps = best_fit({n: int(c) for n, c in enumerate(counts.sum(axis=1)) if c}, length)

    def place(batches):
        for batch in batches:
            size, part, rank = (batch.column(x).to_numpy() for x in ("length", "_part", "_rank"))
            rank = before[size, part] + rank - 1
            at = np.searchsorted(steps[:, 0], rank, "right") - 1
            since, (_, first, fit, offset, _) = rank - steps[at, 0], steps[at].T
            kept = batch.select([x for x in batch.schema.names if x not in ("_part", "_rank")])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first + since // fit), pa.array(offset + since % fit * size)],
                [*kept.schema.names, "sequence_id", "offset"])

    ranked = (
        pieces.repartitionByRange("length", "_part")
        .withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("_row")).cast("long"))
        .drop("_row")
    )
    return ranked.mapInArrow(place, ranked.drop("_part", "_rank").schema.add("sequence_id", "long").add("offset", "long"))
