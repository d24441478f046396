"""Text quality by a small convolutional network over bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import drawn

#: Bytes of a chunk and how far the next one starts; chunks overlap and cover the whole text.
CHUNK, HOP = 512, 448
#: Numbers that stand for a byte; bytes that a filter sees; how far it moves; number of filters.
WIDTH, SPAN, STRIDE, FILTERS = 8, 16, 4, 24
#: Labelled documents of each class that the network is trained on, at most; chunks drawn from each, and used in a step.
SAMPLE, DRAWN, CHUNKS = 1_000, 16, 8


def chunks(text: bytes) -> np.ndarray:
    """The overlapping chunks of a text, the last one filled up with zeros."""
    count = 1 + max(0, -(-(len(text) - CHUNK) // HOP))
    padded = np.frombuffer(text.ljust((count - 1) * HOP + CHUNK, b"\0"), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::HOP]


def drawn_chunks(text: bytes, seed: int) -> np.ndarray:
    """At most DRAWN chunks of a text, each as likely as any other."""
    own = chunks(text)
    if len(own) <= DRAWN:
        return own
    return own[np.random.default_rng(abs(seed)).choice(len(own), DRAWN, replace=False)]


class ByteNetwork:
    """Bytes become vectors; filters slide over them; each keeps its strongest response in a chunk.

    A text's features are the means of these over its chunks, and a logistic
    unit turns them into one probability.
    """

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.bytes = draw.normal(0, 0.5, (256, WIDTH)).astype(np.float32)
        self.filters = draw.normal(0, 0.1, (SPAN * WIDTH, FILTERS)).astype(np.float32)
        self.filter_bias = np.zeros(FILTERS, np.float32)
        self.weights = draw.normal(0, 0.1, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, at least 0, and where it is."""
        steps = self.bytes[some].reshape(len(some), CHUNK // STRIDE, STRIDE * WIDTH)
        pieces = self.filters.reshape(SPAN // STRIDE, STRIDE * WIDTH, FILTERS)
        count = (CHUNK - SPAN) // STRIDE + 1
        found = sum(steps[:, k: k + count] @ piece for k, piece in enumerate(pieces))
        return np.maximum(found.max(axis=1) + self.filter_bias, 0), found.argmax(axis=1)

    def chance(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        sums = np.zeros((len(texts), FILTERS))
        counts = np.zeros(len(texts), np.int64)
        waiting: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            if owners:
                np.add.at(sums, np.array(owners), self.responses(np.concatenate(waiting))[0])
                waiting.clear()
                owners.clear()

        for at, text in enumerate(texts):
            own = chunks(text)
            counts[at] = len(own)
            for start in range(0, len(own), 256):
                waiting.append(own[start: start + 256])
                owners.extend([at] * len(waiting[-1]))
                if len(owners) >= 256:
                    flush()
        flush()
        logit = sums / np.maximum(counts, 1)[:, None] @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))

    def train(self, split: list[np.ndarray], labels: np.ndarray, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 6) -> None:
        """Adam steps on the logistic loss; each takes up to CHUNKS random chunks of random texts, given as their chunks."""
        draw = np.random.default_rng(seed)
        names = ["bytes", "filters", "filter_bias", "weights", "bias"]
        mean, square = ({n: np.zeros_like(getattr(self, n)) for n in names} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = draw.choice(len(split), min(batch, len(split)), replace=False)
            own = [split[k] if len(split[k]) <= CHUNKS else split[k][draw.choice(len(split[k]), CHUNKS, replace=False)] for k in chosen]
            doc = np.repeat(np.arange(len(own)), [len(x) for x in own])
            some = np.concatenate(own)
            high, at = self.responses(some)
            count = np.bincount(doc).astype(np.float32)[:, None]
            features = np.zeros((len(own), FILTERS), np.float32)
            np.add.at(features, doc, high)
            features /= count
            error = (1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30))) - labels[chosen]).astype(np.float32) / len(own)
            back = ((error[:, None] * self.weights) / count)[doc] * (high > 0)
            seen = np.take_along_axis(some[:, None, :], at[:, :, None] * STRIDE + np.arange(SPAN), axis=2)
            vectors = self.bytes[seen].reshape(len(some), FILTERS, SPAN * WIDTH)
            into = (back[:, :, None] * self.filters.T[None]).reshape(-1, WIDTH)
            slope = {
                "bytes": np.stack([np.bincount(seen.ravel(), into[:, k], 256) for k in range(WIDTH)], axis=1),
                "filters": np.einsum("nf,nfs->sf", back, vectors), "filter_bias": back.sum(axis=0),
                "weights": error @ features, "bias": error.sum(keepdims=True),
            }
            for n in names:
                mean[n] += 0.1 * (slope[n] - mean[n])
                square[n] += 0.001 * (slope[n] ** 2 - square[n])
                move = rate * (mean[n] / (1 - 0.9**step)) / (np.sqrt(square[n] / (1 - 0.999**step)) + 1e-8)
                setattr(self, n, (getattr(self, n) - move).astype(np.float32))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality",
        sample: int = SAMPLE) -> ByteNetwork:
    """A network trained on at most ``sample`` random documents of each label, 1 (good) or 0.

    Where the texts are read, DRAWN random chunks are taken from all over each
    drawn text (all chunks of a shorter one); only these reach the driver.
    The bias is set for the share of good texts overall.
    """
    marked = labels.where(F.col(quality).isin(0, 1)).select(F.col(key).alias("id"), F.col(quality).cast("int").alias("label"))
    drawn_ids = [marked.where(F.col("label") == k).orderBy(drawn("id"), "id").limit(sample) for k in (0, 1)]

    def pieces(batches):
        for batch in batches:
            shown = [drawn_chunks(x or b"", seed).tobytes() for x, seed in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shown, pa.binary())], ["id", "label", "shown"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text")).join(
        F.broadcast(drawn_ids[0].union(drawn_ids[1])), "id").select("id", "label", "text", drawn("id", 13).alias("seed"))
    chosen = rows.mapInArrow(pieces, rows.select("id", "label").schema.add("shown", "binary")).orderBy("id", "label", "shown").collect()
    network = ByteNetwork()
    labels = np.array([r["label"] for r in chosen])
    if len(set(labels)) == 2:
        network.train([np.frombuffer(r["shown"], np.uint8).reshape(-1, CHUNK) for r in chosen], labels)
        shares = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
        network.bias += np.float32(np.log(shares[1] / shares[0]) - np.log(labels.mean() / (1 - labels.mean())))
    return network


def quality(docs: DataFrame, network: ByteNetwork, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, score), the probability that its whole text is good.

    A NULL text counts as empty; an empty one is scored as a chunk of zeros.
    """
    def scored(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                score = network.chance([x or b"" for x in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], [key, "score"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(scored, rows.select(key).schema.add("score", "double"))
