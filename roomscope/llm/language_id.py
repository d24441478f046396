"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import drawn, word_table

ORDER = 4
#: What each seen n-gram's count is lowered by, for n-grams not yet seen.
DISCOUNT = 0.75
#: Labelled documents of each language that the models are fitted on, about, if there are more.
SAMPLE = 2_000


def letters(word: bytes) -> str:
    """The letters of a word, in lower case."""
    word = word.decode("utf-8", "replace").lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 0 to ``order``: hash of the n characters that end at each position."""
    found = [np.zeros(len(codes), np.uint64)]
    for _ in range(order):
        before = np.r_[np.zeros(1, np.uint64), found[-1][:-1]]
        x = (before + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ codes
        found.append((x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9))
    return found


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


class CharacterModels:
    """One interpolated Kneser-Ney model per language over the letters of words.

    The models of all languages share their tables: for each n, the sorted
    hashes of the n-grams seen and one column of numbers per language.
    """

    def __init__(self, counts: dict[str, dict[str, int]], order: int = ORDER):
        """``counts``: by language, how often each n-gram of ``order`` characters ends at a letter or word end."""
        self.name, self.order, self.languages = uuid.uuid4().hex, order, sorted(counts)
        self.letters = max(2, len({g[-1] for grams in counts.values() for g in grams}))
        direct: list[dict] = [{} for _ in range(order + 1)]
        passed: list[dict] = [{} for _ in range(order + 1)]
        for column, language in enumerate(self.languages):
            grams = counts[language]
            for n in range(order, 0, -1):
                total, kinds = Counter(), Counter()
                for gram, count in grams.items():
                    total[gram[:-1]] += count
                    kinds[gram[:-1]] += 1
                for gram, count in grams.items():
                    direct[n].setdefault(gram, [0.0] * len(counts))[column] = max(count - DISCOUNT, 0) / total[gram[:-1]]
                for context, count in total.items():
                    passed[n].setdefault(context, [1.0] * len(counts))[column] = min(1.0, DISCOUNT * kinds[context] / count)
                grams = Counter(gram[1:] for gram in grams)  # in how many contexts each shorter one is seen
        self.direct = [self._table(x, n, 0.0) for n, x in enumerate(direct)]
        self.passed = [self._table(x, n - 1, 1.0) for n, x in enumerate(passed)]

    def _table(self, grams: dict[str, list[float]], n: int, missing: float):
        """Sorted hashes and their rows; the last row is for n-grams that are not there."""
        keys = list(grams)
        hashes = _hashes(_codes("".join(keys)), n)[n][n - 1:: n] if n > 0 and keys else np.zeros(len(keys), np.uint64)
        order = np.argsort(hashes)
        rows = np.array([grams[k] for k in keys], np.float32).reshape(len(keys), len(self.languages))
        return hashes[order], np.concatenate([rows[order], np.full((1, len(self.languages)), missing, np.float32)])

    @staticmethod
    def _find(table, hashes: np.ndarray) -> np.ndarray:
        known, rows = table
        if not len(known):
            return rows[np.full(len(hashes), -1)]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return rows[np.where(known[at] == hashes, at, len(known))]

    def surprise(self, words: list[bytes]) -> np.ndarray:
        """For each word, its negative log-probability in each language, and its number of letters."""
        plain = [letters(w) for w in words]
        found = np.zeros((len(words), len(self.languages) + 1), np.float32)
        own = [k for k, w in enumerate(plain) if w]
        for start in range(0, len(own), 50_000):
            some = own[start: start + 50_000]
            pad = " " * (self.order - 1)
            codes = _codes("".join(f"{pad}{plain[k]} " for k in some))
            sizes = np.array([len(plain[k]) for k in some])
            ends = np.cumsum(sizes + self.order)
            scored = np.arange(ends[-1]) >= np.repeat(ends - sizes - 1, sizes + self.order)
            grams = _hashes(codes, self.order)
            chance = np.full((int(scored.sum()), len(self.languages)), 1 / self.letters, np.float32)
            for n in range(1, self.order + 1):
                context = np.r_[np.zeros(1, np.uint64), grams[n - 1][:-1]][scored]
                chance = self._find(self.direct[n], grams[n][scored]) + self._find(self.passed[n], context) * chance
            first = np.cumsum(sizes + 1) - sizes - 1
            found[some, :-1] = -np.add.reduceat(np.log(np.maximum(chance, 1e-12)), first, axis=0)
            found[some, -1] = sizes + 1
        return found


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        sample: int = SAMPLE, order: int = ORDER) -> CharacterModels:
    """Models of the languages in column ``lang``, from about ``sample`` random documents of each, or all if there are fewer.

    Rows without a language or text are left out.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    shares = rows.groupBy(F.col(lang).alias("_lang")).agg((F.lit(sample) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(drawn(key), F.lit(1 << 32)) / (1 << 32)  # from 0 to 1, the same in every run
    chosen = rows.join(F.broadcast(shares), F.col(lang) == F.col("_lang")).where(place < F.col("_share"))

    def counted(batches):
        for batch in batches:
            words: dict[str, Counter] = {}
            for language, x in zip(batch.column(0).to_pylist(), batch.column(1)):
                words.setdefault(language, Counter()).update(x.as_py().split())
            for language, found in words.items():
                grams = Counter()
                for word, count in found.items():
                    if word := letters(word):
                        word = " " * (order - 1) + word + " "
                        for k in range(len(word) - order + 1):
                            grams[word[k: k + order]] += count
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(list(grams), pa.string()), pa.array(list(grams.values()), pa.int64())],
                    ["lang", "gram", "count"])

    counts: dict[str, dict[str, int]] = {}
    for row in (
        chosen.select("_lang", F.col(text).cast("binary")).mapInArrow(counted, "lang string, gram string, count long")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count")).collect()
    ):
        counts.setdefault(row["lang"], {})[row["gram"]] = row["count"]
    return CharacterModels(counts, order)


def identify(docs: DataFrame, models: CharacterModels, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, lang_pred, score, cross_entropy).

    ``lang_pred`` is the language with the lowest cross-entropy per letter over
    the whole text, ``und`` for a text that is NULL or has no letter.
    ``score`` is the language's share when each language counts by its
    likelihood per word of the text, 0 for ``und``.
    """
    languages = np.array([*models.languages, "und"])

    def scored(batches):
        table = word_table(models.name, models.surprise)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows, place, sizes = table.look_up([x or b"" for x in part.column(1).to_pylist()])
                ends = np.r_[0, np.cumsum(sizes)]
                sums = np.array([rows[place[a:b]].sum(axis=0, dtype=np.float64) for a, b in zip(ends, ends[1:])]).reshape(len(sizes), -1)
                some = (sums[:, -1] > 0) & (len(languages) > 1)
                entropy = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
                best = np.where(some, entropy.argmin(axis=1) if len(languages) > 1 else 0, len(languages) - 1)
                lowest = entropy.min(axis=1, initial=np.inf)
                share = 1 / np.maximum(np.exp(-6 * (entropy - lowest[:, None])).sum(axis=1), 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(languages[best].tolist(), pa.string()), pa.array(np.where(some, share, 0.0)),
                     pa.array(np.where(some, lowest, np.nan), from_pandas=True)], [key, "lang_pred", "score", "cross_entropy"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(scored, rows.select(key).schema.add("lang_pred", "string").add("score", "double").add("cross_entropy", "double"))


def with_rejection(identified: DataFrame, labelled: DataFrame, accept: float = 0.995) -> DataFrame:
    """``identified`` and a column ``accepted``: whether the text is like those of the predicted language.

    The limit of each language is the cross-entropy that a share ``accept`` of
    ``labelled`` texts, identified in the same way, do not exceed.  Texts in a
    language that no model knows are above it and ``und`` is never accepted.
    """
    limits = labelled.where("lang_pred != 'und'").groupBy("lang_pred").agg(
        F.percentile_approx("cross_entropy", accept, 10_000).alias("_limit"))
    return identified.join(F.broadcast(limits), "lang_pred", "left").withColumn(
        "accepted", F.coalesce(F.col("cross_entropy") <= F.col("_limit"), F.lit(False))).drop("_limit")
