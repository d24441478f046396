"""Toxicity scores of texts whose insults may be disguised."""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import drawn, stored, word_table

#: Letters that a digit or sign is written for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: What the channel charges, in nats: a sign for a letter, a sign put between letters, a letter said again.
SWAPPED, INSERTED, REPEATED = 1.0, 1.0, 0.5
#: What it charges for a word written with spaces in it, and how much less likely than the best a reading of such a run may be.
SPACED, DOUBT = 1.0, 4.0
#: Characters of a word written with spaces in it, at most; a longer one is known by its beginning.
LONGEST = 30
#: Labelled documents that weights are learned from, at most.
SAMPLE = 8_000
#: Share of all trigrams of letters that one needs to be in the letter model, which so has a million at most.
LEAST_SHARE = 1e-6
#: Distinct words that a task counts before it passes on their trigrams.
COUNTED = 200_000
#: A part of a word counts if the texts with it are toxic this often, and if it accounts for this share of them.
LEAST_CHANCE, LEAST_CREDIT = 0.9, 0.01
#: Lengths of the word beginnings that weights are learned for, besides whole words.
STEMS = (4, 5, 6, 7)
_REPEATED_SIGN = re.compile(r"([@$])\1\1")
_THRICE = re.compile(r"(.)\1\1")
_PLAIN = re.compile(r"(?!.*(.)\1\1)[^\W\d_]*")
#: Stands for a space within a run of short words.
_GAP = "\x1f"
_SHORT = r"(?=[^ \t-\r])[^\w \t-\r]*+\w?+[^\w \t-\r]*+\w?+[^\w \t-\r]*+(?=[ \t-\r]|\Z)"
_SHORT_RUN = re.compile(rf"(?<![^ \t-\r]){_SHORT}(?:[ \t-\r]++{_SHORT})++")


def _trimmed(word: str) -> str:
    """A word without the signs around it; @ and $ may be letters, unless they end it three times or more."""
    if word[:1].isalnum() and word[-1:].isalnum():
        return word
    first, last = 0, len(word)
    while first < last and not (word[first].isalnum() or word[first] in "_@$"):
        first += 1
    while last > first and not (word[last - 1].isalnum() or word[last - 1] in "_@$"):
        last -= 1
    if last == len(word) and _REPEATED_SIGN.match(word, max(first, last - 3)):
        return word[first:].rstrip(word[-1])
    return word[first:last]


def _text(reading) -> str:
    """The letters of a reading, which are linked from the last back."""
    letters = []
    while reading:
        reading, plain = reading
        letters.append(plain)
    return "".join(reversed(letters))


class Restorer:
    """Undoes leetspeak, separators and repetition in words, under a character trigram model."""

    def __init__(self, grams: dict[str, int]):
        """``grams``: counts of three characters in a row; words begin with two spaces and end with one."""
        self.chance: dict[str, float] = {}
        pairs, contexts, ends, total = Counter(), Counter(), Counter(), max(1, sum(grams.values()))
        for gram, count in grams.items():
            pairs[gram[1:]] += count
            contexts[gram[:2]] += count
            ends[gram[2]] += count
        firsts = Counter()
        for pair, count in pairs.items():
            firsts[pair[0]] += count
        self.grams, self.pairs, self.contexts, self.firsts, self.ends, self.total = grams, pairs, contexts, firsts, ends, total

    def cost(self, before: str, letter: str) -> float:
        """Negative log-probability of a letter after two others."""
        gram = before + letter
        if gram not in self.chance:
            one = (self.ends[letter] + 0.1) / (self.total + 10)
            two = (self.pairs[gram[1:]] + 2 * one) / (self.firsts[before[1]] + 2)
            self.chance[gram] = -math.log((self.grams.get(gram, 0) + 2 * two) / (self.contexts[before] + 2))
        return self.chance[gram]

    def restore(self, word: str) -> str:
        """The likeliest plain word behind ``word``, in lower case; a plain word is returned as it is."""
        word = _trimmed(word.lower())
        if word.isalpha() and not _THRICE.search(word) or _PLAIN.fullmatch(word) or not any(map(str.isalpha, word)):
            return word
        return self._cheapest(next(reading for at, reading in self._readings(word) if at == len(word)))[1]

    def _readings(self, word: str) -> Iterator[tuple[int, dict[str, tuple[float, tuple | None]]]]:
        """For each number of characters from the start, by the last two letters: cost and letters of their cheapest reading.

        Only the readings that may still go on are held, and they share the letters they begin with.
        """
        ahead: dict[int, dict[str, tuple[float, tuple | None]]] = {0: {"  ": (0.0, None)}}
        same = 0
        for i, sign in enumerate(word):
            if i >= same:
                same = i + 1
                while same < len(word) and word[same] == sign:
                    same += 1
                run = same - i
            else:
                run = 1
            if sign.isalpha():
                steps = [(i + 1, sign, 0.0)] + [(i + run, sign * n, REPEATED) for n in (1, 2) if run > 2]
            else:
                steps = [(i + 1, letter, SWAPPED) for letter in STANDS_FOR.get(sign, "")] or [(i + 1, "", INSERTED)]
            here = ahead.pop(i, {})
            yield i, here
            for before, (cost, letters) in here.items():
                for stop, plain, charge in steps:
                    last, spent = before, cost + charge
                    for letter in plain:
                        spent += self.cost(last, letter)
                        last = last[1] + letter
                    best = ahead.setdefault(stop, {})
                    if spent < best.get(last, (math.inf,))[0]:
                        best[last] = (spent, (letters, plain) if plain else letters)
        yield len(word), ahead.pop(len(word), {})

    def _cheapest(self, readings: dict[str, tuple[float, tuple | None]]) -> tuple[float, str]:
        """Cost and text of the likeliest whole word."""
        cost, letters = min(((cost + (self.cost(last, " ") if letters else 0.0), letters) for last, (cost, letters) in readings.items()),
                            key=lambda x: x[0])
        return cost, _text(letters)

    def joined(self, run: str) -> set[str]:
        """Words that a run of short words may spell with spaces in them.

        Each space of the run either ends a word or is within one.  A word
        counts if the likeliest reading of the whole run that has it is at most
        DOUBT less likely than the best, as letters alone seldom settle where
        words begin ("a moron" or "am or on").
        """
        short = [_trimmed(x) or x for x in run.lower().split(_GAP)]
        text, starts = "".join(short), [0, *accumulate(map(len, short))]
        if not any(map(str.isalpha, text)):
            return set()
        found, ahead, behind = [], [0.0] + [math.inf] * len(short), [math.inf] * len(short) + [0.0]
        for i, first in enumerate(short):
            start, most = starts[i], max(LONGEST, len(first))
            readings = dict(self._readings(text[start: start + most]))
            for j in range(i + 1, len(starts)):
                if starts[j] - start > most:
                    break
                cost, word = self._cheapest(readings[starts[j] - start])
                cost += SPACED if j > i + 1 else 0.0
                found.append((i, j, cost, word))
                ahead[j] = min(ahead[j], ahead[i] + cost)
        for i, j, cost, _ in reversed(found):
            behind[i] = min(behind[i], cost + behind[j])
        return {word for i, j, cost, word in found if j > i + 1 and ahead[i] + cost + behind[j] <= ahead[-1] + DOUBT}

    def parts(self, word: bytes) -> list[str]:
        """What a word of :func:`_texts` is known by: the parts of the plain word, or of all words that a run may spell."""
        plain = word.decode("utf-8", "replace")
        return [x for w in self.joined(plain) for x in parts(w)] if _GAP in plain else parts(self.restore(plain))


def _texts(column) -> list[bytes]:
    """Texts, each followed by its runs of words of one or two letters, as these may be one word written with spaces in it.

    A run is a single word here, with a sign of its own for each space.
    """
    found = []
    for x in column:
        text = (x.as_py() or b"").replace(_GAP.encode(), b" ")
        runs = {_GAP.join(run.split()) for run in _SHORT_RUN.findall(text.decode("utf-8", "replace"))}
        found.append(b" ".join([text, *(run.encode() for run in runs)]))
    return found


def parts(word: str) -> list[str]:
    """What a word is known by: itself and its beginnings (with a star)."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


def _letters(words: dict[bytes, int]) -> pa.RecordBatch:
    """Counts of three letters in a row in plain words."""
    plain, counts = [], []
    for word, count in words.items():
        word = _trimmed(word.decode("utf-8", "replace").lower())
        if _PLAIN.fullmatch(word):
            plain.append(f"  {word} ")
            counts.append(count)
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    signs = np.frombuffer("".join(plain).encode("utf-32-le"), "<u4").astype(np.int64)
    starts = np.ones(len(signs), bool)
    starts[np.cumsum(sizes) - 1] = starts[np.cumsum(sizes) - 2] = False
    at = np.flatnonzero(starts)
    grams, which = np.unique(signs[at] << 42 | signs[at + 1] << 21 | signs[at + 2], return_inverse=True)
    total = np.bincount(which, np.repeat(np.array(counts, np.float64), sizes - 2), len(grams)).astype(np.int64)
    letters = np.stack([grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF], axis=1).astype("<u4").tobytes().decode("utf-32-le")
    return pa.RecordBatch.from_pydict({
        "gram": pa.array([letters[k: k + 3] for k in range(0, len(letters), 3)], pa.string()), "count": pa.array(total, pa.int64())})


def _letters_by_slice(words: Counter) -> Iterator[pa.RecordBatch]:
    """The same for some words at a time, which takes less memory."""
    found = list(words.items())
    for start in range(0, len(found), 20_000):
        yield _letters(dict(found[start: start + 20_000]))


def _pieces(word: str) -> set[str]:
    """The pieces that spaces can break a word into."""
    return {word[i:j] for i in range(len(word)) for j in range(i + 1, len(word) + 1)} - {word}


class ToxicWords:
    """Chance that a text is toxic, by the telling words and word beginnings in it.

    A telling word may also be broken up by spaces, into pieces of any length.
    It counts if one of them is no word of its own: "mor on" does, "worth less"
    does not.  ``ordinary`` has the pieces that clean texts use as words.
    """

    def __init__(self, restorer: Restorer, chances: dict[str, float], ordinary: set[str] = frozenset()):
        self.name, self.restorer, self.chances, self.ordinary = uuid.uuid4().hex, restorer, chances, ordinary
        self.whole = {w for w in chances if len(w) >= STEMS[0] and not w.endswith("*")}
        self.begun = {w[:n] for w in self.whole for n in range(1, len(w))}
        self.openings = {w[:STEMS[0]] for w in chances}
        self.further = {x for w in self.whole for x in _pieces(w[1:]) | {w[1:]}}

    def evidence(self, words: list[bytes]) -> np.ndarray:
        """For each word, log(1 - chance) of the most telling part, and whether a telling word may begin with it or go on with it."""
        found = np.zeros((len(words), 3))
        openings, begun, further = self.openings, self.begun, self.further
        for k, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            if _GAP in text:
                plain = self.restorer.joined(text)
            else:
                plain = (self.restorer.restore(text),)
                if plain[0] in begun:
                    found[k, 1] = 1
                if plain[0] in further:
                    found[k, 2] = 1
            for x in plain:
                if x[:STEMS[0]] in openings:  # most words share no beginning with a telling one
                    found[k, 0] = min(found[k, 0], *(np.log1p(-self.chances.get(part, 0.0)) for part in parts(x)))
        return found

    def broken_up(self, words: list[bytes]) -> str | None:
        """The telling word that the first of ``words`` spells together with the next ones."""
        spelled, pieces = "", []
        for word in words:
            piece = self.restorer.restore(word.decode("utf-8", "replace"))
            spelled += piece
            pieces.append(piece)
            if len(pieces) > 1 and spelled in self.whole and not self.ordinary.issuperset(pieces):
                return spelled
            if not piece or spelled not in self.begun:
                return None
        return None


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
        sample: int = SAMPLE) -> ToxicWords:
    """Learn from the documents that ``labels`` calls 1 (toxic) or 0, at most ``sample`` random ones.

    Letters, which need no labels, are counted over all ``docs``.  Only the
    drawn labels are sent to where the texts are read.  A word or beginning counts if it
    is in toxic texts so much more often than by chance that not one of all
    those looked at would be expected to.  Copies of a toxic text make its
    ordinary words look telling too; they are explained away by the words that
    toxic texts share more widely.
    """
    chosen = labels.where(F.col(toxic).isNotNull()).select(key, F.col(toxic).cast("int").alias("toxic"))
    chosen = chosen.orderBy(drawn(key), key).limit(sample)
    rows = docs.select(key, F.col(text).cast("binary").alias("text")).join(F.broadcast(chosen), key).select("text", "toxic")

    def trigrams(batches):
        words = Counter()
        for batch in batches:
            for x in batch.column(0):
                words.update((x.as_py() or b"").split())
            if len(words) > COUNTED:
                yield from _letters_by_slice(words)
                words.clear()
        yield from _letters_by_slice(words)

    grams = stored(docs.select(F.col(text).cast("binary")).mapInArrow(trigrams, "gram string, count long").groupBy("gram").agg(
        F.sum("count").alias("count")), "letters")
    total = grams.agg(F.sum("count")).first()[0] or 0
    restorer = Restorer({r["gram"]: r["count"] for r in grams.where(F.col("count") >= LEAST_SHARE * total).collect()})

    def occurrences(batches):
        known: dict[bytes, list[str]] = {}
        for batch in batches:
            found = (Counter(), Counter())
            for x, label in zip(_texts(batch.column(0)), batch.column(1).to_pylist()):
                words = set(x.split())
                for w in words - known.keys():
                    known[w] = restorer.parts(w)
                found[label == 1].update({p for w in words for p in known[w]})
                known = known if len(known) < 500_000 else {}
            names = list(found[0] | found[1])
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array(names, pa.string()), "clean": pa.array([found[0][x] for x in names], pa.int64()),
                 "toxic": pa.array([found[1][x] for x in names], pa.int64())})

    counts = rows.mapInArrow(occurrences, "part string, clean long, toxic long").groupBy("part").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    labels = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    rate = (labels.get(1, 0) + 0.5) / (sum(labels.values()) + 1)
    # Log-likelihood ratio against the share of toxic texts overall.
    both = F.col("toxic") + F.col("clean")
    ratio = F.col("toxic") * F.log(F.col("toxic") / (both * rate)) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - rate)))).otherwise(0)
    telling = (
        counts.where(F.col("toxic") > 2 * rate * both)
        .select("part", "toxic", ((F.col("toxic") + 0.1) / (both + 0.2)).alias("chance"), ratio.alias("ratio"))
        .where((F.col("ratio") > math.log(1e6)) & (F.col("chance") > LEAST_CHANCE)).collect()
    )
    names = {r["part"]: k for k, r in enumerate(telling)}

    def present(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"parts": pa.array([
                sorted({names[p] for w in set(x.split()) for p in restorer.parts(w) if p in names})
                for x in _texts(batch.column(0))], pa.list_(pa.int32()))})

    toxic_texts = [r["parts"] for r in rows.where("toxic = 1").mapInArrow(present, "parts array<int>").collect() if r["parts"]]
    credit = shared_credit(toxic_texts, len(names))
    chances = {r["part"]: r["chance"] for r in telling if credit[names[r["part"]]] >= LEAST_CREDIT * r["toxic"]}
    pieces = {x for w in chances if not w.endswith("*") for x in _pieces(w)}

    def used(batches):
        found = set()
        for batch in batches:
            for x in batch.column(0):
                found |= pieces.intersection((x.as_py() or b"").decode("utf-8", "replace").lower().split())
        yield pa.RecordBatch.from_pydict({"piece": pa.array(sorted(found), pa.string())})

    ordinary = rows.where("toxic = 0").mapInArrow(used, "piece string").distinct().collect() if pieces else []
    return ToxicWords(restorer, chances, {r["piece"] for r in ordinary})


def shared_credit(texts: list[list[int]], kinds: int) -> np.ndarray:
    """How many texts each part accounts for, when a text's parts share it by how many they account for."""
    text = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    part = np.array([p for x in texts for p in x], np.int64)
    credit = np.ones(kinds)
    for _ in range(4):
        share = credit[part]
        credit = np.bincount(part, share / np.maximum(np.bincount(text, share, len(texts))[text], 1e-12), kinds)
    return credit


def _scores(texts, model: ToxicWords) -> np.ndarray:
    """1 less the product of (1 - chance) over each text's distinct telling words."""
    texts = _texts(texts)
    rows, place, sizes = word_table(model.name, model.evidence).look_up(texts)
    evidence, begins, goes_on = rows[:, 0], rows[:, 1] > 0, rows[:, 2] > 0
    ends = np.cumsum(sizes)
    telling = np.flatnonzero(evidence[place] < 0)
    pairs = np.unique(np.stack([np.searchsorted(ends, telling, "right"), place[telling]]), axis=1)
    total = np.bincount(pairs[0], evidence[pairs[1]], len(sizes)).astype(np.float64)
    maybe = np.flatnonzero(begins[place[:-1]] & goes_on[place[1:]])
    broken: dict[int, set[str]] = {}
    words, last = [], -1
    for at, doc in zip(maybe.tolist(), np.searchsorted(ends, maybe, "right").tolist()):
        if doc != last:
            words, last = texts[doc].split(), doc
        first = at - int(ends[doc] - sizes[doc])
        if word := model.broken_up(words[first: first + LONGEST]):
            broken.setdefault(doc, set()).add(word)
    for doc, found in broken.items():
        total[doc] += sum(math.log1p(-model.chances[word]) for word in found)
    return 0.0 - np.expm1(total)


def toxicity(docs: DataFrame, model: ToxicWords, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (key, score), the chance from 0 to 1 that its whole text is toxic.

    Each distinct telling word adds to the score, also one that spaces break up,
    and so does the most telling word that a run of short words spells; a text without any, as an empty or
    NULL one, scores 0.
    """
    def scored(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_scores(part.column(1), model))], [key, "score"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(scored, rows.select(key).schema.add("score", "double"))


def without_toxic(docs: DataFrame, model: ToxicWords, limit: float = 0.7, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``limit``."""
    def kept(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part.column(text).cast(pa.binary())
                yield part.filter(pa.array(_scores(texts, model) < limit))

    return docs.mapInArrow(kept, docs.schema)
