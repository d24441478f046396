"""Licences that texts carry, by templates of their wording."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomscope.llm.license_templates import PHRASES, TEMPLATES

#: Words are runs of digits, letters and all non-ASCII characters; A-Z count as a-z.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_SETTING = re.compile(r';(\w+)="(.*?)"', re.DOTALL)
_KIND = pa.list_(pa.struct([("label", pa.string()), ("template", pa.bool_()), ("start", pa.int64()), ("words", pa.int64())]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Template:
    """A token automaton for licence wording with optional and replaceable regions.

    State s moves to s + 1 on the word that it expects; None expects any word
    and b"" none at all.  Regions add jumps that read no word: past an optional
    region, past the rest of a replaceable one, and into and out of each of
    several wordings.  Sets of states are kept as whole numbers, one bit a
    state, and moves between them are worked out once.
    """

    def __init__(self, label: str, markup: str, fixed: bool = False):
        self.label, self.fixed = label, fixed
        self.expected: list[bytes | None] = []
        self.needed: list[bytes] = []
        jumps: list[tuple[int, int]] = []
        opened: list[int] = []
        for at, part in enumerate(_MARKUP.split(markup)):
            here = len(self.expected)
            settings = dict(_SETTING.findall(part)) if at % 2 else {}
            if at % 2 == 0:
                found = words_of(part.encode())
                self.expected += found
                self.needed += [] if opened else found
            elif part == "beginOptional":
                opened.append(here)
            elif part == "endOptional":
                jumps.append((opened.pop(), here))
            elif "most" in settings:
                self.expected += [None] * int(settings["most"])
                jumps += [(state, len(self.expected)) for state in range(here, len(self.expected))]
            else:
                ends = []
                for wording in settings["match"].split("|"):
                    jumps.append((here, len(self.expected)))
                    self.expected += [*words_of(wording.encode()), b""]
                    ends.append(len(self.expected) - 1)
                jumps += [(end, len(self.expected)) for end in ends]
        self.last = len(self.expected)
        # All jumps lead forward, so the states reached without a word are known from the last one back.
        self.reached = [1 << state for state in range(self.last + 1)]
        for state in range(self.last, -1, -1):
            for _, stop in (jump for jump in jumps if jump[0] == state and jump[1] > state):
                self.reached[state] |= self.reached[stop]
        self.key = max(self.needed, key=len)
        self.moves: dict[int, dict[bytes, int]] = {}
        self.first_words = {self.expected[s] for s in range(self.last) if self.reached[0] >> s & 1}
        self.vocabulary = set(self.expected)

    def _move(self, states: int, word: bytes) -> int:
        """The states after one more word."""
        known = self.moves.setdefault(states, {})
        word = word if word in self.vocabulary else b""
        if word not in known:
            after = 0
            for state in range(self.last):
                if states >> state & 1 and (self.expected[state] is None or word and self.expected[state] == word):
                    after |= self.reached[state + 1]
            known[word] = after
        return known[word]

    def _length(self, words: list[bytes], start: int) -> int:
        """Number of words from ``start`` that the template accepts, as few as possible; 0 if it doesn't."""
        states = self.reached[0]
        for at in range(start, len(words)):
            states = self._move(states, words[at])
            if states >> self.last & 1:
                return at + 1 - start
            if not states:
                return 0
        return 0

    def places(self, words: list[bytes]) -> list[tuple[int, int]]:
        """(start, number of words) of all accepted places; those of a template don't overlap, those of fixed wording may."""
        found, free = [], 0
        for start, word in enumerate(words):
            if word in self.first_words and start >= free and (length := self._length(words, start)):
                found.append((start, length))
                free = start + (1 if self.fixed else length)
        return found


def licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: list[tuple[str, str]] = PHRASES,
             templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document: (key, n_words, found) over its whole text.

    ``found`` lists every place that words a licence: its label, whether a
    template accepts it or only one of ``phrases`` stands there, its first word
    (from 0) and its number of words.  A template accepts a place if all its
    mandatory words stand there in turn, with nothing between them but its
    optional and replaceable regions.  A NULL or empty text has no words and no
    places; repeated rows are scanned each on its own.
    """
    def scanned(batches):
        automata = [*(Template(*x, fixed=True) for x in phrases), *(Template(*x) for x in templates)]
        for batch in batches:
            sizes, found = [], []
            for value in batch.column(1):
                folded = (value.as_py() or b"").translate(_FOLD)
                words = folded.split()
                sizes.append(len(words))
                found.append([(a.label, not a.fixed, *place) for a in automata if a.key in folded for place in a.places(words)])
            rows = [[dict(zip(("label", "template", "start", "words"), x)) for x in places] for places in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(rows, _KIND)], [key, "n_words", "found"])

    rows = docs.select(key, F.col(text).cast("binary").alias("text"))
    found = T.StructType.fromDDL("n_words long, found array<struct<label:string, template:boolean, start:long, words:long>>")
    return rows.mapInArrow(scanned, T.StructType([*rows.select(key).schema, *found]))


def summary(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document of :func:`licenses`: phrases found, labels and a score.

    ``score`` is 1 if a template accepts wording of the text, 0.5 if only a
    phrase names a licence, else 0.
    """
    base, starts = F.filter("found", lambda x: ~x["template"]), F.transform(F.filter("found", lambda x: ~x["template"]), lambda x: x["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return found.select(
        key, "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.when(F.exists("found", lambda x: x["template"]), 1.0).when(F.size("found") > 0, 0.5).otherwise(0.0).alias("score"))
