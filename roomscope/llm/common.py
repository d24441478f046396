"""What several corpus operators share: stored steps, word bytes and folds."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.session import run_folder

#: The bytes that separate words: space and the control characters 0x09 to 0x0D.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the written rows instead of repeating the work behind
    them, and values such as row numbers stay the same however often a lost
    task is run again.
    """
    path = run_folder(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds`` (a NULL id counts as '')."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def drawn(key: str, seed: int = 11) -> Column:
    """A row's place in a random order that depends on its id and ``seed`` only."""
    return F.xxhash64(F.lit(seed), F.col(key))


class WordTable:
    """Numbers for each word of a text, worked out once for words that return.

    ``compute`` takes a list of words, as bytes, and returns one row of numbers
    for each.  The first KEPT words met stay; later ones are worked out again
    in each batch of texts, so memory stays bounded.
    """

    KEPT = 500_000

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray]):
        self.compute, self.place, self.rows = compute, {}, None

    def look_up(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(rows, place, sizes): the row number of each word in turn, and the number of words of each text."""
        split = [text.split() for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        new = list(set(chain.from_iterable(split)) - self.place.keys())
        place, rows, kept = self.place, self.rows, len(self.place)
        if new or rows is None:
            found = self.compute(new)
            rows = found if rows is None else np.concatenate([rows, found])
            if kept + len(new) > self.KEPT:
                place = dict(place)
            place.update(zip(new, range(kept, kept + len(new))))
            if place is self.place:
                self.rows = rows
        return rows, np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum())), sizes


_KEPT: dict[str, object] = {}


def kept(name: str, make: Callable[[], object]) -> object:
    """What this Python process keeps from one task to the next: a single thing, given up when another is asked for.

    Tasks after the first start with the words it knows, and the words of one
    operator don't stay in memory while another runs.
    """
    if name not in _KEPT:
        give_up()
        _KEPT[name] = make()
    return _KEPT[name]


def give_up() -> None:
    """Free what this Python process keeps; operators that keep nothing call it before they start."""
    _KEPT.clear()
    pa.default_memory_pool().release_unused()


def word_table(model: str, compute: Callable[[list[bytes]], np.ndarray]) -> WordTable:
    """The table that this Python process keeps for ``model``."""
    return kept(model, lambda: WordTable(compute))
