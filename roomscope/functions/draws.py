"""Repeatable random draws keyed by (seed, salt, key).

A draw depends only on its seed, a salt naming the quantity and the row's
key, never on partitioning or row order, so the same seed reproduces the same
rows on any cluster size.  Each draw hashes ``"seed:salt:key"`` with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def _digest(seed: int, salt: str, key: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))


def uniform(seed: int, salt: str, key: Column) -> Column:
    """A number uniform in [0, 1): the first 32 bits of the digest over 2^32."""
    return F.conv(F.substring(_digest(seed, salt, key), 1, 8), 16, 10).cast("long") / F.lit(_TWO_POW_32)


def uniform_between(seed: int, salt: str, key: Column, low, high) -> Column:
    """A number uniform in [low, high); bounds may be columns."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    return low_c + (high_c - low_c) * uniform(seed, salt, key)


def uniform_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """An integer uniform in [low, high], both ends included."""
    return (F.lit(low) + F.floor(uniform(seed, salt, key) * (high - low + 1))).cast("long")


def choice(seed: int, salt: str, key: Column, values: list[str]) -> Column:
    """One of ``values``, each equally likely."""
    idx = uniform_int(seed, salt, key, 1, len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def uuid4_text(seed: int, salt: str, key: Column) -> Column:
    """Random UUID version 4 text: 122 digest bits, version nibble 4, variant 8-b."""
    h = _digest(seed, salt, key)
    variant = F.element_at(
        F.array(*[F.lit(c) for c in "89ab"]),
        (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1,
    )
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-4"),
        F.substring(h, 14, 3), F.lit("-"), variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def shuffled_prefix(seed: int, salt: str, key: Column, values: list[str], size: Column) -> Column:
    """``size`` distinct elements of ``values`` in random order (sampling without replacement).

    Each value gets its own draw; sorting by the draws gives a random
    permutation, of which the first ``size`` are kept.
    """
    tagged = F.array(
        *[F.struct(uniform(seed, f"{salt}:{v}", key).alias("u"), F.lit(v).alias("v")) for v in values]
    )
    return F.slice(F.transform(F.array_sort(tagged), lambda e: e["v"]), 1, size)
