"""The bucketed running maximum equals a brute-force scan, including for one very frequent key."""

import random

import pytest

from roomscope.operators.running import max_before
from roomscope.plans import feed


def brute(rows):
    out = {}
    for k, o, v in rows:
        earlier = [v2 for k2, o2, v2 in rows if k2 == k and o2 < o and v2 is not None]
        out[o] = max(earlier) if earlier else None
    return out


@pytest.mark.parametrize("width", [1, 3, 50, 1 << 20])
def test_max_before_matches_brute_force(spark, width):
    rng = random.Random(width)
    # Made-up rows: key "hot" holds half of them; values include NULLs.
    rows = [("hot" if i % 2 else f"k{i % 7}", i * 3 + 11, None if i % 11 == 0 else rng.randint(0, 40))
            for i in range(200)]
    df = spark.createDataFrame(rows, "k string, o long, v int")
    got = {r["o"]: r["m"] for r in max_before(df, "k", "o", "v", "m", width).collect()}
    assert got == brute(rows)


def test_late_revisions_small_buckets(spark):
    rows = [(1, "a", "2025-06-01"), (2, "a", "2025-06-05"), (3, "b", "2025-06-02"), (4, "a", "2025-06-03"),
            (5, "a", "2025-06-04"), (6, "a", "2025-06-09"), (7, "a", "2025-06-08"), (8, "b", "2025-06-01")]
    df = spark.createDataFrame(rows, "feed_id long, id string, d string").selectExpr(
        "feed_id", "id", "to_timestamp(d) AS updated_at")
    got = [(r["feed_id"], str(r["newer_updated_at"])[:10]) for r in feed.late_revisions(df, bucket_width=2).collect()]
    assert got == [(4, "2025-06-05"), (5, "2025-06-05"), (7, "2025-06-09"), (8, "2025-06-02")]
