"""Running maxima per key that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 20


def max_before(df: DataFrame, key: str, order: str, value: str, out: str,
               bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``key`` with a smaller ``order``.

    ``order`` is a unique integer (such as a feed id).  Each key's rows are cut
    into buckets of ``bucket_width`` consecutive ``order`` values:

    1. the maximum per (key, bucket), a partially aggregated group-by;
    2. per key, the maximum over all earlier buckets, a window over the small
       per-bucket table (one row per bucket);
    3. per (key, bucket), a running maximum over earlier rows of the bucket.

    Steps 1 and 3 are keyed by (key, bucket), so a key with a huge number of
    rows is spread over many tasks instead of landing in one.  NULL values
    are skipped; ``out`` is NULL when no earlier row has a value.
    """
    bucketed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_width)))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(earlier_buckets).alias("_before_bucket"))
    earlier_rows = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = bucketed.join(prefix, [key, "_bucket"])
    return joined.select(
        *df.columns, F.greatest(F.col("_before_bucket"), F.max(value).over(earlier_rows)).alias(out)
    )
