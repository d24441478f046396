"""Feed parsing, merging and quality counts agree with the same rules in DuckDB SQL."""

import os

import pytest

from roomscope import jobs
from roomscope.plans import feed
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "parse_listing_feed": (jobs.parse_listing_feed, feed.PARSE_LISTING_FEED_SQL),
    "feed_quality_by_source": (jobs.feed_quality_by_source, feed.FEED_QUALITY_BY_SOURCE_SQL),
    "merge_feed_into_records": (jobs.merge_feed_into_records, feed.MERGE_FEED_INTO_RECORDS_SQL),
    "late_revisions": (jobs.late_revisions, feed.STREAM_LATE_REVISIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    tables_dir = os.path.join(data_root(), folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_outcomes_are_known_and_sum_to_rows(spark):
    tables_dir = os.path.join(data_root(), "odd")
    raw = spark.read.parquet(f"{tables_dir}/listing_feed.parquet")
    rows = feed.feed_quality_by_source(raw).collect()
    assert {r["outcome"] for r in rows} <= set(feed.REASONS) | {"valid", "redelivery"}
    assert sum(r["messages"] for r in rows) == raw.count()
