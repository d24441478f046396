"""The command-line runner finds every job and writes a result where asked."""

import os
import tempfile

from roomscope.__main__ import available_jobs, main
from tests.conftest import data_root


def test_jobs_are_discovered():
    jobs = available_jobs()
    assert {"city_prices", "stream_ingest_feed", "refresh_listing_reports"} <= set(jobs)
    assert "store_root" not in jobs


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["top_cities_by_property_type", os.path.join(data_root(), "sf0.01"), "--output", out])
    assert spark.read.parquet(out).columns == ["property_type", "top_cities"]
