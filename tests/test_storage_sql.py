"""Storage jobs agree with their SQL statement of the expected rows."""

import os

import pytest

from roomscope import jobs
from roomscope.plans import reports, storage
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = {
    "refresh_listing_reports": (jobs.refresh_listing_reports, storage.REFRESH_LISTING_REPORTS_SQL),
    "report_totals_check": (jobs.report_totals_check, storage.REPORT_TOTALS_CHECK_SQL),
    "store_and_read_report": (jobs.store_and_read_report, reports.PROPERTY_REVIEW_SCORES_SQL),
    "export_listing_json": (jobs.export_listing_json, storage.EXPORT_LISTING_JSON_SQL),
    "export_listing_sample": (jobs.export_listing_sample, storage.EXPORT_LISTING_SAMPLE_SQL),
    "read_listing_json": (jobs.read_listing_json_layouts, storage.READ_LISTING_JSON_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name):
    tables_dir = os.path.join(data_root(), "sf0.01")
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)
