"""Every job that has a plain SQL statement returns what the statement does."""

import inspect

import pytest

from shoptrail import sql
from shoptrail.jobs import JOBS
from shoptrail.streaming.handover import stream_backfill_handover
from shoptrail.streaming.job import Schedule
from tests.comparing import assert_matches_sql
from tests.replay import run_in_pieces

SQL_JOBS = [job for job in JOBS if job.__name__ in sql.names()]
STREAMING_JOBS = [
    job for job in SQL_JOBS if "schedule" in inspect.signature(job).parameters
]
BATCH_JOBS = [job for job in SQL_JOBS if job not in STREAMING_JOBS]
CORE_JOB_NAMES = {
    "top_categories",
    "top_category_sessions",
    "page_avg_dwell",
    "ad_blacklist_enforced",
    "area_top_ads",
}


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_on_odd_rows_without_broadcasts(spark, odd_shop, no_broadcast, job):
    result = job(spark, odd_shop)
    assert_matches_sql(result, odd_shop, sql.load_statement(job.__name__))


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_survives_cuts_restarts_and_redelivery(spark, odd_shop, tmp_path, job):
    def run(source: str, store: str, schedule: Schedule):
        if job is stream_backfill_handover:
            return job(spark, odd_shop, store, source=source, schedule=schedule)
        return job(spark, source, store, schedule=schedule)

    result = run_in_pieces(run, odd_shop, tmp_path)
    assert_matches_sql(result, odd_shop, sql.load_statement(job.__name__))


@pytest.mark.parametrize(
    "job", [job for job in SQL_JOBS if job.__name__ in CORE_JOB_NAMES]
)
def test_core_job_on_the_sample_shop(spark, sample_shop, job):
    assert_matches_sql(
        job(spark, sample_shop), sample_shop, sql.load_statement(job.__name__)
    )
