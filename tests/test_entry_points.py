"""Jobs that write tables or run streams match their DuckDB statements."""

from __future__ import annotations

import pytest

from storelens.plans import facts, reference_sql
from storelens.sources import ingest
from storelens.streaming import jobs
from tests.compare import assert_matches_sql

JOBS = {
    "session_facts": facts.session_facts,
    "web_tables_ingest": ingest.web_tables_ingest,
    "stream_pageview_dedup": jobs.stream_pageview_dedup,
    "stream_session_landing_upsert": jobs.stream_session_landing_upsert,
    "stream_funnel_step_counts": jobs.stream_funnel_step_counts,
    "stream_monthly_conversion": jobs.stream_monthly_conversion,
    "stream_billing_exposure_counts": jobs.stream_billing_exposure_counts,
    "stream_attributed_orders": jobs.stream_attributed_orders,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, odd, name):
    assert_matches_sql(JOBS[name](spark, odd), odd, reference_sql(name))
