"""Check that every job expressible in SQL matches its reference query."""

import pytest

from crawlframes.plans import (
    crawls,
    crawls_sql,
    links,
    links_sql,
    logs,
    logs_sql,
    pages,
    pages_sql,
    studies,
    studies_sql,
)
from crawlframes.streaming import jobs, jobs_sql
from tests.support import assert_matches_sql, list_sql_job_names

MODULES = [
    (crawls, crawls_sql),
    (pages, pages_sql),
    (links, links_sql),
    (logs, logs_sql),
    (studies, studies_sql),
    (jobs, jobs_sql),
]
CASES = [
    pytest.param(getattr(job_module, name), getattr(sql_module, name.upper()), id=name)
    for job_module, sql_module in MODULES
    for name in list_sql_job_names(sql_module)
]


@pytest.mark.parametrize(("job", "sql"), CASES)
def test_job_matches_reference_sql(spark, input_dir, job, sql):
    assert_matches_sql(job(spark, input_dir), input_dir, sql)
