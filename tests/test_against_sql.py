"""Tests that every job expressible in SQL matches its reference query in DuckDB."""

import pytest

from claimbook.jobs import JOBS
from claimbook.plans import (
    batches_sql,
    checks_sql,
    loads_sql,
    lookups_sql,
    market_sql,
    register_sql,
    runs_sql,
    statements_sql,
    trends_sql,
)
from claimbook.streaming import drained_sql
from tests.support import assert_matches_sql

SQL_MODULES = (
    batches_sql,
    checks_sql,
    drained_sql,
    loads_sql,
    lookups_sql,
    market_sql,
    register_sql,
    runs_sql,
    statements_sql,
    trends_sql,
)
SQL_BY_JOB = {
    name.lower(): sql
    for module in SQL_MODULES
    for name, sql in vars(module).items()
    if name.lower() in JOBS
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(JOBS[job](spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_fact_load_matches_sql_and_has_unique_positive_ids(spark, data_dir):
    facts_df = JOBS["expense_fact_load"](spark, data_dir)
    assert_matches_sql(facts_df.drop("id"), loads_sql.LOADABLE_FACTS, data_dir)
    assert facts_df.filter("id > 0").select("id").distinct().count() == facts_df.count()
