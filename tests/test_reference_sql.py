"""Every job that SQL can state gives exactly the rows of its reference SQL (run by DuckDB)."""

import pytest

import sqlcheck
from eventlens.plans import jobs

REFERENCE = sqlcheck.reference_sql()


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    n_got, n_want, only_got, only_want = sqlcheck.compare(df, REFERENCE[name], sf001)
    assert not only_got and not only_want, (name, n_got, n_want, only_got[:3], only_want[:3])
    assert n_got > 0


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    _, _, only_got, only_want = sqlcheck.compare(df, REFERENCE[name], odd_dir)
    assert not only_got and not only_want, (name, only_got[:3], only_want[:3])
