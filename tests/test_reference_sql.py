"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import inspect

import pytest

from encore.jobs import audits, reports, settlement
from encore.jobs.sql import available, reference_sql
from tests.conftest import assert_same_rows

JOBS = {
    name: fn
    for mod in (audits, settlement, reports)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__
}


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), reference_sql(name), odd_dir)
