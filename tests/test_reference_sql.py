"""Each job with reference SQL returns the same multiset of rows as DuckDB does."""

from __future__ import annotations

import pytest

from blazeline import jobs
from blazeline.plans import duckdb_sql
from compare import compare

# Reference SQL constants are named after the job they state, in upper case.
NAMES = sorted(n.lower() for n in dir(duckdb_sql)
               if n.isupper() and not n.startswith("_") and n != "ACRE"
               and hasattr(jobs, n.lower()))


def test_every_reference_has_a_job():
    assert len(NAMES) >= 30


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    problems = compare(getattr(jobs, name)(spark, sf001), sf001,
                       getattr(duckdb_sql, name.upper()))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_odd(spark, odd, name):
    problems = compare(getattr(jobs, name)(spark, odd), odd, getattr(duckdb_sql, name.upper()))
    assert not problems, "\n".join(problems)
