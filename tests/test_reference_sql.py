"""Every job against its reference SQL in DuckDB, over the sf0.01 tables."""

import pytest

from tradeledger.plans import jobs
from tradeledger.plans.reference_sql import reference_statements

from compare import compare, duck

STATEMENTS = reference_statements()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def con(tables):
    return duck(tables)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference(spark, tables, con, name):
    job = getattr(jobs, name, None)
    if job is None:
        pytest.skip(f"{name} runs over staged input outside the library")
    assert compare(job(spark, tables), con, STATEMENTS[name]) is None
