"""Each job with reference SQL returns the same rows as that SQL on the same tables."""

import pytest

from stockcast.plans.catalog import job
from stockcast.plans.sql import oracle_queries
from tests.compare import compare

SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, small_dir, name):
    problems = compare(job(name)(spark, small_dir), small_dir, SQL[name])
    assert not problems, "\n".join(problems)
