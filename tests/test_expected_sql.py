"""Every job with expected-result SQL returns the same rows as DuckDB on that SQL."""

import pytest

from cardaudit import jobs
from cardaudit.jobs_sql import EXPECTED_SQL

from .compare import duck, same_rows

JOB_OF = {name: getattr(jobs, name) for name in EXPECTED_SQL}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_expected_sql(spark, data_root, name, folder):
    tables = f"{data_root}/{folder}"
    got = JOB_OF[name](spark, tables)
    expected = duck(tables).execute(EXPECTED_SQL[name])
    cols = [c[0] for c in expected.description]
    assert got.columns == cols
    ok, why = same_rows(got.collect(), expected.fetchall())
    assert ok, why
