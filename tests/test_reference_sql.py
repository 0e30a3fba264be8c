"""Each job that has reference SQL beside its code must return the same rows as
DuckDB running that SQL over the same tables."""

from __future__ import annotations

import pytest

from lotsight import jobs
from lotsight.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_rows

CASES = sorted(reference_sql())


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_job_matches_reference_sql(spark, request, scale, name):
    tables_dir = request.getfixturevalue(scale)
    cols, rows = duck_rows(tables_dir, reference_sql()[name])
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, cols, rows)
