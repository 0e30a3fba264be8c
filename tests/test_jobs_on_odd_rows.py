"""Every job runs over the small copy of the tables with nulls, repeated rows and
repeated keys, and returns rows with a stable schema."""

import inspect
import os

import pytest

from lotsight import jobs

NAMES = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "store_for"
]


@pytest.mark.parametrize("name", NAMES)
def test_job_runs_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    df = getattr(jobs, name)(spark, odd)
    rows = df.collect()
    assert isinstance(rows, list)
    assert df.schema == getattr(jobs, name)(spark, odd).schema
