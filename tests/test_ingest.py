"""Ingest jobs: validation, quarantine, repeats, reruns and high-water marks."""

import datetime as dt
import tempfile
from decimal import Decimal

from lotsight import jobs
from lotsight.sources import TableStore


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="lotsight-store-"))


def test_incremental_job_starts_from_its_stored_mark(spark, small):
    assert jobs.incremental_sales_load(spark, small).count() > 0
    assert jobs.incremental_sales_load(spark, small).count() == 0
