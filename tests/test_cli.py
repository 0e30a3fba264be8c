"""The command line lists and runs jobs, and never overwrites an output folder."""

import os
import tempfile

import pytest

from lotsight.__main__ import job_names, main


def test_list_and_run(spark, small, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "draw_totals_city:" in listed and len(job_names()) >= 90
    out = os.path.join(tempfile.mkdtemp(prefix="lotsight-cli-"), "totals")
    assert main(["draw_totals_city", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["draw_totals_city", small, "--out", out])
