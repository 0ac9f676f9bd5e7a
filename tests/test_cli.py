"""The command line lists the queries and runs one into a Parquet folder."""

from __future__ import annotations

import os

from epistar.__main__ import available_queries, main
from tests.support import data_root


def test_list_names_every_analysis(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "fact_covid_cases: " in out and "rebuild_full_series: " in out
    assert all(summary for _, summary in available_queries().values())


def test_run_writes_the_result(spark, scratch, capsys):
    out_dir = os.path.join(scratch, "peak")
    main(["run", "peak_day_per_state", "--root", data_root("sf0.01"), "--out", out_dir])
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(out_dir).columns == ["state", "peak_date", "peak_new_confirmed", "days_at_peak"]
