"""The command line lists jobs and writes a job's result."""

from paddock.__main__ import JOBS, main
from tests.conftest import sf_dir


def test_list(capsys):
    assert main(["list"]) == 0
    assert set(capsys.readouterr().out.split()) == set(JOBS)


def test_run_prints_every_row(spark, capsys):
    assert main(["run", "retirement_reasons", sf_dir("0.01")]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert lines[0].split("\t") == ["race_year", "reason", "entries", "share"]
    assert len(lines) > 200


def test_run_writes_parquet(spark, scratch):
    out = f"{scratch}/win_streaks"
    assert main(["run", "win_streaks", sf_dir("0.01"), "--out", out]) == 0
    df = spark.read.parquet(out)
    assert df.columns == ["driver_id", "wins", "longest_streak", "streak_end_date"]
    assert df.count() > 0
