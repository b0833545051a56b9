"""The command line lists every job and runs one into a new folder."""

from paths import table_folder

from pickwise.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == job_names()
    assert "answer_pick_requests" in listed and "read_matches" in listed


def test_run_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "top")
    assert main(["run", "top_counters", "--tables", table_folder("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
