"""The command-line runner lists jobs and writes a job's result."""

from wardstat import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "batch_refresh" in out and "hospital_indicators" in out
    assert len(out.strip().splitlines()) == len(cli.job_names()) >= 60


def test_runs_a_job_into_a_folder(spark, sf0001, tmp_path):
    target = str(tmp_path / "indicators")
    assert cli.main(["hospital_indicators", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{sf0001}/history_totals.parquet").count()
