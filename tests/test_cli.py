"""The command-line runner lists and runs jobs."""

from kwlake.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    assert "ingest_responses" in jobs and "top_related_keywords_per_country" in jobs
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in jobs)


def test_run_writes_parquet(spark, data_root, tmp_path):
    target = str(tmp_path / "top")
    main(["top_related_keywords_per_country", f"{data_root}/sf0.001", "--out", target])
    assert spark.read.parquet(target).count() > 0
