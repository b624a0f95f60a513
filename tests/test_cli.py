import os

from ridelens.__main__ import job_names, main


def test_job_names_cover_reports():
    names = job_names()
    assert "city_revenue_analysis" in names and "run_trip_etl" in names
    assert "raw_trips" in names and "_scratch" not in names


def test_run_writes_csv(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "city")
    assert main(["run", "city_revenue_analysis", "--data", sf0001, "--csv", out]) == 0
    assert any(f.endswith(".csv") for f in os.listdir(out))
    assert main(["list"]) == 0
    assert "business_summary" in capsys.readouterr().out
