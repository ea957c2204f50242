"""The command-line runner prints a job's rows or its plan."""

import sys

from cabstat import __main__ as cli
from tests.conftest import tables_dir


def _run(monkeypatch, capsys, *args):
    monkeypatch.setattr(sys, "argv", ["cabstat", *args])
    cli.main()
    return capsys.readouterr().out


def test_prints_rows(spark, monkeypatch, capsys):
    out = _run(monkeypatch, capsys, "least_frequent_location", tables_dir("sf0.001"))
    assert "pu_location_id" in out and "n_trips" in out


def test_prints_plan_and_writes_where_told(spark, monkeypatch, capsys, scratch):
    out = _run(monkeypatch, capsys, "top_pickup_zones", tables_dir("sf0.001"), "--explain")
    assert "TakeOrderedAndProject" in out
    out = _run(monkeypatch, capsys, "repartition_report", tables_dir("sf0.001"), "--out", f"{scratch}/rewrite")
    assert "avg_mib" in out
    assert spark.read.parquet(f"{scratch}/rewrite").count() == spark.read.parquet(
        f"{tables_dir('sf0.001')}/trips.parquet"
    ).count()


def test_lists_only_jobs():
    names = cli.available_jobs()
    assert "monthly_trip_report" in names and "stream_ingest_trips" in names
    assert not any(n.startswith("_") for n in names)
