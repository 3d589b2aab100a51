"""The command-line entry points, run in-process on the test session."""

from pyspark.sql import functions as F

from ordermart import cli
from ordermart.jobs.loads import Warehouse


def test_load_year_and_backfill_commands(spark, data_root, tmp_path, capsys):
    source, target = str(data_root / "sf0.001"), str(tmp_path / "dw")
    assert cli.main(["load-year", "--source", source, "--target", target, "--on-violation", "report",
                     "--check-report", "2017"]) == 0
    out = capsys.readouterr().out
    assert "fact_sales" in out and "repeated_row" in out
    wh = Warehouse(spark, target)
    assert wh.read_table("fact_sales").select("order_year").distinct().collect()[0][0] == 2017
    assert cli.main(["backfill", "--source", source, "--target", target, "--on-violation", "report",
                     "2016", "2018"]) == 0
    years = {r.order_year for r in wh.read_stage("fact_orders").select("order_year").distinct().collect()}
    assert years == {2016, 2017, 2018}


def test_folders_from_the_environment(spark, data_root, tmp_path, capsys, monkeypatch):
    monkeypatch.setenv("ORDERMART_SOURCE", str(data_root / "sf0.001"))
    monkeypatch.setenv("ORDERMART_TARGET", str(tmp_path / "dw"))
    assert cli.main(["refresh-months", "2017", "2017"]) == 0
    assert "fact_sales" in capsys.readouterr().out
    assert Warehouse(spark, str(tmp_path / "dw")).read_stage("fact_orders").select("order_year").distinct().collect()[0][0] == 2017


def test_quarantine_command(spark, data_root, tmp_path, capsys):
    assert cli.main(["quarantine-reviews", "--source", str(data_root / "sf0.01"), "--target", str(tmp_path)]) == 0
    assert "quarantined" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "quarantine" / "order_reviews")).where(
        F.col("reason").isNull()).count() == 0
