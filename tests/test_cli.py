"""The command line writes a report and lists every named report."""

from __future__ import annotations

from storelens.__main__ import main
from storelens.plans import catalog


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    names = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert names == set(catalog())


def test_report_writes_parquet(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/kpis"
    assert main(["report", "monthly_conversion_rate", "--location", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month_nr", "number_of_sessions", "number_of_orders", "percentage_cvr_rate"]
    assert written.count() == catalog()["monthly_conversion_rate"](spark, sf0001).count()
