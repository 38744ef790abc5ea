"""The command line finds every job and runs one."""

from __future__ import annotations

from claimflow.__main__ import  main


def test_runs_a_report(spark, sf0001, capsys):
    assert main(["invoices_by_weekday", sf0001]) == 0
    assert capsys.readouterr().out.strip() == "7"
