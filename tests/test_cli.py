"""The command line runs a report and signals problems through its exit code."""

from __future__ import annotations

from commerce_marts.__main__ import main


def test_freshness_command_reports_stale_sources(spark, sf0001, capsys):
    code = main(["freshness", "--data", sf0001, "--now", "2025-02-01T06:00:00"])
    out = capsys.readouterr().out
    assert "raw_campaigns" in out and "error" in out
    assert code == 1
