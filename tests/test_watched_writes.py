"""Failures counted while a table is written equal those of a scan of the stored table."""

from __future__ import annotations

import tempfile

import pytest

from commerce_marts.operators.quality import Rule, evaluate, known_failures, watched

RULES = [
    Rule("t", "id", "not_null"),
    Rule("t", "id", "unique"),
    Rule("t", "n", "between", low=0, high=10),
    Rule("t", "kind", "accepted_values", values=("a", "b")),
    Rule("t", "other", "accepted_values", values=("a", "b")),
    Rule("t", "n", "sold_above_zero", positive_where="sold"),
]
ROWS = [
    (1, 5, "a", "a", True),
    (1, -1, "x", "b", True),
    (None, 11, "x", None, None),
    (3, None, None, "a", True),
    (4, 0, "y", "a", False),
]
FAILURES = {"not_null": 1, "unique": 1, "between": 2, "kind": 2, "other": 0, "sold_above_zero": 2}


@pytest.mark.parametrize("rows", [ROWS, []])
def test_counts_of_a_write(spark, rows):
    table = spark.createDataFrame(rows, "id long, n int, kind string, other string, sold boolean").repartition(3)
    passing, seen = watched(table, RULES)
    folder = f"{tempfile.mkdtemp()}/t"
    passing.write.parquet(folder)
    known = known_failures(seen, RULES)
    assert seen.get["rows"] == len(rows)
    # Repeated values need a scan of their column, and unaccepted values one only if there are any.
    assert {r.test for r in RULES if r not in known} == ({"unique", "accepted_values"} if rows else {"unique"})
    stored = {"t": spark.read.parquet(folder)}
    report = lambda *known: sorted(map(tuple, evaluate(stored, RULES, *known).collect()))
    assert report(known) == report()
    expected = FAILURES if rows else dict.fromkeys(FAILURES, 0)
    assert {column if test == "accepted_values" else test: n for _, column, test, n, _ in report()} == expected
