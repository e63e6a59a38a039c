"""Lookups are validated before publishing; the table store only exposes committed versions."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from commerce_marts.sources.seeds import (
    CALENDAR_SCHEMA,
    SeedValidationError,
    generate_calendar,
    validate_calendar,
    validate_categories,
)
from commerce_marts.sources.sinks import TableStore


def _calendar_rows():
    return [
        (20240101, dt.date(2024, 1, 1), 2024, 1, 1, 1, 1, "January", False, True),
        (20240106, dt.date(2024, 1, 6), 2024, 1, 1, 6, 6, "January", True, False),
    ]


def test_valid_calendar_passes(spark):
    cal = spark.createDataFrame(_calendar_rows(), CALENDAR_SCHEMA)
    assert validate_calendar(cal).count() == 2


@pytest.mark.parametrize(
    "bad",
    [
        (20240101, dt.date(2024, 1, 2), 2024, 1, 1, 2, 2, "January", False, False),  # repeated key
        (20240107, dt.date(2024, 1, 8), 2024, 1, 1, 8, 1, "January", False, False),  # key is not the date
        (20240109, dt.date(2024, 1, 9), 2024, 1, 1, 9, 8, "January", False, False),  # weekday out of range
        (20240110, dt.date(2024, 1, 10), 2024, 1, 1, 10, 3, None, False, False),  # missing month name
    ],
)
def test_calendar_violations_raise(spark, bad):
    cal = spark.createDataFrame(_calendar_rows() + [bad], CALENDAR_SCHEMA)
    with pytest.raises(SeedValidationError):
        validate_calendar(cal)


def test_category_violations_raise(spark):
    ddl = "category_id int, category_name string, category_description string"
    ok = spark.createDataFrame([(1, "Kitchen ", None), (2, "Toys", "x")], ddl)
    assert validate_categories(ok).count() == 2
    with pytest.raises(SeedValidationError):
        validate_categories(spark.createDataFrame([(1, "a", None), (1, "b", None)], ddl))
    with pytest.raises(SeedValidationError):
        validate_categories(spark.createDataFrame([(1, None, None)], ddl))


def test_generated_calendar_is_valid(spark):
    cal = generate_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31), holidays=[dt.date(2024, 12, 25)])
    validate_calendar(cal)
    rows = {r.calendar_date: r for r in cal.collect()}
    assert len(rows) == 366
    assert rows[dt.date(2024, 1, 1)].day_of_week == 1 and rows[dt.date(2024, 1, 7)].is_weekend
    assert rows[dt.date(2024, 12, 25)].is_holiday and not rows[dt.date(2024, 12, 24)].is_holiday


def test_store_reads_newest_committed_version(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    store.write("t", spark.createDataFrame([(2,), (3,)], "x int"))
    # a version whose job never committed (no _SUCCESS marker) must stay invisible
    os.makedirs(os.path.join(store.location("t"), "v=999999999999999-unfinished"))
    assert sorted(r.x for r in store.read("t").collect()) == [2, 3]
    assert len(store.versions("t")) == 2


def test_store_parts_and_markers(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert store.read_parts("log") is None
    store.append_part("log", "0001", spark.createDataFrame([(1,)], "x int"))
    store.append_part("log", "0002", spark.createDataFrame([(2,)], "x int"))
    store.append_part("log", "0002", spark.createDataFrame([(20,)], "x int"))  # a rerun of batch 2
    assert sorted(r.x for r in store.read_parts("log").select("x").collect()) == [1, 20]
    assert store.write_marker("job", "0001", "done")
    assert not store.write_marker("job", "0001", "again")
    assert store.markers("job") == {"0001": "done"}


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    from commerce_marts.session import cut_lineage
    from commerce_marts.sources.sinks import TableStore

    rows = spark.range(10)
    stored = spark.read.parquet(TableStore(spark, str(tmp_path)).write("numbers", rows))
    assert all(".zstd." in name for table in (stored, cut_lineage(rows)) for name in table.inputFiles())
