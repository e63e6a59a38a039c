"""Type-2 history: incremental application equals the closed form; re-application changes nothing."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

from pyspark.sql import functions as F

from commerce_marts.operators import history as H
from commerce_marts.plans.history import KEY_PARTITIONS, SNAPSHOT, SNAPSHOT_PAYLOAD, apply_source, run_snapshot
from commerce_marts.plans.shape import shaped
from commerce_marts.sources.sinks import TableStore

B1, B2, B3 = dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 2, 1, 2), dt.datetime(2024, 3, 1, 2)
U = dt.datetime

ROWS = [
    # id 1: new, then newer, then an older time arriving late
    (1, "a", "x", "a@x", U(2023, 12, 1), U(2023, 12, 20), B1),
    (1, "a", "y", "a@x", U(2023, 12, 1), U(2024, 1, 15), B2),
    (1, "a", "z", "a@x", U(2023, 12, 1), U(2024, 1, 10), B3),
    # id 2: a change with the same time changes nothing; a NULL time opens nothing
    (2, "b", "x", "b@x", U(2023, 12, 2), U(2023, 12, 21), B1),
    (2, "B", "x", "b@x", U(2023, 12, 2), U(2023, 12, 21), B2),
    (3, "c", "x", "c@x", U(2024, 2, 2), None, B2),
    (3, "c", "x", "c@x", U(2024, 2, 2), U(2024, 2, 20), B3),
    (3, "c", "x", "c@x", U(2024, 2, 2), U(2024, 2, 20), B3),  # exact repeat
]
DDL = ("id long, first_name string, last_name string, email string, created_at timestamp_ntz, "
       "updated_at timestamp_ntz, extracted_at timestamp_ntz")


def _rows(df):
    return sorted((r.id, r.last_name, r.first_name, r.valid_from, r.valid_to) for r in df.collect())


def test_closed_form_rules(spark):
    df = spark.createDataFrame(ROWS, DDL)
    got = _rows(H.apply_batches(None, df, payload=SNAPSHOT_PAYLOAD))
    assert got == [
        (1, "x", "a", U(2023, 12, 20), U(2024, 1, 15)),
        (1, "y", "a", U(2024, 1, 15), None),
        (2, "x", "b", U(2023, 12, 21), None),
        (3, "x", "c", U(2024, 2, 20), None),
    ]


def test_batch_by_batch_equals_closed_form_and_is_idempotent(spark):
    df = spark.createDataFrame(ROWS, DDL)
    full = _rows(H.apply_batches(None, df, payload=SNAPSHOT_PAYLOAD))
    hist = None
    for b in (B1, B2, B3):
        hist = H.apply_batches(hist, df.where(F.col("extracted_at") == b), payload=SNAPSHOT_PAYLOAD)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _rows(hist) == full
    again = H.apply_batches(hist, df.where(F.col("extracted_at") == B3), payload=SNAPSHOT_PAYLOAD)
    assert _rows(again) == full


def test_job_resumes_after_last_recorded_batch(spark):
    df = spark.createDataFrame(ROWS, DDL)
    store = TableStore(spark, tempfile.mkdtemp(prefix="snapshot-"))
    run_snapshot(df.where(F.col("extracted_at") <= B2), store)
    assert len(store.part_keys("customers_snapshot")) == 2
    resumed = run_snapshot(df, store)
    assert len(store.part_keys("customers_snapshot")) == 3
    assert _rows(resumed) == _rows(shaped(H.apply_batches(None, df, payload=SNAPSHOT_PAYLOAD), SNAPSHOT))
    opened = resumed.where(F.col("valid_to").isNull()).groupBy("id").count().where("count > 1").count()
    assert opened == 0
    again = run_snapshot(df, store)  # nothing pending: the stored history is returned unchanged
    assert len(store.part_keys("customers_snapshot")) == 3
    assert _rows(again) == _rows(resumed)


def _open_files(root):
    """Files with open versions and when they were written, by key partition, newest part first."""
    files = {}
    for path in sorted(pathlib.Path(root).rglob("_open=1/_partition=*/*.parquet"), reverse=True):
        files.setdefault(path.parent.name, []).append((str(path), path.stat().st_mtime_ns))
    return files


def test_small_batch_leaves_other_key_partitions_as_they_are(spark):
    first = [(i, "a", "x", None, None, U(2024, 1, 1), B1) for i in range(500)]
    df = spark.createDataFrame([*first, (7, "a", "y", None, None, U(2024, 1, 20), B2), (8, "a", "y", None, None, None, B2)], DDL)
    root = tempfile.mkdtemp(prefix="snapshot-")
    store = TableStore(spark, root)
    run_snapshot(df.where(F.col("extracted_at") == B1), store)
    before = _open_files(root)
    history = run_snapshot(df, store)
    after = _open_files(root)
    assert len(before) == KEY_PARTITIONS
    assert len([p for p in before if after[p] != before[p]]) == 1
    assert _rows(history) == _rows(shaped(H.apply_batches(None, df, payload=SNAPSHOT_PAYLOAD), SNAPSHOT))


def test_batch_stores_only_the_versions_it_changes(spark):
    df = spark.createDataFrame([*((i, "a", "x", None, None, U(2024, 1, 1), B1) for i in range(500)), (7, "a", "y", None, None, U(2024, 1, 20), B2)], DDL)
    store = TableStore(spark, tempfile.mkdtemp(prefix="snapshot-"))
    run_snapshot(df, store)
    stored = [store.read(f"customers_snapshot/part={part}").select("id", "last_name", "valid_to") for part in store.part_keys("customers_snapshot")]
    assert stored[0].count() == 500
    assert sorted(map(tuple, stored[1].collect())) == [(7, "x", U(2024, 1, 20)), (7, "y", None)]


def test_part_without_commit_marker_is_written_again(spark):
    df = spark.createDataFrame(ROWS, DDL)
    root = tempfile.mkdtemp(prefix="snapshot-")
    store = TableStore(spark, root)
    expected = _rows(run_snapshot(df, store))
    newest = max(pathlib.Path(root).rglob("_SUCCESS"), key=lambda p: p.parent.parent.name)
    newest.unlink()  # as if the last batch had been stopped while it was written
    assert len(store.part_keys("customers_snapshot")) == 2
    assert _rows(run_snapshot(df, store)) == expected


def test_source_is_applied_once(spark):
    df = spark.createDataFrame(ROWS, DDL)
    store = TableStore(spark, tempfile.mkdtemp(prefix="snapshot-"))
    source = df.where((F.col("extracted_at") == B3) & (F.col("id") == 3)).dropDuplicates().drop("extracted_at").unionAll(
        spark.createDataFrame([(1, "a", "new", None, None, U(2024, 5, 1)), (2, "b", "old", None, None, None)], DDL.rsplit(",", 1)[0])
    )
    run_snapshot(df, store)
    once = _rows(apply_source(source, store, "customers_snapshot"))
    assert (1, "y", "a", U(2024, 1, 15), U(2024, 5, 1)) in once and (1, "new", "a", U(2024, 5, 1), None) in once
    parts = store.part_keys("customers_snapshot")
    assert _rows(apply_source(source, store, "customers_snapshot")) == once and store.part_keys("customers_snapshot") == parts
    alone = apply_source(source, TableStore(spark, tempfile.mkdtemp(prefix="snapshot-")), "customers_snapshot")
    assert [r[0] for r in _rows(alone)] == [1, 3]


def test_version_as_of(spark):
    df = spark.createDataFrame(ROWS, DDL)
    hist = H.apply_batches(None, df, payload=SNAPSHOT_PAYLOAD)
    got = {r.id: r.last_name for r in H.version_as_of(hist, U(2024, 1, 1)).collect()}
    assert got == {1: "x", 2: "x"}


def test_merge_latest_keeps_newest_and_null_is_oldest(spark):
    ddl = "id long, status string, updated_at timestamp_ntz"
    state = spark.createDataFrame([(1, "pending", U(2024, 1, 1)), (2, "new", None)], ddl)
    batch = spark.createDataFrame([(1, "stale", U(2023, 1, 1)), (2, "shipped", U(2024, 1, 2)), (3, "x", None)], ddl)
    merged = {r.id: r.status for r in H.merge_latest(state, batch).collect()}
    assert merged == {1: "pending", 2: "shipped", 3: "x"}
    assert {r.id: r.status for r in H.merge_latest(H.merge_latest(state, batch), batch).collect()} == merged
