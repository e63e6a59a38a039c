"""Splitting a stored table into batches that stay the same however it is scanned.

Incremental jobs consume a table as a sequence of batches and record which
they have applied. A batch is a range of row positions within one version of
one file, so a later run, with any number of scan tasks, finds the same
batches again and takes in those that were added since. Each step of a job takes as
many batches as fit its size, so many small files need few steps.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one file that a batch holds at most, and rows that a step takes in at most.
ROWS_PER_BATCH = 50_000_000
#: Batches that a step takes in at most, as their keys become part of its plan.
BATCHES_PER_STEP = 10_000


def stored_batches(df: DataFrame, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Adds to a scan of Parquet files the key ``_batch`` of each row's batch."""
    file = F.col("_metadata")
    version = (file.file_path, file.file_size, file.file_modification_time.cast("double"))
    return df.withColumn("_batch", F.sha2(F.concat_ws("|", *version, F.floor(file.row_index / rows_per_batch)), 256))


def pending_steps(batches: DataFrame, markers: dict[str, str], rows_per_step: int = ROWS_PER_BATCH) -> dict[str, list[str]]:
    """The batches that are not applied yet, by the step that is to apply them.

    ``markers`` holds the steps done so far with the text that ``step_text``
    gave for each. Steps that a stopped run did not mark come back, perhaps
    divided otherwise, so applying a batch twice must change nothing.
    """
    applied = {key for text in markers.values() for key in text.split("\n")}
    rows = {r["_batch"]: r["count"] for r in batches.groupBy("_batch").count().collect()}
    taken, step, held = 0, 0, 0
    numbered = []
    for key in sorted(rows.keys() - applied):
        if held and (taken + rows[key] > rows_per_step or held == BATCHES_PER_STEP):
            taken, step, held = 0, step + 1, 0
        taken, held = taken + rows[key], held + 1
        numbered.append((step, key))
    steps = ([key for _, key in group] for _, group in groupby(numbered, key=lambda pair: pair[0]))
    # The number of markers keeps a step apart from an earlier one whose marker was not written whole.
    return {f"{len(markers) + n:09d}-{hashlib.sha256(step_text(keys).encode()).hexdigest()[:16]}": keys for n, keys in enumerate(steps)}


def step_text(keys: list[str]) -> str:
    """The marker text of a step that has applied the batches ``keys``."""
    return "\n".join(keys)
