"""Remove passages that an earlier document, or an earlier part of the same one, already holds.

A passage is three consecutive non-blank lines, or the shortest run of whole
sentences that reaches ``LONG_PASSAGE`` characters. The latter finds long
passages on one or two lines, and in lines that differ otherwise. A sentence
ends with its line at the latest. A passage that occurs more than once keeps
its first occurrence, by document id and sentence; the sentences that later
occurrences cover, overlaps merged, are removed. The text of a removed
sentence thus always remains in an earlier place.

Sentences are compared without surrounding white space. Shorter documents stay
whole, as do rows without id. Null texts stay null. Rows that repeat a
document id count as one document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.word_hashes import mix
from commerce_marts.session import cut_lineage

#: Lines that make a passage, however short they are.
WINDOW = 3
#: Characters that make a passage on any number of lines.
LONG_PASSAGE = 200
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]?(?=\s)|[。！？][”’」』]?""")
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def _sentences(line: str) -> list[str]:
    ends = [found.end() for found in _SENTENCE_END.finditer(line)]
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)])]


def _lines(text: str | None) -> list[list[str]]:
    """The sentences of each line; together they are the line."""
    return [_sentences(line) for line in (text or "").split("\n")]


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, at, until, passage hash, again) for each passage.

    ``at`` and ``until`` count non-blank sentences; ``again`` marks passages that the same row holds before.
    """
    for batch in batches:
        sentences, line_starts, line_rows, begins = [], [], [], [0]
        for row, text in enumerate(batch.column("text").to_pylist()):
            for line in _lines(text):
                filled = [s for s in map(str.strip, line) if s]
                if filled:
                    line_starts.append(len(sentences))
                    line_rows.append(row)
                    sentences += filled
            begins.append(len(sentences))
        count, begins = len(sentences), np.array(begins)
        rows = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
        # Lines: each with the two after it, if they are of the same row.
        starts, line_rows = np.array([*line_starts, count], np.int64), np.array(line_rows, np.int64)
        by_line = np.flatnonzero(line_rows[WINDOW - 1 :] == line_rows[: max(0, len(line_rows) - WINDOW + 1)])
        # Characters: up to the sentence that reaches the length, if it is of the same row.
        sizes = np.cumsum([0, *map(len, sentences)])
        reached = np.searchsorted(sizes, sizes[:-1] + LONG_PASSAGE)
        by_size = np.flatnonzero(reached <= begins[1:][rows])
        at = np.concatenate([starts[by_line], by_size])
        until = np.concatenate([starts[by_line + WINDOW], reached[by_size]])
        hashed = pd.util.hash_array(np.array(sentences, object), categorize=False)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed * _powers(_BASE, count), dtype=np.uint64)])
        passages = mix((sums[until] - sums[at]) * _powers(pow(_BASE, -1, 1 << 64), count + 1)[at]).view(np.int64)
        order = np.lexsort((at, passages, rows[at]))
        at, until, passages = at[order], until[order], passages[order]
        again = np.zeros(len(at), bool)
        again[1:] = (passages[1:] == passages[:-1]) & (rows[at[1:]] == rows[at[:-1]])
        once = np.ones(len(at), bool)
        once[1:] = ~again[1:] | (at[1:] != at[:-1])
        at, until = at[once], until[once]
        places = (pa.array((ends - begins[rows[at]]).astype(np.int32)) for ends in (at, until))
        columns = [batch.column("doc_id").take(pa.array(rows[at])), *places, pa.array(passages[once]), pa.array(again[once])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "until", "passage", "again"])


def _remaining(text: str, begins: np.ndarray, ends: np.ndarray) -> tuple[str, int]:
    """The text without the sentences from each of ``begins`` to before its end, and how many lines lost text."""
    lines, kept, at, shortened = _lines(text), [], 0, 0
    changes = np.zeros(sum(map(len, lines)) + 1, np.int64)
    np.add.at(changes, begins, 1)
    np.add.at(changes, ends, -1)
    covered = (np.cumsum(changes) > 0).tolist()
    for line in lines:
        left, filled = [], 0
        for sentence in line:
            if not sentence.strip():
                left.append(sentence)
                continue
            if not covered[at + filled]:
                left.append(sentence)
            filled += 1
        at += filled
        if len(left) == len(line):
            kept.append("".join(line))
            continue
        shortened += 1
        if rest := "".join(left).strip():
            kept.append(rest)
    return "\n".join(kept), shortened


def _without(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without the passages from ``begins`` to ``ends``."""
    for frame in frames:
        places = zip(frame["text"], frame.pop("begins"), frame.pop("ends"))
        left = [(text, 0) if begins is None or text is None else _remaining(text, begins, ends) for text, begins, ends in places]
        yield frame.assign(text=[text for text, _ in left], removed_lines=[lines for _, lines in left])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, removed_lines) for every row of ``docs`` (doc_id, text).

    ``removed_lines`` counts the lines that were removed or shortened.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, at int, until int, passage long, again boolean"
    passages = cut_lineage(docs.where(F.col("doc_id").isNotNull()).mapInArrow(_passages, schema))
    repeated = cut_lineage(
        passages.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(F.col("first") < F.col("last"))
        .select("passage", "first")
    )
    later = passages.join(repeated.hint("shuffle_hash"), "passage").where(F.col("doc_id") > F.col("first"))
    later = later.select("doc_id", "at", "until").unionAll(passages.where("again").select("doc_id", "at", "until"))
    spans = later.groupBy("doc_id").agg(F.collect_set(F.struct("at", "until")).alias("spans"))
    spans = cut_lineage(spans.select("doc_id", F.col("spans.at").alias("begins"), F.col("spans.until").alias("ends")))
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInPandas(_without, "doc_id long, text string, removed_lines long")
