"""Packing documents into training sequences of a fixed length: best-two-fit.

``tokenized_pieces`` encodes whole texts, ends each document with an id and
cuts only documents that are longer than a sequence. ``packed`` then places the
pieces. A sequence is filled greedily with the largest piece that still fits.
If a gap is left, the smallest piece in it gives way to two unpacked pieces,
where these fit the larger gap more tightly.

What a sequence gets depends only on how many pieces of each length are left.
So a filling is found once and used for as many sequences as the counts allow;
this places the pieces exactly as filling one sequence after the other would.

Pieces are packed in blocks of about ``BLOCK_PIECES``, spread by hash, so no
task or driver holds more. A block leaves at most its last few sequences
unfilled.
"""

from __future__ import annotations

import math
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from commerce_marts.session import cut_lineage

SEQUENCE_LENGTH = 2048
BLOCK_PIECES = 1_000_000

#: Words between blanks; letters and digits before a punctuation mark are a word of their own.
_WORD = re.compile(r"""[^\W_]++(?=[!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~])|[^ \t\n\r]+""")
#: Words whose ids a task remembers, and the longest of them in characters: about 200 MB at most.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40
#: Ids that are handed on together.
IDS_PER_BATCH = 2_000_000


class TextEncoder:
    """Ids of whole texts by a tokenizer definition (the JSON text of a tokenizer file).

    A tokenizer that drops white space never joins characters across it. It
    encodes each distinct word once; a text's ids are those of its words.
    """

    def __init__(self, definition: str):
        # Spark runs a task per core already; more threads only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = not self._encode([" \t\n\r"])[0]
        self._known: dict[str, Sequence[int]] = {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, text: str) -> np.ndarray:
        if not self._by_word:
            return np.array(self._encode([text])[0], np.uint32)
        words = _WORD.findall(text)
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = list(set(words).difference(self._known))
        self._known.update(zip(new, map(tuple, self._encode(new))))
        ids = np.fromiter(chain.from_iterable(map(self._known.__getitem__, words)), np.uint32)
        for word in new:
            if len(word) > LONGEST_REMEMBERED:
                del self._known[word]
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """The encoder that the tasks of one Python worker share."""
    return TextEncoder(definition)


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = 0) -> DataFrame:
    """The ids of each row of ``docs`` (doc_id, text), with ``end_id`` after them, in pieces of at most ``length``.

    Columns: doc_id, piece (from 0), start (ids of the document before the
    piece), length, ids (32-bit little-endian). All pieces but a document's
    last have full length. A null text counts as empty and yields the end id
    alone; rows that repeat an id, or have none, are encoded like any other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        rows: list[tuple[int | None, int, int, int, bytes]] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    rows.append((doc_id, piece, start, len(part), part.tobytes()))
                held += len(ids)
                if held >= IDS_PER_BATCH:
                    yield _batch(rows)
                    rows, held = [], 0
        yield _batch(rows)

    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(encode, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _greedy(lengths: list[int], left: np.ndarray, capacity: int) -> tuple[dict[int, int], int]:
    """How many pieces of each length a sequence takes, largest first, and the gap that stays."""
    taken: dict[int, int] = {}
    gap, at = capacity, len(lengths)
    while (at := bisect_right(lengths, gap, 0, at) - 1) >= 0:
        length = lengths[at]
        taken[length] = min(int(left[length]), gap // length)
        gap -= taken[length] * length
    return taken, gap


def _best_pair(spare: np.ndarray, room: int) -> tuple[int, int] | None:
    """The lengths of the two spare pieces that fill ``room`` best."""
    lengths = np.flatnonzero(spare[: room + 1])
    at = np.searchsorted(lengths, room - lengths, "right") - 1
    own = (at >= 0) & (lengths[at] == lengths) & (spare[lengths] < 2)
    at = at - own
    lengths, at = lengths[at >= 0], at[at >= 0]
    if len(lengths) == 0:
        return None
    partners = np.flatnonzero(spare[: room + 1])[at]
    best = int(np.argmax(lengths + partners))
    return int(lengths[best]), int(partners[best])


def fillings(counts: np.ndarray, capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Pieces of each length in a sequence, and how many sequences are filled like this, until no piece is left.

    ``counts`` holds the number of pieces of each length up to ``capacity``.
    """
    left = counts.copy()
    lengths = np.flatnonzero(left).tolist()
    while lengths:
        taken, gap = _greedy(lengths, left, capacity)
        needed = dict(taken)
        if gap:
            smallest = min(taken)
            spare = left.copy()
            for length, n in taken.items():
                spare[length] -= n
            pair = _best_pair(spare, gap + smallest)
            if pair and sum(pair) > smallest:
                taken[smallest] -= 1
                for length in pair:
                    taken[length] = taken.get(length, 0) + 1
                    needed[length] = needed.get(length, 0) + 1
                taken = {length: n for length, n in taken.items() if n}
        times = 1 + min((int(left[length]) - needed[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
        yield taken, times


def placed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the number of its sequence, from 0, and its offset there."""
    sequence, offset = np.empty((2, len(lengths)), np.int64)
    counts = np.bincount(lengths, minlength=capacity + 1)
    by_length = np.argsort(lengths, kind="stable")
    next_piece = np.cumsum(counts) - counts
    first = 0
    for taken, times in fillings(counts, capacity):
        start = 0
        for length, n in taken.items():
            pieces = by_length[next_piece[length] : next_piece[length] + times * n]
            next_piece[length] += times * n
            nth = np.arange(times * n)
            sequence[pieces] = first + nth // n
            offset[pieces] = start + nth % n * length
            start += n * length
        first += times
    return sequence, offset


def packed(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any other columns) with ``sequence_id`` and ``offset``.

    Each row takes its ``length``, from 1 to the sequence length, in one
    sequence, and a sequence has no gap before its last piece. Columns of these
    names that ``pieces`` already has are replaced. An empty table stays empty.
    """
    rows = cut_lineage(pieces.drop("sequence_id", "offset").withColumn("length", F.col("length").cast("long")))
    blocks = max(1, math.ceil(rows.count() / BLOCK_PIECES))
    block = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))

    def place(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = placed(group.column("length").to_numpy(), length)
        sequence = sequence * blocks + key[0].as_py()
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = StructType(rows.schema.fields + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return rows.groupBy(block).applyInArrow(place, schema)
