"""Aligning the tokens of two tokenizers over the same texts: lockstep merging of their boundaries.

A byte-level tokenizer (A) and a piece tokenizer (B) split a text at different
places. Wherever a token of each ends at the same byte, the text is cut. The
tokens between two cuts form a group, and every A token of a group is linked
with every B token of it.

One task aligns a batch of documents at once. A state vector holds an A and a B
pointer per document. In each step all documents compare where their two
tokens end, note a cut if the ends are equal, and move the pointer that lies
behind, or both. Finished documents leave the vector. Long documents take part
as several stretches, so the number of steps does not grow with them.

How common a link is, is counted over all documents: each batch counts its own
distinct links first, only these are added up and handed back, and a batch
then looks up its documents' links by their number.

Texts that are null or empty, or that a tokenizer changes (its tokens' bytes
differ from a space and the text), have no tokens. Rows that repeat an id, or
have none, are aligned like any other.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from commerce_marts.session import cut_lineage

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that are aligned together, unless a single document has more.
BATCH_CHARACTERS = 2_000_000
#: A tokens after which a document goes on as another stretch.
STRETCH = 256
#: Groups with more links than this are linked by distinct ids.
LARGE_GROUP = 4096


class ByteTokens:
    """Byte-level BPE from the JSON text of a tokenizer file whose ids follow the order of its merges."""

    def __init__(self, definition: str):
        file = json.loads(definition)
        special = {t["content"] for t in file["added_tokens"]}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items()}
        self._encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A piece model that puts a space before each text, from the content of its file."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(i) for i in range(len(self._model))]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> tuple[ByteTokens, PieceTokens]:
    """The two tokenizers that the tasks of one Python worker share."""
    return ByteTokens(definition), PieceTokens(model)


def common_cuts(ends_a: np.ndarray, ends_b: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many A and B tokens lie before each byte at which tokens of both end.

    The tokens of all documents follow each other; ``ends_a`` and ``ends_b``
    hold the bytes at which they end, and so does every document end.
    """
    stops = np.union1d(ends_a[STRETCH - 1 :: STRETCH], document_ends)
    starts = np.concatenate([[0], stops[:-1]])
    state = np.stack([np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right"), stops])
    cuts = []
    while state.shape[1]:
        a, b, stop = state
        end_a, end_b = ends_a[a], ends_b[b]
        cuts.append(state[:2, (end_a == end_b) & (end_a <= stop)] + 1)
        going = np.minimum(end_a, end_b) < stop
        state[0] += end_a <= end_b
        state[1] += end_b <= end_a
        if not going.all():
            state = state[:, going]
    found = np.sort(np.concatenate(cuts, axis=1), axis=1) if cuts else np.empty((2, 0), np.int64)
    return found[0], found[1]


def _group_links(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group, A id, B id and number of occurrences of the links of all groups; a link may come in several rows."""
    from_a, from_b = np.concatenate([[0], cuts_a[:-1]]), np.concatenate([[0], cuts_b[:-1]])
    n_b = cuts_b - from_b
    links = (cuts_a - from_a) * n_b
    large = np.flatnonzero(links > LARGE_GROUP)
    small = np.where(links > LARGE_GROUP, 0, links)
    group = np.repeat(np.arange(len(links)), small)
    nth = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    parts = [(group, ids_a[from_a[group] + nth // n_b[group]], ids_b[from_b[group] + nth % n_b[group]], np.ones(len(group), np.int64))]
    for g in large:
        a, times_a = np.unique(ids_a[from_a[g] : cuts_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[from_b[g] : cuts_b[g]], return_counts=True)
        parts.append((np.full(len(a) * len(b), g), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(times_a, times_b).ravel()))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> np.ndarray:
    """The ids of all groups as texts like ``12,7|9;`` in pieces, one per token, in order."""
    n_a, n_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
    texts = np.empty(len(ids_a) + len(ids_b), object)
    after_a, after_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    after_a[cuts_a - 1], after_b[cuts_b - 1] = 1, 1
    most = int(max(ids_a.max(), ids_b.max())) + 1
    written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object)
    texts[np.arange(len(ids_a)) + np.repeat(cuts_b - n_b, n_a)] = written[ids_a + most * after_a]
    texts[np.arange(len(ids_b)) + np.repeat(cuts_a, n_b)] = written[ids_b + 2 * most * after_b]
    return texts


def _align(texts: list[str | None], one: ByteTokens, other: PieceTokens) -> dict[str, Sequence]:
    """The columns of ``aligned`` but for doc_id and batch, for a batch of texts."""
    given = [t or "" for t in texts]
    encoded = [one.encode(given), other.encode(given)]
    for i, text in enumerate(given):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(t.tokens.__getitem__, ids[i])) != whole for t, ids in zip((one, other), encoded)):
            encoded[0][i] = encoded[1][i] = []
    n_a, n_b = (np.array([len(i) for i in ids]) for ids in encoded)
    ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
    del encoded
    ends_a, ends_b = (np.cumsum(np.array([len(t) for t in k.tokens])[ids]) for k, ids in ((one, ids_a), (other, ids_b)))
    last_a = np.cumsum(n_a)
    cuts_a, cuts_b = common_cuts(ends_a, ends_b, ends_a[last_a[n_a > 0] - 1])
    n_groups = np.diff(np.searchsorted(cuts_a, last_a, "right"), prepend=0)
    document = np.repeat(np.arange(len(texts)), n_groups)

    group, a, b, times = _group_links(ids_a, ids_b, cuts_a, cuts_b)
    link = a * len(other.tokens) + b
    distinct = np.unique(link)
    key = document[group] * len(distinct) + np.searchsorted(distinct, link)
    order = np.argsort(key, kind="stable")
    key, times = key[order], times[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    owner, number = np.divmod(key[first], max(len(distinct), 1))
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[bounds])

    written = _group_texts(ids_a, ids_b, cuts_a, cuts_b) if len(ids_a) else np.empty(0, object)
    last = np.cumsum(n_a + n_b)
    numbers, times = number.astype("<i4"), times.astype("<i8")
    none = [None] * (len(texts) - 1)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_groups,
        "n_links": n_links,
        "groups": ["".join(written[end - n : end])[:-1] for end, n in zip(last, n_a + n_b)],
        "link_numbers": [numbers[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])],
        "link_times": [times[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])],
        "batch_links": [distinct, *none],
        "batch_documents": [np.bincount(number, minlength=len(distinct)), *none],
    }


_ALIGNED = pa.schema(
    {
        "doc_id": pa.int64(), "batch": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
        "n_links": pa.int64(), "groups": pa.string(), "link_numbers": pa.binary(), "link_times": pa.binary(),
        "batch_links": pa.list_(pa.int64()), "batch_documents": pa.list_(pa.int64()),
    }
)


def aligned(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The alignment of each row of ``docs`` (doc_id, text).

    Columns: doc_id; the numbers of tokens, groups and links; ``groups``, the
    ids of the groups in order, like ``a1,a2|b1;a3|b2,b3``. The others serve
    ``with_link_counts``: which links of its batch a document holds, how often,
    and on one row of each batch, the batch's distinct links (A id times the
    size of B's vocabulary, plus B id) and in how many of its documents each is.
    """
    with open(byte_file, encoding="utf-8") as file:
        definition = file.read()
    with open(piece_file, "rb") as file:
        model = file.read()

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(definition, model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            ends = np.cumsum([len(t or "") for t in texts])
            at = 0
            while at < len(texts):
                before = ends[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(ends, before + BATCH_CHARACTERS, "right")))
                columns = {"doc_id": ids[at:to], "batch": np.full(to - at, number)} | _align(texts[at:to], *tokenizers)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in _ALIGNED], schema=_ALIGNED)
                at, number = to, number + 1

    schema = (
        "doc_id long, batch long, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "link_numbers binary, link_times binary, batch_links array<long>, batch_documents array<long>"
    )
    columns = F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    return docs.select(*columns).mapInArrow(align, schema)


def link_counts(alignments: DataFrame, size_b: int) -> DataFrame:
    """How many documents hold each link: link, documents, and whether no other link of its A id is in more (``best``)."""
    in_batches = alignments.select(F.explode(F.arrays_zip("batch_links", "batch_documents")).alias("l"))
    counts = in_batches.groupBy(F.col("l.batch_links").alias("link")).agg(F.sum("l.batch_documents").alias("documents"))
    counts = cut_lineage(counts.withColumn("a", F.expr(f"link div {size_b}")))
    # One row per A token at most.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("documents").alias("highest")))
    return counts.join(highest, "a").select("link", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def with_link_counts(alignments: DataFrame, piece_file: str) -> DataFrame:
    """``alignments`` with ``n_best``, how many of a document's links are their A id's most common one in the corpus,
    and ``count_sum``, the number of documents that hold a link, summed over its links."""
    size_b = len(sentencepiece.SentencePieceProcessor(model_file=piece_file))
    stored = cut_lineage(alignments)
    counts = link_counts(stored, size_b)
    numbered = stored.select(F.col("batch").alias("of"), F.posexplode("batch_links").alias("number", "link"))
    known = numbered.join(counts, "link").select("of", "number", "documents", "best")
    documents = stored.drop("batch_links", "batch_documents")
    kept = [f for f in documents.schema.fields if f.name not in ("batch", "link_numbers", "link_times")]

    def total(group: pa.Table, links: pa.Table) -> pa.Table:
        number = links.column("number").to_numpy()
        value = np.zeros((2, len(number)), np.int64)
        value[0, number], value[1, number] = links.column("best").to_numpy(), links.column("documents").to_numpy()
        packed = [b"".join(group.column(c).to_pylist()) for c in ("link_numbers", "link_times")]
        summed = np.cumsum(value[:, np.frombuffer(packed[0], "<i4")] * np.frombuffer(packed[1], "<i8"), axis=1)
        ends = np.cumsum([len(b) // 4 for b in group.column("link_numbers").to_pylist()])
        until = np.concatenate([np.zeros((2, 1), np.int64), summed], axis=1)[:, np.concatenate([[0], ends])]
        n_best, count_sum = np.diff(until, axis=1)
        own = group.select([f.name for f in kept])
        return own.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    schema = StructType([*kept, StructField("n_best", LongType()), StructField("count_sum", LongType())])
    return documents.groupBy("batch").cogroup(known.groupBy("of")).applyInArrow(total, schema)
