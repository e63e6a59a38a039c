"""Near-duplicate documents: MinHash bands propose, odd sketches pre-judge, full shingle sets decide.

A document is the set of its distinct word shingles. Two documents are linked
when their sets' intersection is at least a given share of their union.

1. One pass over the texts keeps a small signature per document: MinHash
   samples hashed in bands, one-permutation MinHash samples folded into a
   parity bitmap (an odd sketch), the set's size and its fingerprint.
2. Documents with equal sets form one class and go on as its smallest id, so
   copies cost nothing further.
3. Classes that share a band meet in a bucket. Every member is first paired
   with three members of the bucket only. Members that these links leave
   outside their bucket's largest component are then compared with all others
   in array blocks. So no link that joins two components is lost, but a bucket
   of near copies never yields all its pairs.
4. The population count of two sketches' XOR estimates how many samples
   differ. Pairs well beyond the allowed difference are dropped.
5. The other pairs are decided on the full sets of the whole texts. Texts
   meet in groups of one first document and a bounded share of its partners.

Documents without words, without text or without id are linked with nothing.
Rows that repeat a document id count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_marts.llm.word_hashes import mix, shingle_hashes, word_hashes
from commerce_marts.operators.components import connected_components
from commerce_marts.session import cut_lineage, release

#: An odd sketch folds the smallest hash of each of ``SKETCH_BINS`` hash ranges into ``SKETCH_BITS`` bits.
SKETCH_BINS = 4096
SKETCH_BITS = 2048
#: A first document's partners are dealt over so many groups at most, each with its own copy of the first text.
GROUPS_PER_LEADER = 1024
#: Flipping these bits of the ids puts them in another order, whose first member is one more partner for a bucket.
FLIPPED_BITS = 0x5555555555555555
#: Members of one bucket that a task compares with all others of the bucket at once.
ASKING_TOGETHER = 4096
#: Shingles that are sampled together; their hashes stay in a core's cache.
SAMPLED_TOGETHER = 1 << 15


def _filled(shingles: np.ndarray) -> np.ndarray:
    """Hash ranges that so many shingles are expected to fill."""
    return SKETCH_BINS * -np.expm1(-shingles / SKETCH_BINS)


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how surely such pairs are found."""

    words: int = 5
    percent: int = 80
    rows_per_band: int = 5
    missed: float = 1e-5

    @property
    def bands(self) -> int:
        """Bands needed so that a pair at the limit shares none with probability ``missed`` at most."""
        return math.ceil(math.log(self.missed) / math.log(1 - (self.percent / 100) ** self.rows_per_band))

    @property
    def samples(self) -> int:
        return self.bands * self.rows_per_band


def _most_bits(sizes: np.ndarray, like: Similarity) -> np.ndarray:
    """Bits in which the sketches of two sets of this size may differ when the sets are just similar enough.

    The sizes tell how many samples such sets hold apart from each other, and
    so how many bits differ on average; four standard deviations of the number
    of bits come on top. It varies with the number of samples apart and with
    how many of them meet in one bit.
    """
    share, sizes = like.percent / 100, np.maximum(sizes, 1)
    union = 2 * sizes / (1 + share)
    apart = 2 * _filled(sizes) - 2 * share * _filled(union)
    samples_vary = 4 * share * (1 - share) * _filled(union) * (1 - _filled(union) / union) + 1
    slope = np.exp(-4 * apart / SKETCH_BITS)
    variance = SKETCH_BITS / 4 * (1 - slope) + slope * (samples_vary - apart)
    most = SKETCH_BITS / 2 * -np.expm1(-2 / SKETCH_BITS * apart) + 4 * np.sqrt(variance)
    return np.ceil(most).astype(np.int32)


def _samples(sets: list[np.ndarray], count: int) -> np.ndarray:
    """MinHash samples of non-empty sets, one row per set."""
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64))
    factors, shifts = seeds[:count] | np.uint64(1), seeds[count:]
    lowest = np.empty((len(sets), count), np.uint64)
    at = 0
    while at < len(sets):
        to, size = at, 0
        while to < len(sets) and (to == at or size + len(sets[to]) <= SAMPLED_TOGETHER):
            size += len(sets[to])
            to += 1
        values = np.concatenate(sets[at:to])
        begins = np.cumsum([0, *map(len, sets[at : to - 1])])
        hashed = np.empty_like(values)
        for i in range(count):
            np.multiply(values, factors[i], out=hashed)
            np.add(hashed, shifts[i], out=hashed)
            lowest[at:to, i] = np.minimum.reduceat(hashed, begins)
        at = to
    return lowest


def _bands(samples: np.ndarray, bands: int) -> np.ndarray:
    grouped = samples.reshape(len(samples), bands, -1)
    total = np.broadcast_to(mix(np.arange(bands, dtype=np.uint64)), grouped.shape[:2])
    for i in range(grouped.shape[2]):
        total = mix(total ^ grouped[:, :, i])
    return total.view(np.int64)


def _odd_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Bitmaps of non-empty sorted sets in which the smallest hash of each hash range has flipped one bit."""
    flips = np.empty((len(sets), SKETCH_BITS), np.uint8)
    for i, values in enumerate(sets):
        ranges = values >> np.uint64(64 - SKETCH_BINS.bit_length() + 1)
        smallest = values[np.concatenate([[True], ranges[1:] != ranges[:-1]])]
        places = (mix(smallest) % np.uint64(SKETCH_BITS)).astype(np.int64)
        flips[i] = np.bincount(places, minlength=SKETCH_BITS) & 1
    return np.packbits(flips, axis=1).view(np.int64)


def _lists(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """A list column with one row of ``rows`` where ``present``, else an empty list."""
    offsets = np.concatenate([[0], np.cumsum(present * rows.shape[1])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, bounds = word_hashes(texts)
    return [np.unique(shingle_hashes(hashes[a:b], words)) for a, b in pairwise(bounds)]


def signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, the set's fingerprint (null if empty), bands, sketch, most_bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = _sets(batch.column("text"), like.words)
            sizes = np.array([len(s) for s in sets], np.int64)
            filled = [s for s in sets if len(s)]
            samples = _samples(filled, like.samples)
            prints = np.zeros((2, len(sets)), np.int64)
            for i, scrambled in enumerate((mix, lambda s: mix(~s))):
                prints[i, sizes > 0] = [int(scrambled(s).sum().view(np.int64)) for s in filled]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    *(pa.array(p, mask=sizes == 0) for p in prints),
                    _lists(_bands(samples, like.bands), sizes > 0),
                    _lists(_odd_sketches(filled), sizes > 0),
                    pa.array(_most_bits(sizes, like)),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "sketch", "most_bits"],
            )

    schema = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>, sketch array<long>, most_bits int"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(sign, schema)


@dataclass(frozen=True)
class _Sketched:
    """Members of a bucket with their component and sketch, as arrays."""

    ids: np.ndarray
    components: np.ndarray
    most_bits: np.ndarray
    sketches: np.ndarray

    @staticmethod
    def none() -> _Sketched:
        ids = np.empty(0, np.int64)
        return _Sketched(ids, ids, ids, np.empty((0, SKETCH_BITS // 64), np.uint64))

    @staticmethod
    def of(batch: pa.RecordBatch) -> _Sketched:
        sketches = batch.column("sketch").flatten().to_numpy().view(np.uint64).reshape(batch.num_rows, -1)
        return _Sketched(*(batch.column(c).to_numpy() for c in ("id", "component", "most_bits")), sketches)

    def rows(self, start: int, end: int) -> _Sketched:
        return _Sketched(*(column[start:end] for column in vars(self).values()))

    def joined(self, other: _Sketched) -> _Sketched:
        return _Sketched(*(np.concatenate(columns) for columns in zip(vars(self).values(), vars(other).values())))

    def agreeing(self, others: _Sketched) -> np.ndarray:
        """Ids (two rows) of all pairs with ``others`` in different components whose sketches agree."""
        found = [np.empty((2, 0), np.int64)]
        for i in range(len(others.ids) if len(self.ids) else 0):
            differ = np.bitwise_count(self.sketches ^ others.sketches[i]).sum(axis=1, dtype=np.int32)
            near = (differ <= np.maximum(self.most_bits, others.most_bits[i])) & (self.components != others.components[i])
            found.append(np.stack([self.ids[near], np.full(np.count_nonzero(near), others.ids[i])]))
        return np.concatenate(found, axis=1)


def _sketches_agree(one: str, other: str) -> Column:
    """Whether two sketched sets differ in no more bits than the larger one allows."""
    words = [F.bit_count(F.get(f"{one}.sketch", F.lit(i)).bitwiseXOR(F.get(f"{other}.sketch", F.lit(i)))) for i in range(SKETCH_BITS // 64)]
    return sum(words[1:], words[0]) <= F.greatest(f"{one}.most_bits", f"{other}.most_bits")


def _confirmed(texts: DataFrame, pairs: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: tuple[int, np.ndarray] = (-1, np.empty(0, np.uint64))
        for batch in batches:
            linked: list[tuple[int, int]] = []
            columns = (batch.column(c).to_pylist() for c in ("a", "b"))
            for a, b, own in zip(*columns, _sets(batch.column("text"), like.words)):
                if b is None:
                    first = (a, own)
                    continue
                shared = np.intersect1d(first[1], own, assume_unique=True).size
                if first[0] == a and 100 * shared >= like.percent * (len(first[1]) + len(own) - shared):
                    linked.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in linked], pa.int64()) for i in (0, 1)], ["a", "b"])

    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(GROUPS_PER_LEADER)))
    firsts = dealt.select(F.col("a").alias("id"), "a", F.lit(None).cast("long").alias("b"), "part").distinct()
    needed = dealt.select(F.col("b").alias("id"), "a", "b", "part").unionAll(firsts)
    groups = texts.join(needed, "id").repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return groups.select("a", "b", "text").mapInArrow(compare, "a long, b long")


def _agreeing(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose sketches agree."""
    one, other = sketches.alias("one"), sketches.alias("other")
    met = pairs.join(one, F.col("a") == F.col("one.id")).join(other, F.col("b") == F.col("other.id"))
    return met.where(_sketches_agree("one", "other")).select("a", "b")


def _open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with their own and the bucket's largest component."""
    named = cut_lineage(
        members.join(components, members.id == components.v, "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("component"))
    )
    sizes = named.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = cut_lineage(
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).component.alias("largest"), F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"))
        .where((F.col("parts") > 1) & (F.col("n") > 3))
        .select("bucket", "largest")
    )
    return cut_lineage(named.join(largest, "bucket"))


def _partner_pairs(members: DataFrame) -> DataFrame:
    """Each member (bucket, id, partners) with each of its bucket's partners."""
    met = members.select("id", F.explode("partners").alias("partner")).where(F.col("id") != F.col("partner"))
    return met.select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()


def _remaining_pairs(open_buckets: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of one bucket in different components whose sketches agree.

    Members outside the bucket's largest component ask; every member answers.
    The asking members of a large bucket are dealt over parts, and a part
    compares its bit matrix with the answering members as they stream by.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, asking = None, _Sketched.none()
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("bucket", "part")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            members, asks = _Sketched.of(batch), batch.column("asks").to_numpy(zero_copy_only=False)
            found = [np.empty((2, 0), np.int64)]
            for start, end in pairwise([*starts, batch.num_rows]):
                if group != (key := tuple(keys[:, start])):
                    group, asking = key, _Sketched.none()
                answers = start + int(np.count_nonzero(asks[start:end]))
                asking = asking.joined(members.rows(start, answers))
                found.append(asking.agreeing(members.rows(answers, end)))
            one, other = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, other)), pa.array(np.maximum(one, other))], ["a", "b"])

    outside = F.col("component") != F.col("largest")
    parts = open_buckets.groupBy("bucket").agg(F.ceil(F.count_if(outside) / ASKING_TOGETHER).cast("int").alias("parts"))
    members = open_buckets.join(cut_lineage(parts), "bucket").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    roles = F.array(F.struct(F.lit(True).alias("asks"), F.array("own").alias("parts")))
    answer = F.array(F.struct(F.lit(False).alias("asks"), F.sequence(F.lit(0), F.col("parts") - 1).alias("parts")))
    dealt = (
        members.select("bucket", "id", "component", F.explode(F.when(outside, F.concat(roles, answer)).otherwise(answer)).alias("role"))
        .select("bucket", "id", "component", "role.asks", F.explode("role.parts").alias("part"))
        .join(sketches.select("id", "sketch", "most_bits"), "id")
    )
    groups = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part", F.col("asks").desc())
    return groups.mapInArrow(compare, "a long, b long").distinct()


def _components(texts: DataFrame, members: DataFrame, sketches: DataFrame, like: Similarity) -> DataFrame:
    """(v, component) over the confirmed links among the members (bucket, id, partners) of shared buckets."""
    tried = cut_lineage(_agreeing(_partner_pairs(members), sketches))
    components = connected_components(_confirmed(texts, tried, like).toDF("src", "dst"))
    # Only then is every member outside its bucket's largest component compared with all others.
    pairs = cut_lineage(_remaining_pairs(_open_buckets(members, components), sketches).join(tried, ["a", "b"], "left_anti"))
    found = cut_lineage(_confirmed(texts, pairs, like))
    if found.isEmpty():
        return components
    # Each vertex's link to its component stands for all its links so far.
    return connected_components(components.unionAll(found).toDF("src", "dst"))


def near_duplicate_groups(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included; ``kept`` marks the document that bears it.
    """
    signed = cut_lineage(signatures(docs, like))
    named = signed.where(F.col("print_a").isNotNull() & F.col("doc_id").isNotNull())
    classes = cut_lineage(
        named.groupBy("print_a", "print_b").agg(
            F.min("doc_id").alias("id"),
            *(F.any_value(c).alias(c) for c in ("bands", "sketch", "most_bits")),
        )
    )
    sketches = classes.select("id", "bands", "sketch", "most_bits")
    in_buckets = classes.select("id", F.explode("bands").alias("bucket"))
    flipped = F.lit(FLIPPED_BITS)
    shared = cut_lineage(
        in_buckets.groupBy("bucket")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"), F.min(F.col("id").bitwiseXOR(flipped)).alias("other"))
        .where(F.col("first") < F.col("last"))
        .select("bucket", F.array("first", "last", F.col("other").bitwiseXOR(flipped)).alias("partners"))
    )
    members = cut_lineage(in_buckets.join(shared, "bucket"))
    # Texts are shuffled once, and only those that may have a partner are kept for the comparisons.
    candidates = members.select("id").distinct().hint("shuffle_hash")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = cut_lineage(texts.join(candidates, "id", "left_semi"))
    components = _components(texts, members, sketches, like)
    release(shared, members, texts)
    whole = cut_lineage(
        classes.join(components, classes.id == components.v, "left")
        .select("print_a", "print_b", F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return (
        signed.select("doc_id", "n_shingles", "print_a", "print_b")
        .join(whole, ["print_a", "print_b"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller id; rows without id stay."""
    dropped = near_duplicate_groups(docs, like).where(~F.col("kept")).select("doc_id").distinct().hint("shuffle_hash")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
