"""Divide a corpus into shards of nearly equal bytes while equal texts stay together.

Karmarkar-Karp differencing balances the groups of equal texts: every group
starts as a partial partition that has all its bytes in one shard. The two
partial partitions with the largest spread are combined again and again, the
fullest part of one with the emptiest part of the other.

Tasks combine blocks of groups, each into one partial partition. Only the
blocks' byte counts (one short row per shard and ``GROUPS_PER_BLOCK`` groups)
reach the driver, which combines them in the same way.

Null texts have no bytes and form one group; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.session import cut_lineage

GROUPS_PER_BLOCK = 50_000
#: Slots are numbered within at most so many buckets per shard.
MOST_BUCKETS = 4096
ROWS_PER_BUCKET = 2000


def balance(parts: Sequence[Sequence[int]]) -> list[list[int]]:
    """For partial partitions (sizes by part), the final part that each of their parts goes to."""
    if not parts:
        return []
    made = [list(p) for p in parts]
    joins: list[tuple[int, list[int], int, list[int]]] = []
    heap = [(min(p) - max(p), i) for i, p in enumerate(made)]
    heapq.heapify(heap)
    while len(heap) > 1:
        one, other = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        rising = sorted(range(len(made[one])), key=made[one].__getitem__)
        falling = sorted(range(len(made[other])), key=made[other].__getitem__, reverse=True)
        sizes = [made[one][a] + made[other][b] for a, b in zip(rising, falling)]
        joins.append((one, rising, other, falling))
        heapq.heappush(heap, (min(sizes) - max(sizes), len(made)))
        made.append(sizes)
    places = [list(range(len(parts[0])))] * len(made)
    for i, (one, rising, other, falling) in reversed(list(enumerate(joins, len(parts)))):
        for child, order in ((one, rising), (other, falling)):
            places[child] = [0] * len(order)
            for part, place in zip(order, places[i]):
                places[child][part] = place
    return places[: len(parts)]


def text_size(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, plus one for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def text_key(text: Column) -> Column:
    """What names a group of equal texts."""
    return F.xxhash64(text)


def shards_of_texts(docs: DataFrame, shards: int) -> DataFrame:
    """(text_key, shard) for every distinct text of ``docs``."""

    def blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= GROUPS_PER_BLOCK:
                yield placed(pd.concat(waiting))
                waiting = []
        if waiting:
            yield placed(pd.concat(waiting))

    def placed(groups: pd.DataFrame) -> pd.DataFrame:
        places = balance([[size] + [0] * (shards - 1) for size in groups["bytes"].tolist()])
        return groups.assign(block=groups["text_key"].iloc[0], part=[p[0] for p in places])

    groups = docs.groupBy(text_key(F.col("text")).alias("text_key")).agg(F.sum(text_size(F.col("text"))).alias("bytes"))
    parts = cut_lineage(groups.mapInPandas(blocks, "text_key long, bytes long, block long, part int"))
    sizes: dict[int, list[int]] = {}
    for row in parts.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).collect():
        sizes.setdefault(row.block, [0] * shards)[row.part] = row.bytes
    order = sorted(sizes)
    places = zip(order, balance([sizes[b] for b in order]))
    rows = [(block, part, shard) for block, to in places for part, shard in enumerate(to)]
    final = docs.sparkSession.createDataFrame(rows, "block long, part int, shard int")
    return cut_lineage(parts.join(final, ["block", "part"]).select("text_key", "shard"))


def with_shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard`` (0 to ``shards`` - 1); a column of that name is replaced."""
    keyed = docs.drop("shard").withColumn("_key", text_key(F.col("text")))
    found = shards_of_texts(docs, shards)
    return keyed.join(found, keyed["_key"] == found.text_key).drop("_key", "text_key")


def with_slot(rows: DataFrame) -> DataFrame:
    """Adds ``slot``, which numbers each shard's rows (doc_id, shard, ...) from 0 without gaps."""
    rows = cut_lineage(rows)
    buckets = min(MOST_BUCKETS, rows.count() // ROWS_PER_BUCKET + 1)
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    counts = dealt.groupBy("shard", "_bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(counts.select("shard", "_bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("doc_id")) - 1
    numbered = dealt.withColumn("_place", place).join(starts, ["shard", "_bucket"])
    return numbered.select(*rows.columns, (F.col("_start") + F.col("_place")).alias("slot"))
