"""Shards have near-equal bytes, keep equal texts together and number their rows without gaps."""

from __future__ import annotations

import random

from commerce_marts.llm import sharding


def test_differencing_balances_and_places_every_part():
    rng = random.Random(1)
    sizes = [rng.randint(1, 5000) for _ in range(500)]
    places = sharding.balance([[s, 0, 0] for s in sizes])
    totals = [sum(s for s, p in zip(sizes, places) if p[0] == shard) for shard in range(3)]
    assert max(totals) - min(totals) <= 2 and all(sorted(p) == [0, 1, 2] for p in places)
    assert sharding.balance([]) == [] and sharding.balance([[5, 1]]) == [[0, 1]]


def test_documents_in_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "GROUPS_PER_BLOCK", 40)
    rng = random.Random(2)
    texts = ["é" * rng.randint(0, 90) + str(i % 150) for i in range(300)] + [None, None, "", "long " * 50]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = sharding.with_slot(sharding.with_shard(docs, 4)).collect()
    assert len(rows) == len(texts)
    size = {s: sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == s) for s in range(4)}
    assert max(size.values()) - min(size.values()) <= 20
    assert len({(r.text, r.shard) for r in rows}) == len(set(texts))
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))
    assert sharding.with_slot(sharding.with_shard(docs.limit(0))).count() == 0
