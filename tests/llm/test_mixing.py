"""Targets against repeated sharing, and mixes that come near them."""

from __future__ import annotations

import random

from commerce_marts.llm import mixing


def _targets(sizes, weights, growth, most):
    """Share out by weight again and again until no source is above its limit."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, held = growth * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in held]
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if shares[s] > most * sizes[s]]
        if not above:
            return held | shares
        held |= {s: most * sizes[s] for s in above}
        left -= sum(most * sizes[s] for s in above)


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    sources = ["b", "a", "É", "", None, "hot", "hot", "hot"]
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(sources), 1) for i in range(900)] + [(1000, None, "empty", 1), (1001, "x " * 3000, "hot", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    expected = _targets(sizes, (3, 1, 2), 1.5, 2.0)
    rates = {r.of: r for r in mixing.mixing_rates(mixing.sized_documents(docs)).collect()}
    assert all(abs(rates[s].target - t) < 1e-6 for s, t in expected.items())
    taken, copies = dict.fromkeys(sizes, 0), {}
    for r in mixing.mix_sources(docs).collect():
        taken[r.source] += len((r.text or "").split())
        copies[r.doc_id] = copies.get(r.doc_id, 0) + 1
    assert max(copies.values()) <= 2
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in expected.items())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
