"""Near-duplicate groups against brute force over all pairs. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from commerce_marts.llm import near_duplicates as nd


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, like):
    sets = {i: _shingles(t, like.words) for i, t in rows}
    label = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= like.percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def _corpus(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for length in (3, 8, 40, 90, 150, 600):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["a b", "A  b", "a b c", "", "  \n", None, "one", "One", "same words here again " * 3000]
    texts += [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(20)]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("like, together", [(nd.Similarity(3, 85), 2), (nd.Similarity(), nd.ASKING_TOGETHER)])
def test_groups_match_brute_force(spark, monkeypatch, like, together):
    monkeypatch.setattr(nd, "ASKING_TOGETHER", together)
    rows = _corpus(like.percent)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicate_groups(docs, like).collect()}
    assert got == _expected(rows, like)
    stays = {r.doc_id for r in nd.drop_near_duplicates(docs, like).collect()}
    assert stays == {i for i, v in got.items() if v[2]}


def test_empty_table_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicate_groups(empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in nd.drop_near_duplicates(docs).collect()) == [0, 2, 2]


def test_sketches_of_long_documents_at_the_limit_agree():
    rng = np.random.default_rng(9)
    like, size, missed = nd.Similarity(), 22_500, 0
    shared = size * 8 // 9  # of ten ninths of the size, which is 80 percent
    most = nd._most_bits(np.array([size]), like)[0]
    for _ in range(1000):
        hashes = rng.integers(0, 1 << 64, 2 * size - shared, np.uint64)
        one, other = nd._odd_sketches([np.sort(hashes[:size]), np.sort(hashes[size - shared :])])
        missed += int(np.bitwise_count((one ^ other).view(np.uint64)).sum()) > most
    assert missed <= 1
    assert most < 950  # sketches of unrelated documents differ in about 1024 bits


def test_remaining_pairs_are_those_of_different_components(spark):
    rng = np.random.default_rng(4)
    like, base = nd.Similarity(), rng.integers(0, 1 << 64, 300, np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) > 0.06], rng.integers(0, 1 << 64, 15, np.uint64)])) for _ in range(40)]
    sketches, bits = nd._odd_sketches(sets), nd._most_bits(np.array([len(s) for s in sets]), like)
    component = [i // 2 for i in range(40)]
    members = spark.createDataFrame([(b, i, component[i], 0) for b in (1, 2) for i in range(40)], "bucket long, id long, component long, largest long")
    table = spark.createDataFrame([(i, sketches[i].tolist(), int(bits[i])) for i in range(40)], "id long, sketch array<long>, most_bits int")
    got = {(r.a, r.b) for r in nd._remaining_pairs(members, table).collect()}
    differ = np.bitwise_count(sketches.view(np.uint64)[:, None] ^ sketches.view(np.uint64)[None]).sum(axis=2)
    expected = {(a, b) for a in range(40) for b in range(a + 1, 40) if a // 2 != b // 2 and differ[a, b] <= max(bits[a], bits[b])}
    assert got == expected and got


def test_near_copies_are_grouped_in_few_jobs(spark):
    like = nd.Similarity(3, 85)
    rows = _corpus(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    context = spark.sparkContext
    context.setJobGroup("near copies", "groups of near copies")
    try:
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicate_groups(docs, like).collect()}
        jobs = len(context.statusTracker().getJobIdsForGroup("near copies"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert got == _expected(rows, like)
    assert jobs <= 70
