"""Links and components against brute force over all pairs."""

from __future__ import annotations

import numpy as np

from commerce_marts.llm import vector_neighbours as v


def _expected(rows, cosine):
    def usable(x, label):
        return label is not None and x is not None and None not in x and np.isfinite(x).all() and np.any(np.array(x) != 0)

    ids = [r[0] for r in rows]
    held = [i for i, r in enumerate(rows) if usable(r[1], r[2])]
    links = {i: set() for i in range(len(rows))}
    for i in held:
        for j in held:
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if i != j and rows[i][2] == rows[j][2] and a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= cosine:
                links[i].add(j)
    label = list(ids)
    for _ in rows:
        label = [min([label[i], *(label[j] for j in links[i])]) for i in range(len(rows))]
    return {ids[i]: (len(links[i]), label[i], label[i] == ids[i]) for i in range(len(rows))}


def test_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(v, "VECTORS_PER_LIST", 20)
    monkeypatch.setattr(v, "MEMBERS_PER_BLOCK", 15)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(25, 16))
    vectors = [(centres[rng.integers(25)] * rng.uniform(0.5, 2) + rng.normal(size=16) * rng.choice([0.05, 0.25, 0.4])) for _ in range(280)]
    vectors += [vectors[3]] * 30
    rows = [(1000 - i, [float(x) for x in vector], int(rng.integers(2))) for i, vector in enumerate(vectors)]
    rows += [(1, None, 1), (2, [0.0] * 16, 1), (3, [float("nan")] * 16, 1), (4, [None] * 16, 1), (5, rows[0][1], None), (6, [float("inf")] + [1.0] * 15, 0)]
    table = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in v.linked_vectors(table).collect()}
    assert got == _expected(rows, 0.93)
    assert v.linked_vectors(table.limit(0)).count() == 0


def test_neighbours_along_an_arc_are_probed():
    rng = np.random.default_rng(5)
    angles = np.radians(21 * np.repeat(np.arange(17), 40))
    arc = rng.normal(size=(len(angles), 64)) * 1e-4
    arc[:, 0] += np.cos(angles)
    arc[:, 1] += np.sin(angles)
    scattered = rng.normal(size=(3000, 64))
    units = np.concatenate([arc, scattered])
    units /= np.sqrt((units**2).sum(1))[:, None]
    quantiser = v.Quantiser.fit(units, 60)
    own = v._distances(units, quantiser.centres).argmin(1)
    probed = np.zeros((len(units), len(quantiser.centres)), bool)
    probed[quantiser.probes(units, np.sqrt(2 - 2 * 0.93) + 1e-9)] = True
    one, other = np.nonzero(units @ units.T >= 0.93)
    assert (own[one] != own[other]).any()
    assert (probed[one, own[other]] | probed[other, own[one]]).all()
