"""Near-duplicate vectors of one label, by product quantisation.

Two vectors are linked when their cosine reaches a limit, which for unit
vectors is a largest distance.

1. Equal vectors form one class.
2. Centres of coarse lists and codes for the residuals' subspaces are fitted
   on a bounded sample. Every vector is then stored in the list of its nearest
   centre with one code per subspace and the exact distance to what the codes
   stand for.
3. A vector probes every list that may hold a neighbour. Two vectors of
   different lists lie on either side of the plane between the two centres, so
   one of them is no further from it than half their distance. Lists whose
   plane is further away are skipped without loss.
4. In a list, distances to all members are sums of table entries, one table
   per subspace (asymmetric distances). A member whose sum, lessened by its
   own coding error, lies within the largest distance is a candidate.
5. Candidates are decided by their cosine in double precision.

Lists are dealt out in blocks of bounded size; the vectors that probe a block
pass by in batches. Vectors without label, null or zero ones and those with
null or non-finite components are linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.operators.components import connected_components
from commerce_marts.session import cut_lineage

#: Vectors to fit centres and codes on at most; the choice is by a hash of the vectors.
MOST_SAMPLED = 20_000
VECTORS_PER_LIST = 500
MOST_LISTS = 1024
SUBSPACES = 8
CODES = 64
MEMBERS_PER_BLOCK = 2000


def _kmeans(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(1).choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


@dataclass(frozen=True)
class Quantiser:
    centres: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, units: np.ndarray, lists: int) -> Quantiser:
        centres = _kmeans(units, lists)
        residuals = units - centres[_distances(units, centres).argmin(1)]
        codebooks = [_kmeans(part, CODES) for part in np.array_split(residuals, min(SUBSPACES, units.shape[1]), axis=1)]
        return cls(centres, codebooks)

    def encode(self, units: np.ndarray, centre: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of a list's members and their distances to what the codes stand for."""
        parts = np.array_split(units - self.centres[centre], len(self.codebooks), axis=1)
        apart = [_distances(part, book) for part, book in zip(parts, self.codebooks)]
        return np.column_stack([a.argmin(1) for a in apart]), np.sqrt(sum(a.min(1) for a in apart))

    def distances(self, units: np.ndarray, centre: int, codes: np.ndarray) -> np.ndarray:
        """Distances from each unit vector to each coded member, from one table per subspace."""
        parts = np.array_split(units - self.centres[centre], len(self.codebooks), axis=1)
        total = np.zeros((len(units), len(codes)))
        for i, (part, book) in enumerate(zip(parts, self.codebooks)):
            total += _distances(part, book)[:, codes[:, i]]
        return np.sqrt(total)

    def probes(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for each list to search for what lies within ``reach`` of a vector.

        Of two such vectors, at least one probes the other's list.
        """
        to_centres = _distances(units, self.centres)
        nearest = to_centres.argmin(1)
        between = np.sqrt(_distances(self.centres, self.centres))[nearest]
        beyond = to_centres - to_centres[np.arange(len(units)), nearest][:, None]
        return np.nonzero(beyond <= between * reach + 1e-9)


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of a list column in double precision, and scaled to length 1."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    return vectors, vectors / np.sqrt((vectors**2).sum(1))[:, None]


def _links(classes: DataFrame, quantiser: Quantiser, cosine: float) -> DataFrame:
    """(id, other), the smaller id first, for each pair of classes with equal labels and cosine ``cosine`` or more."""
    reach = math.sqrt(2 - 2 * cosine) + 1e-9

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, units = _units(batch.column("vector"))
                own = _distances(units, quantiser.centres).argmin(1)
                vector, centre = quantiser.probes(units, reach)
                rows = pa.array(np.concatenate([np.arange(len(units)), vector]))
                lists, probing = np.concatenate([own, centre]), np.arange(len(rows)) >= len(units)
                yield pa.RecordBatch.from_arrays([batch.column("id").take(rows), pa.array(lists, pa.int32()), pa.array(probing)], ["id", "list", "probing"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members = None, []
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("label", "list", "block", "probing"))))
            begins = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            for begin, end in zip(begins, [*begins[1:], len(keys)]):
                part, (*key, probing) = batch.slice(begin, end - begin), keys[begin]
                ids, (vectors, units) = part.column("id").to_numpy(), _units(part.column("vector"))
                if key != block:
                    block, members = key, []
                if not probing:
                    members.append((ids, vectors, *quantiser.encode(units, key[1])))
                    continue
                for held, others, codes, errors in members:
                    for at in range(0, len(ids), 500):
                        near = quantiser.distances(units[at : at + 500], key[1], codes) <= reach + errors
                        one, other = np.nonzero(near & (ids[at : at + 500, None] != held))
                        a, b = vectors[at + one], others[other]
                        close = (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1))) >= cosine
                        ends = ids[at + one[close]], held[other[close]]
                        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["id", "other"])

    placed = cut_lineage(classes.select("id", "vector").mapInArrow(place, "id long, list int, probing boolean"))
    labelled = placed.join(classes.select("id", "label", "vector"), "id")
    sizes = placed.where(~F.col("probing")).join(classes.select("id", "label"), "id").groupBy("label", "list").agg(F.count(F.lit(1)).alias("n"))
    blocks = cut_lineage(sizes.select("label", "list", F.ceil(F.col("n") / MEMBERS_PER_BLOCK).alias("blocks")))
    dealt = labelled.join(blocks, ["label", "list"]).withColumn(
        "block",
        F.explode(
            F.when(F.col("probing"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), F.col("blocks"))))
        ),
    )
    key = ["label", "list", "block"]
    groups = dealt.repartition(*key).sortWithinPartitions(*key, "probing").select(*key, "probing", "id", "vector")
    return groups.mapInArrow(search, "id long, other long").distinct()


def linked_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable over links, the vector's own included, and
    ``kept`` marks the vector that bears it. All vectors have one length. Rows
    that repeat a vector count as further vectors.
    """
    usable = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    usable &= F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("print_a", F.when(F.col("usable"), F.xxhash64("label", "vector")))
    rows = rows.withColumn("print_b", F.when(F.col("usable"), F.xxhash64("vector", "label")))
    classes = cut_lineage(
        rows.where("usable").groupBy("print_a", "print_b")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n"), F.any_value("label").alias("label"), F.any_value("vector").alias("vector"))
    )
    found = classes.select(F.col("id").alias("v"), F.lit(0).cast("long").alias("others"), F.col("id").alias("component"))
    count = classes.count()
    if count:
        sample = classes.orderBy(F.xxhash64("print_a"), "id").limit(MOST_SAMPLED).select("vector").toArrow()
        lists = max(1, min(MOST_LISTS, count // VECTORS_PER_LIST))
        quantiser = Quantiser.fit(_units(sample["vector"].combine_chunks())[1], lists)
        links = cut_lineage(_links(classes, quantiser, cosine))
        both = links.unionAll(links.select("other", "id"))
        others = both.join(classes.select(F.col("id").alias("other"), "n"), "other").groupBy("id").agg(F.sum("n").alias("others"))
        components = connected_components(links.toDF("src", "dst"))
        found = cut_lineage(components.join(others, components.v == others.id).select("v", "others", "component"))
    summed = cut_lineage(
        classes.join(found, classes.id == found.v, "left")
        .select("print_a", "print_b", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "vec_id")
    return (
        rows.select("vec_id", "print_a", "print_b").join(summed, ["print_a", "print_b"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
    )
