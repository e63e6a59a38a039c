"""Connected components of a link table of any size and shape.

Links are kept as (vertex, smaller vertex) rows and rewired in alternating
steps until every component is a star around its smallest vertex:

* large step: every vertex hands its larger neighbours to its smallest
  neighbour;
* small step: every vertex hands itself and its smaller neighbours to the
  smallest of them.

The number of rounds grows with the logarithm of the longest chain, so there
is no cap on it. Each step is one map-side combined aggregation and one join of
two stored tables, whose hot vertices adaptive execution can split. Repeated
links do no harm: neither step makes more links than it gets, and the small
step keeps one of each vertex's links to its smallest neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.session import cut_lineage, release


def _neighbours(links: DataFrame) -> DataFrame:
    """Every vertex ``v`` with its smallest and its largest neighbour."""
    both = links.unionAll(links.select("smaller", "vertex")).toDF("v", "neighbour")
    return cut_lineage(both.groupBy("v").agg(F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest")))


def _is_stars(neighbours: DataFrame) -> bool:
    """True when every vertex is either a centre, smaller than all its neighbours, or has one neighbour only."""
    return neighbours.where((F.col("lowest") < F.col("v")) & (F.col("lowest") < F.col("highest"))).isEmpty()


def _large_step(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    met = links.join(neighbours, links.smaller == neighbours.v)
    return cut_lineage(met.select("vertex", F.least("lowest", "v").alias("smaller")))


def _small_step(links: DataFrame) -> DataFrame:
    lowest = cut_lineage(links.groupBy("vertex").agg(F.min("smaller").alias("lowest")))
    handed = links.join(lowest, "vertex").where(F.col("smaller") != F.col("lowest")).select("smaller", "lowest")
    rewired = cut_lineage(handed.unionAll(lowest).toDF("vertex", "smaller"))
    release(lowest)
    return rewired


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, component) for every vertex of ``edges`` (src, dst); a component is named by its smallest vertex.

    Links from a vertex to itself and links with a null end are ignored; an
    empty table gives an empty result. The result is read from a stored table.
    """
    links = cut_lineage(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("vertex"), F.least("src", "dst").alias("smaller"))
    )
    while not _is_stars(neighbours := _neighbours(links)):
        large = _large_step(links, neighbours)
        small = _small_step(large)
        release(links, neighbours, large)
        links = small
    release(links)
    return neighbours.select("v", F.least("lowest", "v").alias("component"))
