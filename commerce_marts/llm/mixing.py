"""Mix sources to target weights by repeating documents.

Every source gets a target in words. A source is repeated at the rate target
over size: each of its documents is emitted floor(rate) times, and once more
with a probability equal to the rate's fraction. That last copy is decided by
a hash of the document id and a seed, so reruns agree and no text is shuffled.
Of a few seeds, each source uses the one that comes nearest to its target.

Only built-in column functions are used. Documents without source form a
source of their own; null and empty texts have no words and follow their
source's rate. Rows that repeat a document id are treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_marts.session import cut_lineage

SEEDS = 32


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float], growth: float, most: float) -> DataFrame:
    """Adds ``target`` (words) to ``totals`` (source, source_size): one row per source.

    Sources in code point order, null last, take the weights in turn and share
    ``growth`` times all words by them. No target exceeds ``most`` times its
    source; what is cut off is shared among the others by weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.lit([float(w) for w in weights])[turn % len(weights)])
    weighted = weighted.withColumn("limit", most * F.col("source_size"))
    # Sources reach their limits in the order of limit over weight. `level` is what the weight unit gets
    # when all earlier ones are held at their limits.
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    left = lambda c, total: total - F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = left("limit", growth * F.sum("source_size").over(everything)) / left("weight", F.sum("weight").over(everything))
    levels = weighted.withColumn("level", level).withColumn("held", F.col("limit") <= F.col("level") * F.col("weight"))
    reached = F.max(F.when(~F.col("held"), F.col("level"))).over(everything)
    target = F.when(F.col("held"), F.col("limit")).otherwise(reached * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def _extra_copy(doc_id: Column, seed: Column, fraction: Column) -> Column:
    return (F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 53)) / float(1 << 53) < fraction).cast("long")


def mixing_rates(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), growth: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Per source of ``sized`` (doc_id, source, size): source_size, target, whole, fraction and seed of its rate."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = source_targets(totals, weights, growth, most).select(
        "source", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction")
    )
    rates = cut_lineage(rates.withColumnRenamed("source", "of"))
    extras = [F.sum(F.col("size") * _extra_copy(F.col("doc_id"), F.lit(i), F.col("fraction"))) for i in range(SEEDS)]
    taken = sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).groupBy("of").agg(F.array(*extras).alias("extras"))
    joined = rates.join(taken.withColumnRenamed("of", "also"), F.col("of").eqNullSafe(F.col("also")))
    wanted = F.col("target") - F.col("whole") * F.col("source_size")
    misses = F.transform("extras", lambda extra, i: F.struct(F.abs(extra - wanted).alias("miss"), i.alias("seed")))
    return cut_lineage(joined.select("of", "source_size", "target", "whole", "fraction", F.array_min(misses).seed.alias("seed")))


def with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds to rows (doc_id, source, ...) their source's rate columns and ``copies``, how often the mix takes them."""
    copies = F.col("whole") + _extra_copy(F.col("doc_id"), F.col("seed"), F.col("fraction"))
    return rows.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)


def sized_documents(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))


def mix_sources(docs: DataFrame, **targets) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; ``targets`` as for ``mixing_rates``."""
    rates = mixing_rates(sized_documents(docs), **targets)
    copies = with_copies(docs.select("doc_id", "source", F.struct(*docs.columns).alias("doc")), rates)
    return copies.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
