"""Global quantile groups without a sort and without a single-partition window.

``ntile`` over an unpartitioned window moves every row into one task. Here only
the rows at which the groups start are looked for, all at once: one pass
counts the rows in each of some thousand ranges of the sort key, the next pass
divides the ranges in which a group starts, and so on until each start is
known. Equal keys are told apart by the second key in the same way. A last
pass without a shuffle compares each row with the starts.

A pass hands on ``RANGES`` counts at most for each group start, however many
rows there are, and the number of passes depends on the width of the keys only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commerce_marts.session import cut_lineage

#: Ranges that a pass divides a range of keys into.
RANGES = 1024
#: Stands for NULL, below every key.
LOWEST = -(1 << 61)


@dataclass(frozen=True)
class SortKey:
    """One component of a ranking order: a column of whole numbers or decimals that fit a long without their point."""

    column: str
    ascending: bool = True

    def place(self, df: DataFrame) -> Column:
        """The value as a long that rises along the order; NULL comes first ascending and last descending."""
        kind = df.schema[self.column].dataType
        scale = kind.scale if isinstance(kind, T.DecimalType) else 0
        value = F.coalesce((F.col(self.column) * 10**scale).cast("long"), F.lit(LOWEST))
        return value if self.ascending else -value


@dataclass(frozen=True)
class _Range:
    """Rows of one order whose key lies from ``low`` to ``high``; ``before`` rows precede them.

    The key is the first one, or the second one among the rows whose first key is ``tied``.
    """

    order: int
    low: int
    high: int
    before: int = 0
    tied: int | None = None

    def part(self) -> Column:
        """The number of the part a row falls into, NULL outside the range."""
        first, key = f"first_{self.order}", f"first_{self.order}" if self.tied is None else f"second_{self.order}"
        inside = F.col(key).between(self.low, self.high)
        if self.tied is not None:
            inside &= F.col(first) == self.tied
        width = (self.high - self.low) // RANGES + 1
        return F.when(inside, F.expr(f"({key} - ({self.low})) div {width}"))


def _counted(rows: DataFrame, ranges: list[_Range]) -> dict[_Range, list]:
    """For each range its non-empty parts in order: rows, and the lowest and highest keys."""
    parts = [
        F.when(r.part().isNotNull(), F.struct(F.lit(i).alias("range"), r.part().alias("part"),
                                              F.col(f"first_{r.order}").alias("first"), F.col(f"second_{r.order}").alias("second")))
        for i, r in enumerate(ranges)
    ]
    counts = (
        rows.select(F.explode(F.array_compact(F.array(*parts))).alias("p"))
        .groupBy("p.range", "p.part")
        .agg(F.count(F.lit(1)).alias("rows"), *(f(f"p.{c}").alias(f"{f.__name__}_{c}") for c in ("first", "second") for f in (F.min, F.max)))
    )
    found: dict[_Range, list] = {r: [] for r in ranges}
    for row in sorted(counts.collect(), key=lambda c: (c["range"], c["part"])):
        found[ranges[row["range"]]].append(row)
    return found


def _start(span: _Range, parts: list, position: int, tolerated: int) -> tuple[int, int] | _Range:
    """The keys at which the row at ``position`` is found, or the smaller range that holds it."""
    before = span.before
    for part in parts:
        if position < before + part.rows:
            break
        before += part.rows
    known = position == before or part.rows <= tolerated
    if span.tied is not None:
        if known or part.min_second == part.max_second:
            return span.tied, part.min_second
        return _Range(span.order, part.min_second, part.max_second, before, span.tied)
    if known:
        return part.min_first, -(1 << 62)
    if part.min_first == part.max_first:
        return _Range(span.order, part.min_second, part.max_second, before, part.min_first)
    return _Range(span.order, part.min_first, part.max_first, before)


def ntiles(df: DataFrame, specs: Sequence[tuple[str, tuple[SortKey, SortKey]]], k: int, tolerance: float = 0.0) -> DataFrame:
    """Add one ``ntile(k)`` column per (name, order) in ``specs``, computed over all rows.

    The two keys of an order must tell all rows apart. With a ``tolerance``, a
    group may start up to that share of all rows early, which saves passes.
    The input is stored once first, as every pass reads it.
    """
    stored = cut_lineage(df)
    keys = [
        key.place(df).alias(f"{name}_{i}") for i, (_, order) in enumerate(specs) for name, key in zip(("first", "second"), order)
    ]
    rows = stored.select(*keys)
    ends = [f(f"first_{i}") for i in range(len(specs)) for f in (F.min, F.max)]
    n, *ends = rows.agg(F.count(F.lit(1)), *ends).first()
    positions = [g * (n // k) + min(g, n % k) for g in range(1, min(n, k))]
    starts: dict[tuple[int, int], tuple[int, int] | _Range] = {
        (i, p): _Range(i, ends[2 * i], ends[2 * i + 1]) for i in range(len(specs)) for p in positions
    }
    while unknown := {at: span for at, span in starts.items() if isinstance(span, _Range)}:
        parts = _counted(rows, list(dict.fromkeys(unknown.values())))
        starts |= {at: _start(span, parts[span], at[1], int(tolerance * n)) for at, span in unknown.items()}

    def group(i: int, order: tuple[SortKey, SortKey]) -> Column:
        first, second = (key.place(df) for key in order)
        reached = [(first > a) | ((first == a) & (second >= b)) for a, b in (starts[i, p] for p in positions)]
        return sum((r.cast("int") for r in reached), F.lit(1))

    return stored.select("*", *(group(i, order).alias(name) for i, (name, order) in enumerate(specs)))
