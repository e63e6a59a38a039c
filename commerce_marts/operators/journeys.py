"""Which marketing channels win orders, judged over whole customer journeys.

A journey is a run of touches of one customer. An order ends it, and so does a
long pause. Seen as a walk from channel to channel, the journeys give the
probability that a customer ends up ordering. A channel's worth is the part of
it that would be lost if every step into the channel led nowhere.

Touches and orders meet within one day of one customer at a time. What lies
just before and after the day comes from one row per customer and day, so no
task sorts all events of a very active customer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CREDITS = "channel_category string, journeys bigint, removal_effect double, attributed_orders double"
_DAY = ("customer_id", "day")


def _events(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Touches and orders as (customer_id, day, event); events compare by time, a touch before an order of the same time."""
    touch = F.struct(F.col("touched_at").alias("at"), F.lit(False).alias("is_order"), "touch_id", "channel_category")
    order = F.struct(
        F.col("created_at").alias("at"),
        F.lit(True).alias("is_order"),
        F.lit(None).cast(touches.schema["touch_id"].dataType).alias("touch_id"),
        F.lit(None).cast("string").alias("channel_category"),
    )
    followed = orders.where(F.col("created_at").isNotNull()).join(touches.select("customer_id").distinct(), "customer_id", "left_semi")
    events = touches.select("customer_id", touch.alias("event")).unionByName(followed.select("customer_id", order.alias("event")))
    return events.distinct().select("customer_id", F.to_date("event.at").alias("day"), "event")


def journey_touches(touches: DataFrame, orders: DataFrame, hours: int = 720) -> DataFrame:
    """Every touch with its neighbours in the customer's journey.

    ``touches`` has customer_id, touch_id, touched_at and channel_category, none
    of them NULL; repeated rows count once. ``orders`` has customer_id and
    created_at. A journey ends at an order or before a pause of more than
    ``hours``; an order wins it if placed at most ``hours`` after its last touch.

    Returns customer_id, day, event, previous_channel and next_channel (NULL at
    either end of the journey) and wins_order.
    """
    events = _events(touches, orders)
    days = events.groupBy(*_DAY).agg(F.min("event").alias("first"), F.max("event").alias("last"))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    days = days.select(*_DAY, F.array(F.lag("last").over(by_day), F.lead("first").over(by_day)).alias("around"))
    around = days.select(*_DAY, F.explode("around").alias("event")).where(F.col("event").isNotNull())
    seen = events.withColumn("within", F.lit(True)).unionByName(around.withColumn("within", F.lit(False)))
    by_time = Window.partitionBy(*_DAY).orderBy("event")
    seen = seen.withColumn("before", F.lag("event").over(by_time)).withColumn("after", F.lead("event").over(by_time))

    def close(earlier: Column, later: Column) -> Column:
        return later["at"] <= earlier["at"] + F.make_dt_interval(hours=F.lit(hours))

    event, before, after = F.col("event"), F.col("before"), F.col("after")
    return seen.where(F.col("within") & ~event["is_order"]).select(
        *_DAY,
        "event",
        F.when(~before["is_order"] & close(before, event), before["channel_category"]).alias("previous_channel"),
        F.when(~after["is_order"] & close(event, after), after["channel_category"]).alias("next_channel"),
        F.coalesce(after["is_order"] & close(event, after), F.lit(False)).alias("wins_order"),
    )


def journeys_per_channel(steps: DataFrame) -> DataFrame:
    """channel_category and the number of journeys that touch it, from ``journey_touches``."""
    start = F.when(F.col("previous_channel").isNull(), F.struct("event.at", "event.touch_id"))
    so_far = Window.partitionBy(*_DAY).orderBy("event")
    channels = steps.select(*_DAY, F.max(start).over(so_far).alias("journey"), F.col("event.channel_category").alias("channel_category")).distinct()
    # Touches before the day's first start belong to the journey that an earlier day began last.
    continued = F.collect_set(F.when(F.col("journey").isNull(), F.col("channel_category"))).alias("continued")
    days = channels.groupBy(*_DAY).agg(F.max("journey").alias("latest"), continued)
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("journey", F.max("latest").over(earlier))
    resumed = days.select("customer_id", "journey", F.explode("continued").alias("channel_category"))
    begun = channels.where(F.col("journey").isNotNull()).select("customer_id", "journey", "channel_category")
    return begun.unionByName(resumed).distinct().groupBy("channel_category").agg(F.count(F.lit(1)).alias("journeys"))


def removal_effects(steps: dict[tuple[str | None, str | None, bool], int]) -> dict[str, float | None]:
    """For each channel the share of won journeys that is lost without it; None if no journey is won.

    ``steps`` counts the steps (from channel, to channel, wins order). The
    first is None at the start of a journey, the second at its end.
    """
    channels = sorted({source for source, _, _ in steps if source is not None})
    place = {channel: i for i, channel in enumerate(channels)} | {None: len(channels)}
    moves, wins = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for (source, target, won), count in steps.items():
        leaving[place[source]] += count
        if target is not None:
            moves[place[source], place[target]] += count
        elif won:
            wins[place[source]] += count
    if not wins.any():
        return dict.fromkeys(channels)
    moves, wins = moves / leaving[:, None], wins / leaving

    def chance(without: str | None = None) -> float:
        kept = moves.copy()
        kept[:, place[without]] = 0  # nothing leads to the start, so None removes no step
        return float(np.linalg.solve(np.eye(len(place)) - kept, wins)[-1])

    return {channel: 1 - chance(channel) / chance() for channel in channels}


def channel_credits(steps: DataFrame) -> DataFrame:
    """Journeys, removal effect and attributed orders per channel, from ``journey_touches``.

    The won journeys are shared out in proportion to the removal effects. The
    driver reads one row per pair of channels and one per channel.
    """
    channel = F.col("event.channel_category")
    none = F.lit(None).cast("string")
    step = lambda source, target, won: F.struct(source.alias("source"), target.alias("target"), won.alias("won"))
    begins = F.when(F.col("previous_channel").isNull(), step(none, channel, F.lit(False)))
    taken = steps.select(F.explode(F.array(begins, step(channel, F.col("next_channel"), F.col("wins_order")))).alias("step"))
    counted = taken.where(F.col("step").isNotNull()).groupBy("step.source", "step.target", "step.won").count().collect()
    counts = {(r.source, r.target, r.won): r["count"] for r in counted}
    effects = removal_effects(counts)
    won = sum(count for (_, _, is_won), count in counts.items() if is_won)
    total = sum(effect or 0.0 for effect in effects.values())
    rows = [
        (r.channel_category, r.journeys, effects[r.channel_category], won * effects[r.channel_category] / total if won else None)
        for r in journeys_per_channel(steps).collect()
    ]
    return steps.sparkSession.createDataFrame(rows, CREDITS)
