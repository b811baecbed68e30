"""When zones are hot, and how trips flow between them.

Each analysis first counts events per zone and time slot inside the scanning tasks. What is
shuffled or ordered afterwards depends on the calendar, not on how many events a zone holds.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lit,
    median,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from embergrid.functions.clock import HOUR_SECONDS, epoch_seconds, from_epoch_seconds
from embergrid.grid import Period
from embergrid.operators.joins import lookup_join
from embergrid.operators.ordering import get_top_k_rows
from embergrid.operators.rectangle_index import RectangleIndex
from embergrid.operators.zones import hotness
from embergrid.sources.scratch import measured

_SLOTS_PER_WINDOW = 4


def count_pickups_per_slot(
    events: DataFrame, zones: RectangleIndex, **slots: Column
) -> DataFrame:
    """``pickups`` for each ``box_id`` and each value of the named expressions."""
    return (
        zones.join(
            events.select(
                "lon", "lat", *(slot.alias(name) for name, slot in slots.items())
            )
        )
        .groupBy("box_id", *slots)
        .agg(F.count("*").alias("pickups"))
    )


def compute_zone_flows(trips: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Trips and their mean duration from each ``origin`` zone to each ``destination`` zone.

    ``trips`` are events with ``dropoff_lon``, ``dropoff_lat`` and ``dropoff_ts``. A trip whose
    times are null or do not run forwards is counted, but left out of ``mean_seconds``.
    """
    start, end = col("ts"), col("dropoff_ts")
    seconds = when(end > start, (end - start).cast("long")).alias("seconds")
    timed = trips.select("lon", "lat", "dropoff_lon", "dropoff_lat", seconds)
    departed = zones.join(timed).withColumnRenamed("box_id", "origin_id")
    flows = (
        zones.join(departed, "dropoff_lon", "dropoff_lat")
        .groupBy("origin_id", "box_id")
        .agg(F.count("*").alias("trips"), avg("seconds").alias("mean_seconds"))
    )
    flows = zones.describe(flows, col("rectangle").alias("destination"))
    flows = flows.withColumnRenamed("origin_id", "box_id")
    flows = zones.describe(flows, col("rectangle").alias("origin"))
    return flows.select("origin", "destination", "trips", "mean_seconds")


def compute_weekly_profile(
    pickups: DataFrame, dropoffs: DataFrame, zones: RectangleIndex
) -> DataFrame:
    """Pickups, dropoffs and their balance per zone, ``weekday`` (Monday is 1) and ``hour``."""

    def timed(events: DataFrame, is_pickup: bool) -> DataFrame:
        weekday = (F.weekday("ts") + 1).alias("weekday")
        hour = F.hour("ts").alias("hour")
        return events.select(
            "lon", "lat", weekday, hour, lit(is_pickup).alias("is_pickup")
        )

    is_pickup = col("is_pickup")
    counts = (
        zones.join(timed(pickups, True).union(timed(dropoffs, False)))
        .groupBy("box_id", "weekday", "hour")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    balance = (col("dropoffs") - col("pickups")).alias("net_inflow")
    named = zones.describe(counts, "rectangle")
    return named.select("rectangle", "weekday", "hour", "pickups", "dropoffs", balance)


def get_top_zones_per_day(
    events: DataFrame, zones: RectangleIndex, k: int = 5
) -> DataFrame:
    """The ``k`` hottest zones of each calendar day. Ties go to the first text."""
    daily = count_pickups_per_slot(events, zones, day=col("ts").cast("date"))
    named = zones.describe(daily, "rectangle", "listed").select(
        "day", "rectangle", hotness()
    )
    ranked = get_top_k_rows(named, [desc("hotness"), col("rectangle")], k, by=["day"])
    return ranked.select("day", "rank", "rectangle", "hotness")


def compute_month_over_month(events: DataFrame, zones: RectangleIndex) -> DataFrame:
    """Each zone's hotness per month, beside that of the calendar month before and the growth."""
    monthly = count_pickups_per_slot(
        events, zones, month=trunc(col("ts").cast("date"), "month")
    )
    named = zones.describe(monthly, "rectangle", "listed").select(
        "rectangle", "month", hotness()
    )
    months = Window.partitionBy("rectangle").orderBy("month")
    follows = add_months(lag("month").over(months), 1) == col("month")
    previous = col("previous_hotness")
    return named.withColumn(
        "previous_hotness", when(follows, lag("hotness").over(months)).otherwise(0)
    ).withColumn("growth", try_divide(col("hotness") - previous, previous))


def find_peak_window(
    events: DataFrame, zones: RectangleIndex, seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Each zone's busiest ``seconds``, among the windows that start at one of its events.

    Counts per coarse slot bound every window from both sides, which rules out nearly all slots.
    Only the events around the remaining ones are shuffled by the second, a slot to a group.
    """
    slot_seconds = math.ceil(seconds / _SLOTS_PER_WINDOW)
    timed = events.select("lon", "lat", epoch_seconds(col("ts")).alias("second"))
    slot = floor(col("second") / slot_seconds)
    per_slot = count_pickups_per_slot(timed, zones, slot=slot)
    promising = measured(
        _find_candidate_slots(per_slot, whole_slots=seconds // slot_seconds)
    )
    per_second = (
        lookup_join(
            zones.join(timed.withColumn("slot", slot)), promising, ["box_id", "slot"]
        )
        .groupBy("box_id", "total", "start_slot", "second")
        .count()
    )

    def up_to(offset: int) -> Column:
        # A frame that only grows is summed incrementally; a sliding one is summed anew per row.
        frame = Window.partitionBy("box_id", "start_slot").orderBy("second")
        return F.sum("count").over(
            frame.rangeBetween(Window.unboundedPreceding, offset)
        )

    inside = up_to(seconds - 1) - up_to(0) + col("count")
    best = (
        per_second.withColumn("inside", inside)
        .filter(slot == col("start_slot"))
        .groupBy("box_id", "total")
        .agg(F.max(struct("inside", (-col("second")).alias("earliness"))).alias("peak"))
    )
    return zones.describe(best, "rectangle").select(
        "rectangle",
        from_epoch_seconds(-col("peak.earliness")).alias("peak_start"),
        col("peak.inside").alias("peak_pickups"),
        col("total").alias("pickups"),
    )


def _find_candidate_slots(per_slot: DataFrame, whole_slots: int) -> DataFrame:
    """Each ``start_slot`` where a zone's peak may begin, with every ``slot`` that it may reach."""
    zone = Window.partitionBy("box_id")

    def next_slots(count: int) -> Column:
        return F.sum("pickups").over(zone.orderBy("slot").rangeBetween(0, count - 1))

    bounds = {
        "at_least": next_slots(whole_slots),
        "at_most": next_slots(_SLOTS_PER_WINDOW + 1),
    }
    reached = explode(sequence("slot", col("slot") + _SLOTS_PER_WINDOW))
    return (
        per_slot.withColumns(bounds)
        .withColumns(
            {"bar": F.max("at_least").over(zone), "total": F.sum("pickups").over(zone)}
        )
        .filter(col("at_most") >= col("bar"))
        .select(
            "box_id", "total", col("slot").alias("start_slot"), reached.alias("slot")
        )
    )


def detect_daily_anomalies(
    events: DataFrame, zones: RectangleIndex, period: Period, spreads: float = 4.0
) -> DataFrame:
    """The days on which a zone is more than ``spreads`` spreads from its usual count.

    ``usual`` is the median over the period's days of the same weekday, days without pickups
    included. ``spread`` is the median absolute deviation from it, and is taken as 1 if smaller.
    """
    day = col("ts").cast("date")
    first = lit(period.first_day)
    last = lit(period.last_day)
    counted = count_pickups_per_slot(
        events.filter(day.between(first, last)), zones, day=day
    )
    calendar = zones.rectangles.select(
        "box_id", explode(sequence(first, last)).alias("day")
    )
    daily = calendar.join(counted.hint("merge"), ["box_id", "day"], "left").fillna(
        0, ["pickups"]
    )

    alike = Window.partitionBy("box_id", "weekday")
    excess = col("pickups") - col("usual")
    unusual = (
        daily.withColumn("weekday", F.weekday("day"))
        .withColumn("usual", median("pickups").over(alike))
        .withColumn("spread", median(F.abs(excess)).over(alike))
        .filter(F.abs(excess) > spreads * greatest("spread", lit(1.0)))
    )
    direction = when(excess > 0, "high").otherwise("low").alias("direction")
    named = zones.describe(unusual, "rectangle")
    return named.select("rectangle", "day", "pickups", "usual", "spread", direction)
