"""As-of joins: each row with the latest event before it.

A window over all rows of a key would put a busy key into one task.  Here time
is cut into slots: the last event of each slot is carried to the slots after it, in
a table of one row per key and slot, and the rows are then matched slot by slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomkit.session import stored


def latest_before(rows: DataFrame, events: DataFrame, keys: Sequence[str], time: str, value: str,
                  slot_chars: int = 5) -> DataFrame:
    """``rows`` with ``event_time`` and ``value`` of the latest event strictly before each; rows without one go.

    Times compare as strings, and their first ``slot_chars`` characters are the slot (five: a
    minute of HH:MM:SS).  Of several events at one time the smallest value counts.  Null keys and
    null times match nothing.
    """
    keys = list(keys)
    slot = F.substring(time, 1, slot_chars).alias("_slot")
    events = events.where(F.col(time).isNotNull()).groupBy(*keys, time).agg(F.min(value).alias("_value"))
    events = stored(events.select(*keys, slot, F.struct(F.col(time).alias("time"), "_value").alias("_event")), "events")
    # Keys without any event are dropped before anything is sorted.
    rows = rows.where(F.col(time).isNotNull()).join(events.select(*keys).distinct(), keys, "left_semi")
    slots = rows.select(*keys, slot).distinct().withColumn("_event", F.lit(None).cast(events.schema["_event"].dataType))
    last = slots.unionByName(events).groupBy(*keys, "_slot").agg(F.max("_event").alias("_event"))
    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*keys, "_slot", F.max("_event").over(earlier).alias("_event")).where("_event is not null")

    row = F.struct(*rows.columns)
    timeline = (rows.select(*keys, slot, F.col(time).alias("_at"), F.lit(0).alias("_turn"), row.alias("_row"))
                .unionByName(events.select(*keys, "_slot", F.col("_event.time").alias("_at"), F.lit(1).alias("_turn"), "_event"), True)
                .unionByName(carried.select(*keys, "_slot", F.lit("").alias("_at"), F.lit(1).alias("_turn"), "_event"), True))
    so_far = Window.partitionBy(*keys, "_slot").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.select("_row", F.last("_event", ignorenulls=True).over(so_far).alias("_event"))
    return found.where("_row is not null and _event is not null").select(
        "_row.*", F.col("_event.time").alias("event_time"), F.col("_event._value").alias(value))
