"""How many intervals of a key overlap, by one sweep over the days on which that changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_overlap(intervals: DataFrame, key: str, now: int = 0) -> DataFrame:
    """The most intervals, and the greatest amount, that a key has open on one day.

    ``intervals`` has ``key``, ``start``, ``end`` (whole days, both included) and
    ``amount``; one that ends before it starts is never open.  Returns ``key``,
    ``peak_open``, ``peak_day`` (the first such day), ``peak_amount`` and ``open_now``
    (open on day ``now``) for keys with an open day.

    Openings and closings are added up per key and day before they are shuffled, so
    a key holds at most one row per calendar day, however many intervals it has.
    """
    opened = intervals.where(F.col("start") <= F.col("end"))
    change = F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("opened"), F.col("amount")),
        F.struct((F.col("end") + 1).alias("day"), F.lit(-1).alias("opened"), (-F.col("amount")).alias("amount")),
    ))
    days = opened.select(key, change.alias("change")).groupBy(key, F.col("change.day").alias("day")).agg(
        F.sum("change.opened").alias("opened"), F.sum("change.amount").alias("amount")
    )
    so_far = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select(
        key, "day", F.sum("opened").over(so_far).alias("open"), F.sum("amount").over(so_far).alias("amount"), "opened"
    )
    busiest = F.min(F.struct((-F.col("open")).alias("less"), "day"))
    return running.groupBy(key).agg(
        (-busiest["less"]).alias("peak_open"), busiest["day"].alias("peak_day"),
        F.max(F.when(F.col("open") > 0, F.col("amount"))).alias("peak_amount"),
        F.coalesce(F.sum(F.when(F.col("day") <= now, F.col("opened"))), F.lit(0)).alias("open_now"),
    )
