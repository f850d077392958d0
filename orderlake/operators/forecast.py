"""Weekly demand forecasts from each product's own past weeks.

A product's next week is forecast by the median of its last weeks, weeks without
orders counting 0.  How many weeks to look back is learned: the choice with the
least error over the most recent known weeks of all products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks that a forecast may look back on; the last stands for a product's whole past.
LOOK_BACK = (4, 8, 13, 26, 10_000)
# Known weeks on which the choice is judged.
JUDGED_WEEKS = 6


def weekly_series(units: DataFrame, key: str, end: date) -> DataFrame:
    """Per ``key``, its units of each week from its first one to the week before ``end``: key, series.

    ``units`` has one row per key and week (week, units).  The series holds a number a week,
    so it stays small however many orders there are.
    """
    known = units.where(F.col("week") < F.lit(end)).groupBy(key).agg(
        F.min("week").alias("first"), F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("by_week"))
    weeks = F.sequence("first", F.date_sub(F.lit(end), 7), F.expr("INTERVAL 7 DAYS"))
    return known.select(key, F.transform(weeks, lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0))).alias("series"))


def median(values: Column) -> Column:
    """The median of a non-empty array of numbers."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, ((n - 1) / 2).cast("int")) + F.get(ordered, (n / 2).cast("int"))) / 2


def next_week(series: Column, look_back: Column) -> Column:
    """Units forecast for the week after ``series``."""
    n = F.least(F.size(series), look_back)
    return median(F.slice(series, F.size(series) - n + 1, n))


def choose_look_back(series: DataFrame) -> tuple[int, float | None]:
    """The look-back with the least mean absolute error over the last known weeks, and that error.

    Of equal ones the longest.  Without two known weeks nothing can be judged: the whole past, None.
    """
    size = F.size("series")
    judged = series.select("series", F.explode(F.sequence(F.lit(0), F.lit(JUDGED_WEEKS - 1))).alias("ago")).where(size - F.col("ago") >= 2)
    judged = judged.select(F.get("series", size - 1 - F.col("ago")).alias("units"), F.slice("series", F.lit(1), size - 1 - F.col("ago")).alias("past"))
    errors = [F.avg(F.abs(F.col("units") - next_week(F.col("past"), F.lit(k)))).alias(str(k)) for k in LOOK_BACK]
    found = judged.agg(*errors).first().asDict()
    if found[str(LOOK_BACK[0])] is None:
        return LOOK_BACK[-1], None
    return min(((k, found[str(k)]) for k in LOOK_BACK), key=lambda c: (c[1], -c[0]))
