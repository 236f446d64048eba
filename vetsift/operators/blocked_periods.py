"""Periods in which the site refused every search, so that operators know when to pause crawling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.operators.search import page_class
from vetsift.sources.pages import search_captures
from vetsift.sources.tables import once_per_capture


def periods(searches: DataFrame) -> DataFrame:
    """The longest unbroken sequences of blocked searches, from capture_id, entry_id, fetched_at and blocked (boolean).

    Searches between two that got through have the same last one before them, so they are grouped by it, together with the
    one that ended them. It is looked for within the hour; one row per hour tells the last of all earlier hours, so no task sorts
    the whole history.
    """
    hour, order = ["day", "hour"], ["fetched_at", "capture_id"]
    rows = searches.withColumns({
        "day": F.to_date("fetched_at"), "hour": F.hour("fetched_at"), "open": F.when(~F.col("blocked"), F.struct(*order)),
    })
    earlier = (Window.unboundedPreceding, -1)
    rows = rows.withColumn("since", F.max("open").over(Window.partitionBy(*hour).orderBy(*order).rowsBetween(*earlier)))
    hours = rows.groupBy(*hour).agg(F.max("open").alias("open"))
    hours = hours.select(*hour, F.max("open").over(Window.orderBy(*hour).rowsBetween(*earlier)).alias("before"))
    rows = rows.join(hours, hour).withColumn("since", F.coalesce("since", "before"))
    at = F.when(F.col("blocked"), F.col("fetched_at"))
    found = rows.groupBy("since").agg(
        F.min_by("capture_id", F.when(F.col("blocked"), F.struct(*order))).alias("first_capture_id"),
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count_if("blocked").alias("searches"),
        F.count_distinct(F.when(F.col("blocked"), F.col("entry_id"))).alias("cities"),
        F.max("open")["fetched_at"].alias("resumed_at"),
    )
    return found.filter("searches > 0").drop("since")


def blocked_search_periods(captures: DataFrame) -> DataFrame:
    """Periods over the searches of all cities and runs, in the order in which they were made."""
    blocked = (page_class() == "blocked").alias("blocked")
    return periods(once_per_capture(search_captures(captures).select("capture_id", "entry_id", "fetched_at", blocked)))
