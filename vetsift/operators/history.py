"""Each hospital's listing over time: the current snapshot and its dated versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.operators.search import location_rows, search_pages


def sightings(captures: DataFrame) -> DataFrame:
    """One row per (hospital, capture) from valid search pages: entry_id, name, capture_id,
    fetched_at and the listed address, phone, latitude and longitude of the hospital's lowest
    array position in that capture."""
    valid = search_pages(captures, dedup=False).filter("ok")
    rows = location_rows(valid)
    return rows.groupBy("entry_id", "name", "capture_id").agg(
        F.min_by(F.struct("fetched_at", "address", "phone", "latitude", "longitude"), "pos").alias("s")
    ).select("entry_id", "name", "capture_id", "s.*")


def snapshot(seen: DataFrame) -> DataFrame:
    """Current row per hospital: the values of its latest capture by (fetched_at, capture_id)."""
    return seen.groupBy("entry_id", "name").agg(
        F.max_by(
            F.struct("address", "phone", "latitude", "longitude", "capture_id", "fetched_at"),
            F.struct("fetched_at", "capture_id"),
        ).alias("s"),
        F.count("*").alias("captures_seen"),
    ).select(
        "entry_id", "name", "s.address", "s.phone", "s.latitude", "s.longitude",
        F.col("s.capture_id").alias("last_capture_id"), F.col("s.fetched_at").alias("last_seen"),
        "captures_seen",
    )


def latest_hospital_snapshot(captures: DataFrame) -> DataFrame:
    """One current row per (entry_id, name) from valid search pages."""
    return snapshot(sightings(captures))


def merge_sightings(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new sightings into the stored ones, keyed by (entry_id, name, capture_id); applying
    the same captures again changes nothing. The snapshot is ``snapshot()`` of the result."""
    return stored.unionByName(new).dropDuplicates(["entry_id", "name", "capture_id"])


def change_versions(seen: DataFrame) -> DataFrame:
    """Versions of (address, phone) per hospital from its sightings, without sorting a whole
    hospital's history in one task.

    Sightings are ordered within (hospital, day); a small per-day summary (at most one row per
    hospital and calendar day) carries the previous day's last value, the running count of
    versions and the next day's first version start, and is joined back to each day's boundary
    rows. A hospital seen in a third of all captures is still split by day.
    """
    h = ["entry_id", "name"]
    order = F.struct("fetched_at", "capture_id")
    value = F.struct("address", "phone")
    rows = seen.withColumn("day", F.to_date("fetched_at"))
    in_day = Window.partitionBy(*h, "day").orderBy("fetched_at", "capture_id")
    rows = rows.withColumn("prev_in_day", F.lag(value).over(in_day))
    days = rows.groupBy(*h, "day").agg(F.max_by(value, order).alias("last_value"))
    by_day = Window.partitionBy(*h).orderBy("day")
    days = days.withColumn("prev_day_value", F.lag("last_value").over(by_day)).drop("last_value")
    rows = rows.join(days, [*h, "day"])
    prev = F.when(F.col("prev_in_day").isNotNull(), F.col("prev_in_day")).otherwise(F.col("prev_day_value"))
    same = F.col("address").eqNullSafe(prev["address"]) & F.col("phone").eqNullSafe(prev["phone"])
    starts = rows.filter(prev.isNull() | ~same).select(*h, "day", "fetched_at", "capture_id", "address", "phone")
    starts = starts.withColumn("n_in_day", F.row_number().over(in_day))
    starts = starts.withColumn("next_in_day", F.lead("fetched_at").over(in_day))
    per_day = starts.groupBy(*h, "day").agg(
        F.count("*").alias("n"), F.min_by("fetched_at", order).alias("first_start")
    )
    per_day = per_day.withColumn(
        "before", F.coalesce(F.sum("n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("next_day_start", F.lead("first_start").over(by_day))
    out = starts.join(per_day.select(*h, "day", "before", "next_day_start"), [*h, "day"])
    return out.select(
        *h,
        (F.col("before") + F.col("n_in_day")).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.coalesce("next_in_day", "next_day_start").alias("valid_to"),
        "address", "phone",
    )


def hospital_change_history(captures: DataFrame) -> DataFrame:
    """Dated versions of each hospital's (address, phone): a version starts at its first capture
    and whenever the pair differs from the previous capture's (NULL equals NULL)."""
    return change_versions(sightings(captures))
