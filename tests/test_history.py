"""Hospital versions split by day equal the single-window form, also across days and repeats."""

import datetime
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of
from vetsift.operators import history
from vetsift.sources.tables import read_table

SEEN = "entry_id bigint, name string, capture_id bigint, fetched_at timestamp_ntz, address string, phone string"


def change_versions_by_window(seen):
    """The same versions with one window per hospital."""
    w = Window.partitionBy("entry_id", "name").orderBy("fetched_at", "capture_id")
    prev = F.lag(F.struct("address", "phone")).over(w)
    first = F.row_number().over(w) == 1
    changed = seen.withColumn(
        "starts",
        first | ~(F.col("address").eqNullSafe(prev["address"]) & F.col("phone").eqNullSafe(prev["phone"])),
    ).filter("starts")
    return changed.select(
        "entry_id", "name",
        F.row_number().over(w).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        "address", "phone",
    )


def test_split_equals_window_on_generated_sightings(spark):
    rnd = random.Random(3)
    rows, cid = [], 0
    for h in range(4):
        t = datetime.datetime(2024, 1, 1)
        for _ in range(60):
            t += datetime.timedelta(hours=rnd.choice([1, 5, 30]))
            cid += 1
            rows.append((1, f"h{h}", cid, t, rnd.choice(["1 Oak St", None, "N/A"]), rnd.choice(["555", None])))
    seen = spark.createDataFrame(rows, SEEN)
    assert rows_of(history.change_versions(seen)) == rows_of(change_versions_by_window(seen))


def test_split_equals_window_on_tables(spark, data_root):
    caps = read_table(spark, os.path.join(data_root, "odd"), "captures")
    seen = history.sightings(caps)
    assert rows_of(history.change_versions(seen)) == rows_of(change_versions_by_window(seen))
