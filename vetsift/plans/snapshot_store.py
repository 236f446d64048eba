"""The hospital snapshot, kept up to date by merging sightings into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetsift.operators import history
from vetsift.sources import versions


def update_snapshot(spark: SparkSession, base: str, captures: DataFrame) -> DataFrame:
    """Merge the hospitals seen in ``captures`` into the sightings stored at ``base``, as a new complete version,
    and return the snapshot of all of them: one current row per hospital and city. Applying the same captures
    again changes nothing."""
    seen = history.sightings(captures)
    version = versions.change_table(spark, base, lambda stored: seen if stored is None else history.merge_sightings(stored, seen))
    return history.snapshot(spark.read.parquet(versions.version_path(base, version)))
