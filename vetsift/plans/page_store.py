"""Facts of every page parsed so far, stored by capture, so that no page is parsed again by a later step or run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetsift.sources import versions
from vetsift.sources.pages import PARSED_SCHEMA, parsed_captures
from vetsift.sources.tables import once_per_capture


def stored_pages(spark: SparkSession, base: str) -> DataFrame:
    """All parsed captures under ``base``. Each run added a folder of its own; one that was cut short doesn't count."""
    done = [versions.version_path(base, v) for v in versions.complete_versions(spark, base)]
    return spark.read.schema(PARSED_SCHEMA).parquet(*done) if done else spark.createDataFrame([], PARSED_SCHEMA)


def parsed_once(spark: SparkSession, base: str, captures: DataFrame) -> DataFrame:
    """``captures`` as parsed (see :func:`vetsift.sources.pages.parsed_captures`), one row each. Pages that the store at
    ``base`` lacks are parsed and added to it; only their ids and facts are shuffled."""
    known = stored_pages(spark, base).select("capture_id")
    ids = captures.select("capture_id").distinct()
    if not ids.join(known, "capture_id", "left_anti").isEmpty():
        new = parsed_captures(captures.join(known, "capture_id", "left_anti"))
        versions.change_table(spark, base, lambda _: once_per_capture(new), again=False)
    # two runs at the same time may both have parsed a page
    return once_per_capture(stored_pages(spark, base).join(ids, "capture_id", "left_semi"))
