"""Readers for the workload's tables: a work list, captured pages, city centres, the archive and
an intake-file listing. Each is a Parquet dataset named ``{name}.parquet`` under one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vetsift.session import prepare

SCHEMAS = {
    "ledger": "entry_id bigint, source_file string, country string, sheet_pos int, row_pos int, "
    "city string, state string, data string",
    "captures": "capture_id bigint, entry_id bigint, run_id string, kind string, listed_name string, "
    "fetched_at timestamp_ntz, html string, fetch_error string",
    "centers": "entry_id bigint, lat double, lng double",
    "archive": "seq bigint, day date, key string, country string, payload string",
    "input_files": "path string, length bigint, modified timestamp_ntz",
    "workbook_rows": "row_id bigint, path string, sheet_pos int, sheet_name string, row_pos int, cells array<string>",
}


def table_path(root: str, name: str) -> str:
    """Path of a table's Parquet data under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def once_per_capture(df: DataFrame) -> DataFrame:
    """Keep one row per ``capture_id``.

    Captures delivered twice are identical in every column, so any copy will do. Call this after
    the HTML has been reduced to page facts: the shuffle then moves compact rows, never pages.
    """
    return df.dropDuplicates(["capture_id"])


def append_records(*frames: DataFrame) -> DataFrame:
    """Bag union of tables whose columns differ: missing columns become NULL, and repeated rows stay."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
