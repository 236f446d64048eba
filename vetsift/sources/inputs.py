"""Intake files: finding the workbooks that hold the work list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Workbooks are found by the end of their file name (case-sensitive).
WORKBOOK_SUFFIX = "input.xlsx"
# Prefix of the lock files a spreadsheet editor leaves next to an open workbook.
LOCK_PREFIX = "~$"


class NoInputFiles(RuntimeError):
    """Raised when no intake workbook is found; a run without a work list cannot start."""


def file_name(path="path"):
    """The last component of a path."""
    return F.element_at(F.split(F.col(path), "/"), -1)


def discover_input_files(listing: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """Workbooks in a file listing (``path``, ``length``): names ending in ``suffix`` at any depth,
    with ``lock_file`` marking editor lock files."""
    name = file_name()
    return listing.filter(name.endswith(suffix)).select(
        "path", "length", name.startswith(LOCK_PREFIX).alias("lock_file")
    )


def require_any(found: DataFrame) -> DataFrame:
    """Fail the job when nothing was found."""
    if found.isEmpty():
        raise NoInputFiles(f"no file name ends with {WORKBOOK_SUFFIX!r}")
    return found


def first_input_file(listing: DataFrame, suffix: str = WORKBOOK_SUFFIX) -> DataFrame:
    """The workbook a one-file run uses: the smallest matching path in code-point order."""
    found = discover_input_files(listing, suffix)
    return found.groupBy().agg(F.min_by(F.struct("path", "length"), "path").alias("f")).filter(
        F.col("f").isNotNull()
    ).select("f.path", "f.length")


def list_files(spark, root: str) -> DataFrame:
    """A listing (path, length, modified) of every file under ``root``, recursively, read with
    Spark's binary-file source without loading contents."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", F.col("modificationTime").cast("timestamp_ntz").alias("modified"))
    )


# Reference SQL (DuckDB): workbooks in the listing.
DISCOVER_INPUT_FILES_SQL = """
SELECT path, length, starts_with(string_split(path, '/')[-1], '~$') AS lock_file
FROM input_files WHERE ends_with(string_split(path, '/')[-1], 'input.xlsx')
"""

# Reference SQL (DuckDB): the first workbook by path in code-point order.
FIRST_INPUT_FILE_SQL = """
SELECT path, length FROM input_files
WHERE ends_with(string_split(path, '/')[-1], 'input.xlsx')
ORDER BY path LIMIT 1
"""
