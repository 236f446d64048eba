"""Recorded statuses, written back into the intake workbooks for the people who keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetsift.functions.text import strip
from vetsift.session import materialise
from vetsift.sources.workbooks import write_cells

# Statuses that are written back. Where several ledger rows mean one city, the first of these counts.
STATUSES = ["added", "not found", "error"]
_SHEET = ["path", "sheet_pos", "sheet_name"]


def with_status(cells: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of workbooks with ``old_data`` and ``new_data``, their Data cell before and after, and that cell's place
    ``data_at`` (from 1). All three are NULL for header rows and in sheets without a City, State or Data column.

    A row takes the status of the ledger rows of its country (the sheet's name), city and state, regardless of case and outer
    white space. Without such a status, or without a city, it keeps its text.
    """
    headers = cells.groupBy(*_SHEET).agg(F.min_by(F.struct("row_id", "cells"), F.struct("row_pos", "row_id")).alias("header"))
    places = {f"{n.lower()}_at": F.array_position("header.cells", n) for n in ("City", "State", "Data")}
    headers = headers.withColumns(places).filter("city_at > 0 and state_at > 0 and data_at > 0")
    headers = headers.select(*_SHEET, *places, F.col("header.row_id").alias("header_id"))
    rows = cells.join(headers, _SHEET, "left")
    is_data = F.col("row_id") != F.col("header_id")

    def cell(place: str):
        return F.coalesce(F.get("cells", F.col(place) - 1), F.lit(""))

    rows = rows.select(
        *cells.columns, F.when(is_data, F.col("data_at")).cast("int").alias("data_at"), F.when(is_data, cell("data_at")).alias("old_data"),
        F.when(is_data, F.nullif(F.lower(strip(cell("city_at"))), F.lit(""))).alias("_city"), F.upper(strip(cell("state_at"))).alias("_state"),
    )
    rank = F.array_position(F.array(*map(F.lit, STATUSES)), strip("data"))
    known = ledger.filter(rank > 0).groupBy(
        F.col("country").alias("sheet_name"), F.lower(strip("city")).alias("_city"), F.upper(strip("state")).alias("_state")
    ).agg(F.min_by(strip("data"), rank).alias("status"))
    rows = rows.join(known, ["sheet_name", "_city", "_state"], "left")
    return rows.select(*cells.columns, "data_at", "old_data", F.when(F.col("old_data").isNotNull(), F.coalesce("status", "old_data")).alias("new_data"))


def update_intake_workbooks(cells: DataFrame, files: DataFrame, ledger: DataFrame, folder: str) -> DataFrame:
    """Write the workbooks in ``files`` (column ``path``) with current statuses to ``folder/workbooks``, and as they were to
    ``folder/backup``, the backup first. All other cells, rows and sheets stay the same, and cells are text, never formulas.
    Returns ``row_id``, ``old_data`` and ``new_data`` of every row below a header. Updating the result again changes nothing."""
    rows = materialise(with_status(cells.join(files.select("path"), "path", "left_semi"), ledger))
    padded = F.concat("cells", F.array_repeat(F.lit(None).cast("string"), F.greatest(F.col("data_at") - F.size("cells"), F.lit(0))))
    changed = F.transform(padded, lambda c, i: F.when(i == F.col("data_at") - 1, F.col("new_data")).otherwise(c))
    updated = F.when(F.col("old_data") != F.col("new_data"), changed).otherwise(F.col("cells"))
    for part, frame in (("backup", rows), ("workbooks", rows.withColumn("cells", updated))):
        materialise(write_cells(frame.select(*cells.columns), f"{folder}/{part}"))
    return rows.filter("old_data is not null").select("row_id", "old_data", "new_data")
