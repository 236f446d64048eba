"""Loading intake workbooks into the ledger: new cities are added, known ones keep their row and status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.functions.sql import WS as _WS
from vetsift.operators.ledger import normal_form
from vetsift.plans.ledger_store import current_ledger
from vetsift.session import materialise
from vetsift.sources import versions

SHEET = ["path", "sheet_pos", "sheet_name"]
HEADER = ["City", "State", "Data"]


def sheet_headers(cells: DataFrame) -> DataFrame:
    """The first row of every sheet: its ``header_id`` and ``header_pos``, the position of each ``HEADER`` name
    in it (0 if absent), and the names that are ``missing``."""
    first = F.min_by(F.struct("row_id", "row_pos", "cells"), F.struct("row_pos", "row_id")).alias("first")
    places = [F.array_position("first.cells", name).cast("int").alias(name) for name in HEADER]
    headers = cells.groupBy(*SHEET).agg(first).select(
        *SHEET, F.col("first.row_id").alias("header_id"), F.col("first.row_pos").alias("header_pos"), *places
    )
    return headers.withColumn("missing", F.array_compact(F.array(*(F.when(F.col(n) == 0, F.lit(n)) for n in HEADER))))


def new_cities(cells: DataFrame, headers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Cities in the sheets that no ledger row has, one row per normal form (country, city_norm, state_norm):
    ``sheet_rows`` that name it, and ``first``, the one with the smallest row_id. Sheets that lack a header name and
    rows without a city are left out; missing cells read as empty."""

    def cell(name: str) -> Column:
        return F.coalesce(F.get("cells", F.col(name) - 1), F.lit("")).alias(name.lower())

    rows = cells.join(headers.filter(F.size("missing") == 0), SHEET).filter("row_id <> header_id").select(
        "row_id", F.col("path").alias("source_file"), F.col("sheet_name").alias("country"), "sheet_pos",
        (F.col("row_pos") - F.col("header_pos") - 1).alias("row_pos"), *map(cell, HEADER),
    )
    row = F.struct("row_id", "source_file", "sheet_pos", "row_pos", "city", "state", "data")
    listed = rows.select(*normal_form(), row.alias("row")).filter("city_norm <> ''")
    listed = listed.groupBy("country", "city_norm", "state_norm").agg(
        F.count("*").alias("sheet_rows"), F.min_by("row", "row.row_id").alias("first")
    )
    return listed.join(ledger.select(*normal_form()), ["country", "city_norm", "state_norm"], "left_anti")


def refresh_work_list(
    spark: SparkSession, cells: DataFrame, files: DataFrame, initial: DataFrame, ledger_base: str, report: str
) -> DataFrame:
    """Add the cities of the workbooks in ``files`` (column ``path``) to the ledger stored at ``ledger_base``.

    ``cells`` holds the workbooks' rows. The first load begins from ``initial``. Every load writes a new complete
    version in which each added city has an entry_id of its own; loading the same workbooks again adds nothing.
    Sheets that lack a header name are written to ``report`` with the names they lack.

    Returns the added cities: their normal form, ``sheet_rows``, ``first_row_id`` and the text as typed there.
    """
    cells = cells.join(files.select("path"), "path", "left_semi")
    headers = materialise(sheet_headers(cells))
    headers.filter(F.size("missing") > 0).select(*SHEET, "missing").write.mode("overwrite").parquet(report)

    current_ledger(spark, ledger_base, initial)
    added = None

    def extended(ledger: DataFrame) -> DataFrame:
        nonlocal added
        top = ledger.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("top")).first().top
        # stored before use: a retried task must not number the cities anew
        added = materialise(new_cities(cells, headers, ledger).withColumn("entry_id", F.monotonically_increasing_id() + top + 1))
        return ledger.unionByName(added.select("entry_id", "country", "first.*").select(*ledger.columns))

    versions.change_table(spark, ledger_base, extended)
    return added.select(
        "country", "city_norm", "state_norm", "sheet_rows", F.col("first.row_id").alias("first_row_id"),
        "first.city", "first.state", "first.data",
    )


# Reference SQL (DuckDB): cities of the intake workbooks that are not on the work list.
REFRESH_WORK_LIST_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY path, sheet_pos, sheet_name ORDER BY row_pos, row_id) AS n
           FROM workbook_rows WHERE path IN (SELECT path FROM input_files WHERE ends_with(path, 'input.xlsx'))),
h AS (SELECT path, sheet_pos, sheet_name, list_position(cells, 'City') AS c, list_position(cells, 'State') AS s,
             list_position(cells, 'Data') AS d FROM r WHERE n = 1),
t AS (SELECT row_id, sheet_name AS country, coalesce(cells[c], '') AS city, coalesce(cells[s], '') AS state,
             coalesce(cells[d], '') AS data
      FROM r JOIN h USING (path, sheet_pos, sheet_name) WHERE n > 1 AND c > 0 AND s > 0 AND d > 0),
k AS (SELECT *, lower(trim(city, {_WS})) AS city_norm, upper(trim(state, {_WS})) AS state_norm FROM t)
SELECT country, city_norm, state_norm, count(*) AS sheet_rows, min(row_id) AS first_row_id,
       arg_min(city, row_id) AS city, arg_min(state, row_id) AS state, arg_min(data, row_id) AS data
FROM k WHERE city_norm <> '' AND (country, city_norm, state_norm) NOT IN (
    SELECT (country, lower(trim(city, {_WS})), upper(trim(state, {_WS}))) FROM ledger)
GROUP BY country, city_norm, state_norm
"""
