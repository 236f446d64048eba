"""The whole batch job with its outputs written: export, outcomes, archive, ledger, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.operators.archive import new_payloads, upsert_archive, write_archive
from vetsift.operators.attempts import ADDED
from vetsift.operators.ledger import is_pending
from vetsift.operators.validate import route_captures
from vetsift.plans import directory
from vetsift.plans.ledger_store import commit_ledger
from vetsift.plans.page_store import parsed_once
from vetsift.session import materialise
from vetsift.sources import inputs, versions
from vetsift.sources.tables import read_table


def deciding_runs(runs: DataFrame) -> DataFrame:
    """The run that decides each city: its earliest one, by first search, that came to a status."""
    run = F.struct(*(c for c in runs.columns if c != "entry_id"))
    decided = runs.filter(F.col("status").isNotNull()).groupBy("entry_id")
    return decided.agg(F.min_by(run, F.struct("first_at", "first_capture_id")).alias("run")).select("entry_id", "run.*")


def _write_results(
    captures: DataFrame, parsed: DataFrame, ledger: DataFrame, runs: DataFrame, added: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Write outcomes, the export of the ``added`` runs, and accepted and quarantined pages under ``out``. Returns the export and
    the verdict on each page."""
    runs.select("entry_id", "run_id", "status", "reason", "attempts").write.mode("overwrite").parquet(f"{out}/outcomes")
    export = materialise(directory.build_directory(parsed, ledger, added))
    placed = export.join(ledger.select("entry_id", "country"), "entry_id")
    placed.write.mode("overwrite").partitionBy("country", "State").parquet(f"{out}/export")
    return export, route_captures(captures, f"{out}/accepted", f"{out}/quarantine", parsed)


def _merge_archive(spark: SparkSession, root: str, parsed: DataFrame, ledger: DataFrame, archive_path: str) -> None:
    """Merge the location arrays of ``parsed`` into the stored archive, begun from the table ``archive``."""
    fs, stored, _ = versions.filesystem(spark, f"{archive_path}/_SUCCESS")
    begun = fs.exists(stored)
    archive = spark.read.parquet(archive_path) if begun else read_table(spark, root, "archive")
    # computed first: the merge reads the folder that is written to
    write_archive(materialise(upsert_archive(archive, new_payloads(parsed, ledger))), archive_path, only_new_days=begun)


def build_directory(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The whole job over all captures, finished cities included: the export of every city run that was added.

    The work list is the part of ``ledger`` that came from one of the intake workbooks among ``input_files``. Under ``out``
    are written ``export``, ``outcomes``, ``accepted``, ``quarantine``, ``archive``, ``ledger`` (a backup, then the new version) and
    ``pages`` (what was parsed). Without an intake workbook the job fails.
    """
    books = inputs.require_any(inputs.discover_input_files(read_table(spark, root, "input_files")))
    ledger = read_table(spark, root, "ledger").join(books.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    captures = read_table(spark, root, "captures").join(ledger.select("entry_id"), "entry_id", "left_semi")
    parsed = parsed_once(spark, f"{out}/pages", captures)
    runs = materialise(directory.run_results(parsed))
    added = runs.filter(F.col("status") == ADDED).select("entry_id", "run_id", "capture_id", "fetched_at")
    export, _ = _write_results(captures, parsed, ledger, runs, added, out)
    _merge_archive(spark, root, parsed, ledger, f"{out}/archive")
    commit_ledger(spark, f"{out}/ledger", parsed, initial=ledger, outcomes=runs)
    return export


def run_batch(
    spark: SparkSession, root: str, out: str, ledger_base: str, archive_path: str, pages_base: str | None = None
) -> dict:
    """Take every unfinished city from its captured pages to export, archive and ledger.

    Cities that the ledger stored at ``ledger_base`` lists as finished are skipped; the first run begins
    from the table ``ledger``. ``out`` belongs to one run, the other folders are kept from run to run:

    - ``out/export``: the 16-column export, Parquet partitioned by country and State, and
      ``out/workbooks``: one XLSX file per added city;
    - ``out/outcomes``: status, reason and attempts per city run;
    - ``out/accepted`` and ``out/quarantine``: pages split by verdict;
    - ``archive_path``: the daily archive, begun from the table ``archive`` and then merged with what is
      stored there, only the days that received new payloads rewritten;
    - ``pages_base`` (``out/pages`` if not given): the facts of all parsed pages. Pages found there aren't parsed again;
    - ``ledger_base``: a new complete ledger version (the first run also keeps a backup). It is written
      last, so a run that was stopped is done again.

    Returns ``ledger_version``, ``export_files``, ``pages`` (how many search and detail pages got which verdict; ``failed`` ones
    did not load) and ``cities``: one row per unfinished city with the run_id and status that decided it and, for an
    added one, its number of records.
    """
    ledger = versions.read_latest(spark, ledger_base)
    ledger = read_table(spark, root, "ledger") if ledger is None else ledger
    pending = ledger.filter(is_pending())
    captures = read_table(spark, root, "captures").join(pending.select("entry_id"), "entry_id", "left_semi")

    parsed = parsed_once(spark, pages_base or f"{out}/pages", captures)
    runs = materialise(directory.run_results(parsed))
    decided = deciding_runs(runs)
    added = decided.filter(F.col("status") == ADDED).select("entry_id", "run_id", "capture_id", "fetched_at")
    export, verdicts = _write_results(captures, parsed, ledger, runs, added, out)
    files = materialise(directory.write_exports(parsed, ledger, f"{out}/workbooks", added, export))
    _merge_archive(spark, root, parsed, ledger, archive_path)
    version = commit_ledger(spark, ledger_base, parsed, initial=ledger, outcomes=runs)

    records = files.select("entry_id", F.col("row_count").alias("records"))
    cities = pending.select("entry_id").join(decided.select("entry_id", "run_id", "status"), "entry_id", "left")
    return {
        "ledger_version": version,
        "export_files": files.count(),
        "pages": verdicts.groupBy("kind", "verdict").agg(F.count("*").alias("pages")),
        "cities": cities.join(records, "entry_id", "left"),
    }
