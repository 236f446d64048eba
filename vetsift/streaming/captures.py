"""The capture log read as a stream, and the incremental jobs built on it.

Each job is a Structured Streaming query with ``trigger(availableNow=True)``: it processes every
capture not yet seen, records its progress in a checkpoint, and after a stop resumes where it
left off. Captures delivered twice count once, across batches too: a step either gives the same result for them or
drops them by ``capture_id``. No watermark is used, so a late capture is never dropped. Batch outputs are written per
``batch_id`` or as numbered versions, so a replayed batch rewrites the same files instead of adding rows.

What a batch reads and writes follows from its own captures. A keyed state (:mod:`vetsift.streaming.run_state`) tells what
each city run came to and in which earlier batches its pages lie, so nothing else of the history is read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.operators import archive as A
from vetsift.operators import attempts as T
from vetsift.operators import validate as V
from vetsift.operators.ledger import is_pending, update_ledger
from vetsift.operators.search import search_pages
from vetsift.plans import directory
from vetsift.plans.batch import deciding_runs
from vetsift.plans.ledger_store import current_ledger
from vetsift.session import checkpoint_dir, materialise, prepare
from vetsift.sources import versions
from vetsift.sources.pages import PARSED_SCHEMA, parsed_captures
from vetsift.sources.tables import SCHEMAS
from vetsift.streaming.run_state import run_states

OUTCOMES_SCHEMA = (
    "entry_id bigint, run_id string, status string, reason string, attempts int, "
    "first_at timestamp_ntz, first_capture_id bigint"
)


def state_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's checkpoint and outputs, under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def capture_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Captures as a stream from a folder of Parquet files, or from one file (read through a glob
    that matches only it). Each new file is picked up once."""
    prepare(spark)
    if path.endswith(".parquet") and not os.path.isdir(path):
        head, tail = os.path.split(path)
        path = os.path.join(head, f"[{tail[0]}]{tail[1:]}")
    reader = spark.readStream.schema(SCHEMAS["captures"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, fn, checkpoint: str, mode: str = "append") -> None:
    # keeps state on disk; keyed state needs it
    stream.sparkSession.conf.set(
        "spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    q = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _batches(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id:012d}"


def daily_capture_counts(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Page loads per day and kind: distinct captures and failed loads. A complete-mode streaming
    aggregation over deduplicated captures; each batch writes the full result as a version."""
    out = f"{state}/counts"
    loads = capture_stream(spark, source).select("capture_id", "fetched_at", "kind", F.col("html").isNull().alias("failed"))
    counts = loads.dropDuplicates(["capture_id"]).groupBy(F.to_date("fetched_at").alias("day"), "kind").agg(
        F.count("*").alias("captures"), F.count_if("failed").alias("failed_loads")
    )
    _run(counts, lambda df, bid: versions.write_version(df, out, bid), f"{state}/checkpoint", "complete")
    return versions.read_latest(spark, out, schema="day date, kind string, captures bigint, failed_loads bigint")


def route_pages(pages: DataFrame, parsed: DataFrame, state: str, bid: int) -> None:
    """Write a batch's good pages to ``accepted`` and its bad ones, with a reason, to ``quarantine``. ``parsed`` holds
    the same captures as parsed."""
    verdicts = materialise(V.search_verdicts(parsed).unionByName(V.detail_verdicts(parsed)))
    good = verdicts.filter("verdict = 'accepted'").select("capture_id")
    pages.join(good, "capture_id", "left_semi").write.mode("overwrite").parquet(_batches(f"{state}/accepted", bid))
    bad = verdicts.filter("verdict = 'quarantined'").select("capture_id", "kind", "entry_id", "reason")
    bad.write.mode("overwrite").parquet(_batches(f"{state}/quarantine", bid))


def _land(spark: SparkSession, df: DataFrame, state: str, bid: int) -> tuple[DataFrame, DataFrame]:
    """Store a batch's captures and what parsing them gave, each page parsed once. Both are read back through the job's own
    session, so later steps are planned as batch queries."""
    raw, facts = _batches(f"{state}/captures", bid), _batches(f"{state}/pages", bid)
    df.write.mode("overwrite").parquet(raw)
    pages = spark.read.schema(SCHEMAS["captures"]).parquet(raw)
    parsed_captures(pages).write.mode("overwrite").parquet(facts)
    return pages, spark.read.schema(PARSED_SCHEMA).parquet(facts)


def quarantine(spark: SparkSession, source: str, state: str) -> DataFrame:
    """Route each new page: accepted pages flow on to ``accepted``, bad ones land in
    ``quarantine`` with a reason. Returns the quarantine."""
    stream = capture_stream(spark, source).dropDuplicates(["capture_id"])
    _run(stream, lambda df, bid: route_pages(*_land(spark, df, state, bid), state, bid), f"{state}/checkpoint")
    return _read_batches(spark, f"{state}/quarantine", "capture_id bigint, kind string, entry_id bigint, reason string")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    fs, p, _ = versions.filesystem(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def _read_batches(spark: SparkSession, base: str, schema: str) -> DataFrame:
    names = [f.split()[0] for f in schema.split(",")]
    return _stored(spark, base, schema).select(*names)


def _latest_outcomes(spark: SparkSession, state: str, until: int | None = None) -> DataFrame:
    """Each city run's outcome as its last batch left it, with that ``batch``."""
    stored = _stored(spark, f"{state}/outcomes", f"{OUTCOMES_SCHEMA}, batch bigint")
    stored = stored if until is None else stored.filter(F.col("batch") <= until)
    row = F.struct(*(c for c in stored.columns if c not in ("entry_id", "run_id")))
    return stored.groupBy("entry_id", "run_id").agg(F.max_by(row, "batch").alias("r")).select("entry_id", "run_id", "r.*")


def _save_outcomes(spark: SparkSession, runs: DataFrame, ledger: DataFrame, state: str, bid: int) -> None:
    """Save the outcomes of the runs that a batch touched, the run that now decides each city, and the ledger as that leaves
    it. ``ledger`` is the one from before the stream, so a status is never final."""
    key, path = ["entry_id", "run_id"], _batches(f"{state}/outcomes", bid)
    runs.select(*key, "status", "reason", "attempts", "first_at", "first_capture_id").write.mode("overwrite").parquet(path)
    touched = spark.read.schema(OUTCOMES_SCHEMA).parquet(path)
    before = versions.read_latest(spark, f"{state}/decided", before=bid, schema=OUTCOMES_SCHEMA)
    candidates = before.join(touched, key, "left_anti").unionByName(touched)
    # Where the deciding run lost its status, any other run of the city may decide. Only then is the history read.
    lost = before.join(touched.filter("status is null"), key, "left_semi").select("entry_id")
    if not lost.isEmpty():
        history = _latest_outcomes(spark, state, bid).drop("batch")
        candidates = candidates.unionByName(history.join(lost, "entry_id", "left_semi"))
    versions.write_version(deciding_runs(candidates), f"{state}/decided", bid)
    decided = versions.read_latest(spark, f"{state}/decided", before=bid + 1)
    versions.write_version(update_ledger(ledger, decided), f"{state}/ledger", bid + 1)


def city_status(spark: SparkSession, source: str, ledger: DataFrame, state: str) -> DataFrame:
    """Each city run's status kept current as search captures arrive, and the ledger rewritten as a new version
    after each batch. A late capture can revise any status, ``added`` included. Only compact attempts are shuffled."""
    current_ledger(spark, f"{state}/ledger", ledger)

    def batch(df: DataFrame, bid: int) -> None:
        _save_outcomes(spark, materialise(directory.results_of_attempts(df)), ledger, state, bid)

    searches = search_pages(capture_stream(spark, source), dedup=False)
    _run(run_states(searches.withColumn("place", F.lit(0))), batch, f"{state}/checkpoint", "update")
    return _latest_outcomes(spark, state).select("entry_id", "run_id", "status", "reason", "attempts")


ARCHIVE_STATE = "key string, country string, payload string, prio int, at timestamp_ntz, id bigint, day date"


def begin_archive(spark: SparkSession, archive: DataFrame, table: str) -> None:
    """Store the archive as it was before the stream, unless that is done. A load that was cut short is done again."""
    fs, loaded, _ = versions.filesystem(spark, f"{table}/_SUCCESS")
    if not fs.exists(loaded):
        start = A.latest_rows(archive).select(
            "key", "country", "payload", F.lit(0).alias("prio"), F.lit(None).cast("timestamp_ntz").alias("at"),
            F.col("seq").alias("id"), "day",
        )
        start.write.mode("overwrite").partitionBy("day").parquet(table)


def merge_payloads(spark: SparkSession, payloads: DataFrame, state: str, bid: int) -> None:
    """Merge a batch's location arrays into ``archive``; only the days they belong to are rewritten."""
    table, arrived = f"{state}/archive", _batches(f"{state}/arrived", bid)
    # the batch's payloads are kept per batch and read back through the job's own session
    payloads.select(
        "key", "country", "payload", F.lit(1).alias("prio"), F.col("fetched_at").alias("at"),
        F.col("capture_id").alias("id"), "day",
    ).write.mode("overwrite").parquet(arrived)
    new = spark.read.schema(ARCHIVE_STATE).parquet(arrived)
    days = [r.day for r in new.select("day").distinct().collect()]
    if not days:
        return
    current = spark.read.schema(ARCHIVE_STATE).parquet(table).filter(F.col("day").isin(days))
    merged = current.unionByName(new).groupBy("day", "key").agg(
        F.max_by(F.struct("key", "country", "payload", "prio", "at", "id"), F.struct("prio", "at", "id")).alias("w")
    ).select("w.*", "day")
    _overwrite_parts(merged, table, "day")


def _overwrite_parts(rows: DataFrame, table: str, by: str) -> None:
    """Replace the partitions of ``table`` that ``rows``, which may be computed from it, has values of ``by`` for. Rows
    of a partition come together first, else every task would write a file for each."""
    materialise(rows.hint("rebalance", F.col(by))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(table)


def archive_upsert(spark: SparkSession, source: str, ledger: DataFrame, archive: DataFrame, state: str) -> DataFrame:
    """The daily archive kept current from the capture stream. The state is the archive itself,
    partitioned by day, with each row's priority (streamed rows beat archived ones) and order
    (fetched_at, capture_id for streamed rows, seq for archived); a batch rewrites only the days
    it touches, so arrival order does not matter."""
    begin_archive(spark, archive, f"{state}/archive")
    payloads = A.new_payloads(capture_stream(spark, source), ledger)
    _run(payloads, lambda df, bid: merge_payloads(spark, df, state, bid), f"{state}/checkpoint")
    return spark.read.schema(ARCHIVE_STATE).parquet(f"{state}/archive").select("day", "key", "country", "payload")


EXPORT_SCHEMA = "entry_id bigint, run_id string, pos int, " + ", ".join(
    f"`{c}` string" for c in directory.EXPORT_COLUMNS
)


def _run_whole_job(
    spark: SparkSession, source: str, ledger: DataFrame, archive: DataFrame, state: str, only_pending: bool
) -> DataFrame:
    """Two streams, one after the other. The first parses new captures, routes bad pages to ``quarantine`` and merges location
    arrays into ``archive``. The second takes up what the first has stored: it rebuilds ``outcomes`` and ``export`` of the city
    runs that got captures, from the batches that hold their pages, and writes a new version of ``ledger``. A batch that was
    cut short is done again with the same result. Returns the ledger as it was before the stream, which every batch starts
    from."""
    pages_base, ledgers = f"{state}/pages", f"{state}/ledger"
    current_ledger(spark, ledgers, ledger)
    before = spark.read.parquet(versions.version_path(ledgers, 0))
    begin_archive(spark, archive, f"{state}/archive")
    pending = before.filter(is_pending()).select("entry_id")

    def land(df: DataFrame, bid: int) -> None:
        pages, parsed = _land(spark, df.join(pending, "entry_id", "left_semi") if only_pending else df, state, bid)
        route_pages(pages, parsed, state, bid)
        merge_payloads(spark, A.new_payloads(parsed, before), state, bid)

    def rebuild(df: DataFrame, bid: int) -> None:
        touched = materialise(df)
        runs = materialise(directory.results_of_attempts(touched.filter(F.size("atts") > 0)))
        added = runs.filter(F.col("status") == T.ADDED).select("entry_id", "run_id", "capture_id", "fetched_at")
        wanted = touched.join(added, ["entry_id", "run_id"], "left_semi").select("entry_id", "run_id", F.explode("places").alias("batch"))
        # one number for each batch that holds pages of these runs; no other is read
        places = [r.batch for r in wanted.select("batch").distinct().collect()]
        if places:
            stored = spark.read.schema(f"{PARSED_SCHEMA}, batch bigint").option("basePath", pages_base)
            pages = stored.parquet(*(_batches(pages_base, b) for b in places)).join(wanted, ["entry_id", "run_id", "batch"], "left_semi")
            export = directory.build_directory(pages.drop("batch"), before, added)
            export.write.mode("overwrite").parquet(_batches(f"{state}/export", bid))
        _save_outcomes(spark, runs, before, state, bid)

    _run(capture_stream(spark, source).dropDuplicates(["capture_id"]), land, f"{state}/checkpoint")
    stored = spark.readStream.schema(f"{PARSED_SCHEMA}, batch bigint").parquet(pages_base)
    _run(run_states(_attempt_rows(stored)), rebuild, f"{state}/checkpoint-runs", "update")
    return before


def _attempt_rows(pages: DataFrame) -> DataFrame:
    """Parsed captures with what :func:`run_states` needs of them."""
    searches = search_pages(pages.withColumnRenamed("batch", "place"), dedup=False, also=["place"])
    others = pages.filter("kind <> 'search'").select(
        "entry_id", "run_id", "capture_id", "fetched_at", F.lit(None).cast("string").alias("page_class"), F.lit(False).alias("ok"),
        F.col("batch").alias("place"),
    )
    return searches.select(*others.columns).unionByName(others)


def _exported(spark: SparkSession, state: str) -> DataFrame:
    """The export of each run as its last batch left it."""
    last = _latest_outcomes(spark, state).filter(F.col("status") == T.ADDED).select("entry_id", "run_id", "batch")
    rows = _stored(spark, f"{state}/export", f"{EXPORT_SCHEMA}, batch bigint")
    return rows.join(last, ["entry_id", "run_id", "batch"], "left_semi").drop("batch")


def directory_stream(spark: SparkSession, source: str, ledger: DataFrame, archive: DataFrame, state: str) -> DataFrame:
    """The whole batch job run incrementally, with export, outcomes, archive, ledger and quarantine kept under
    ``state``. Every step depends only on one city run's captures, so the export, which is returned, equals the
    batch job's."""
    _run_whole_job(spark, source, ledger, archive, state, only_pending=False)
    return _exported(spark, state)


def pending_cities_stream(spark: SparkSession, source: str, ledger: DataFrame, archive: DataFrame, state: str) -> DataFrame:
    """The whole job for the cities that ``ledger`` lists as unfinished before the stream begins.

    Returns ``entry_id``, the ``run_id`` and ``status`` that decided each city, and the number of ``records`` of
    an added one; all but the id are NULL while nothing is decided."""
    before = _run_whole_job(spark, source, ledger, archive, state, only_pending=True)
    decided = versions.read_latest(spark, f"{state}/decided", schema=OUTCOMES_SCHEMA).select("entry_id", "run_id", "status")
    counts = _exported(spark, state).groupBy("entry_id", "run_id").agg(F.count("*").alias("n"))
    cities = before.filter(is_pending()).select("entry_id").join(decided, "entry_id", "left")
    records = F.when(F.col("status") == T.ADDED, F.coalesce("n", F.lit(0))).alias("records")
    return cities.join(counts, ["entry_id", "run_id"], "left").select("entry_id", "run_id", "status", records)


# Reference SQL (DuckDB): the daily counts a caught-up stream ends with.
DAILY_CAPTURE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT capture_id, fetched_at, kind, html IS NULL AS failed FROM captures)
SELECT CAST(fetched_at AS DATE) AS day, kind, count(*) AS captures, count(*) FILTER (failed) AS failed_loads
FROM d GROUP BY ALL
"""
