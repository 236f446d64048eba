"""Streams end where the batch jobs end, also when stopped halfway and resumed."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import rows_of
from pages import CAPTURES_DDL, DETAIL_OAK, LEDGER_DDL, SEARCH_OFALLON, capture, ledger_row
from vetsift.operators import archive, attempts, reports, validate
from vetsift.plans import directory
from vetsift.sources.tables import SCHEMAS, read_table
from vetsift.streaming import captures as streams


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def _state(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


def _split_source(spark, root, scratch):
    """The capture table written as two files, the second holding later-arriving captures."""
    caps = read_table(spark, root, "captures")
    folder = os.path.join(scratch, f"source-{uuid.uuid4().hex}")
    cut = caps.approxQuantile("capture_id", [0.5], 0.0)[0]
    return caps, folder, cut


def _write_part(df, folder, name):
    tmp = folder + "-" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_daily_counts_resume_after_stop(spark, root, scratch):
    caps, folder, cut = _split_source(spark, root, scratch)
    state = _state(scratch, "counts")
    _write_part(caps.filter(F.col("capture_id") <= cut), folder, "part1")
    streams.daily_capture_counts(spark, folder, state)
    # a copy of an already-counted capture arrives again in the second file
    _write_part(caps.filter(F.col("capture_id") > cut).unionByName(caps.filter(F.col("capture_id") == cut)), folder, "part2")
    got = streams.daily_capture_counts(spark, folder, state)
    want = (
        reports.once_per_capture(caps.select("capture_id", "fetched_at", "kind", "html"))
        .groupBy(F.to_date("fetched_at").alias("day"), "kind")
        .agg(F.count("*").alias("captures"), F.count_if(F.col("html").isNull()).alias("failed_loads"))
    )
    assert rows_of(got) == rows_of(want)


def test_city_status_resume_equals_batch(spark, root, scratch):
    caps, folder, cut = _split_source(spark, root, scratch)
    state = _state(scratch, "status")
    ledger = read_table(spark, root, "ledger")
    _write_part(caps.filter(F.col("capture_id") <= cut), folder, "part1")
    streams.city_status(spark, folder, ledger, state)
    _write_part(caps.filter(F.col("capture_id") > cut), folder, "part2")
    got = streams.city_status(spark, folder, ledger, state)
    assert rows_of(got) == rows_of(attempts.city_outcomes(caps))
    assert len(os.listdir(os.path.join(state, "ledger"))) >= 2


def test_archive_stream_equals_batch(spark, root, scratch):
    caps, folder, cut = _split_source(spark, root, scratch)
    ledger, old = read_table(spark, root, "ledger"), read_table(spark, root, "archive")
    state = _state(scratch, "archive")
    _write_part(caps.filter(F.col("capture_id") > cut), folder, "late")
    streams.archive_upsert(spark, folder, ledger, old, state)
    _write_part(caps.filter(F.col("capture_id") <= cut), folder, "early")
    got = streams.archive_upsert(spark, folder, ledger, old, state)
    want = archive.upsert_archive(old, archive.new_payloads(caps, ledger)).drop("is_new")
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_quarantine_stream_equals_batch(spark, root, scratch):
    caps = read_table(spark, root, "captures")
    got = streams.quarantine(spark, os.path.join(root, "captures.parquet"), _state(scratch, "quarantine"))
    verdicts = validate.validate_captures(caps).filter("verdict = 'quarantined'")
    assert sorted(r.capture_id for r in got.collect()) == sorted(r.capture_id for r in verdicts.collect())


def test_a_batch_reads_only_the_batches_of_its_runs(spark, scratch):
    ledger = spark.createDataFrame([ledger_row(i, "a", "IL", "") for i in range(5)], LEDGER_DDL)
    old = spark.createDataFrame([], SCHEMAS["archive"])
    folder, state = os.path.join(scratch, f"source-{uuid.uuid4().hex}"), _state(scratch, "directory")
    for i in range(4):
        _write_part(spark.createDataFrame([capture(i, i, "r1", "search", SEARCH_OFALLON, i)], CAPTURES_DDL), folder, f"part{i}")
        streams.directory_stream(spark, folder, ledger, old, state)
    # made up for the test: pages of other runs that can't be read any more
    for i in (1, 2):
        stored = os.path.join(state, "pages", f"batch={i:012d}")
        for name in os.listdir(stored):
            with open(os.path.join(stored, name), "wb") as fh:
                fh.write(b"unreadable")
    late = capture(9, 0, "r1", "detail", DETAIL_OAK, 9, listed_name="Oak Vet")
    _write_part(spark.createDataFrame([late], CAPTURES_DDL), folder, "part9")
    found = streams.directory_stream(spark, folder, ledger, old, state).collect()
    assert len(found) == 12
    assert {(r.entry_id, r.Website) for r in found if r.pos == 1} == {(0, "https://oak.example.com"), *((i, "N/A") for i in (1, 2, 3))}
