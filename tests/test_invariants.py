"""Properties that hold whatever the data: row counts, partitioning, verdicts, idempotence."""

import os

from pyspark.sql import functions as F

from helpers import rows_of
from vetsift.operators import archive, attempts, search, validate
from vetsift.plans import directory
from vetsift.sources.tables import read_table


def _tables(spark, data_root, folder="odd"):
    root = os.path.join(data_root, folder)
    return read_table(spark, root, "captures"), read_table(spark, root, "ledger"), read_table(spark, root, "archive")


def test_enrichment_keeps_one_row_per_location(spark, data_root):
    caps, ledger, _ = _tables(spark, data_root)
    runs = directory.export_runs(caps)
    locations = directory.export_locations(caps, runs)
    export = directory.build_directory(caps, ledger)
    assert export.count() == locations.count()
    assert export.select("entry_id", "run_id", "pos").distinct().count() == export.count()


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    caps, ledger, _ = _tables(spark, data_root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(attempts.city_outcomes(caps)), rows_of(directory.build_directory(caps, ledger))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = rows_of(attempts.city_outcomes(caps)), rows_of(directory.build_directory(caps, ledger))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_every_page_gets_one_verdict(spark, data_root):
    caps, _, _ = _tables(spark, data_root)
    verdicts = validate.validate_captures(caps)
    pages = caps.filter("kind in ('search', 'detail')").select("capture_id").distinct()
    assert verdicts.count() == pages.count()
    assert {r.verdict for r in verdicts.select("verdict").distinct().collect()} <= {
        "accepted", "quarantined", "skipped", "failed"
    }


def test_archive_upsert_is_idempotent(spark, data_root):
    caps, ledger, old = _tables(spark, data_root)
    new = archive.new_payloads(caps, ledger)
    once = archive.upsert_archive(old, new).drop("is_new")
    as_archive = once.withColumn("seq", F.lit(0).cast("long"))
    twice = archive.upsert_archive(as_archive, new).drop("is_new")
    assert rows_of(once) == rows_of(twice.select(*once.columns))


def test_copies_never_double_count(spark, data_root):
    caps, _, _ = _tables(spark, data_root)
    doubled = caps.unionByName(caps)
    assert rows_of(search.search_locations(caps)) == rows_of(search.search_locations(doubled))
    assert rows_of(attempts.city_outcomes(caps)) == rows_of(attempts.city_outcomes(doubled))


def test_late_captures_with_sparse_ids_match_a_global_scan(spark):
    import datetime
    import random

    from pyspark.sql import Window
    from vetsift.operators import reports

    rnd = random.Random(5)
    base = datetime.datetime(2024, 1, 1)
    ids = sorted(rnd.sample(range(1, 1 << 62), 400))
    rows = []
    for i, cid in enumerate(ids):
        lag = rnd.randint(30, 200) if rnd.random() < 0.05 else 0
        rows.append((cid, 1, "r", "search", None, base + datetime.timedelta(hours=i - lag), None, None))
    caps = spark.createDataFrame(rows, "capture_id bigint, entry_id bigint, run_id string, kind string, listed_name string, fetched_at timestamp_ntz, html string, fetch_error string")
    got = rows_of(reports.late_capture_report(caps, buckets=16))
    w = Window.orderBy("capture_id").rowsBetween(Window.unboundedPreceding, -1)
    brute = caps.withColumn("seen", F.max("fetched_at").over(w)).withColumn(
        "lag_seconds", F.timestamp_diff("SECOND", F.col("fetched_at"), F.col("seen"))
    ).filter("lag_seconds > 86400").select("capture_id", "entry_id", "kind", "fetched_at", "lag_seconds")
    assert got == rows_of(brute) and len(got) > 0
