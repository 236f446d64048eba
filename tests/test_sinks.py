"""Writing steps: archive days rewritten only when touched, idempotent snapshot merge, routing."""

import datetime
import os
import uuid

from pyspark.sql import functions as F

from helpers import rows_of
from pages import CAPTURES_DDL, LEDGER_DDL, SEARCH_OFALLON, capture, detail_page, ledger_row
from vetsift.operators import archive, history, validate

ARCHIVE_DDL = "seq bigint, day date, key string, country string, payload string"


def _files(folder):
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(base, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def test_archive_write_touches_only_days_with_new_payloads(spark, scratch):
    folder = os.path.join(scratch, f"archive-{uuid.uuid4().hex}")
    old = spark.createDataFrame(
        [
            (1, datetime.date(2024, 2, 1), "o'fallon_IL", "United States", "[truncated"),
            (2, datetime.date(2024, 3, 1), "o'fallon_IL", None, '[{"name": "Old"}]'),
        ],
        ARCHIVE_DDL,
    )
    old.drop("seq").write.partitionBy("day").parquet(folder)
    before = _files(folder)
    caps = spark.createDataFrame([capture(9, 7, "r1", "search", SEARCH_OFALLON, 0)], CAPTURES_DDL)
    ledger = spark.createDataFrame([ledger_row(7, "o'fallon", "IL", "")], LEDGER_DDL)
    merged = archive.upsert_archive(old, archive.new_payloads(caps, ledger))
    archive.write_archive(merged, folder)
    after = _files(folder)
    feb = [p for p in before if "day=2024-02-01" in p]
    assert feb and all(after.get(p) == before[p] for p in feb)
    back = spark.read.parquet(folder)
    assert back.filter("day = '2024-02-01'").first().payload == "[truncated"
    march = back.filter("day = '2024-03-01'").first()
    assert march.payload.startswith("[\n  {\"name\": \"Your Location\"") and march.country == "United States"


def test_snapshot_merge_is_idempotent(spark):
    caps = spark.createDataFrame([capture(1, 7, "r1", "search", SEARCH_OFALLON, 0)], CAPTURES_DDL)
    seen = history.sightings(caps)
    once = history.merge_sightings(seen.limit(0), seen)
    twice = history.merge_sightings(once, seen)
    assert rows_of(history.snapshot(once)) == rows_of(history.snapshot(twice))
    assert {r.name: r.captures_seen for r in history.snapshot(twice).collect()} == {"Oak Vet": 1, "Elm Clinic": 1}


def test_routing_writes_separate_outputs(spark, scratch):
    caps = spark.createDataFrame(
        [
            capture(1, 7, "r1", "search", SEARCH_OFALLON, 0),
            capture(2, 7, "r1", "detail", detail_page(below=None), 1, listed_name="Oak Vet"),
            capture(3, 7, "r1", "detail", detail_page(), 2, listed_name="Elm Clinic"),
            capture(4, 7, "r1", "detail", None, 3, listed_name="Elm Clinic", error="TimeoutException"),
        ],
        CAPTURES_DDL,
    )
    good, bad = os.path.join(scratch, f"good-{uuid.uuid4().hex}"), os.path.join(scratch, f"bad-{uuid.uuid4().hex}")
    validate.route_captures(caps, good, bad)
    assert sorted(r.capture_id for r in spark.read.parquet(good).collect()) == [1, 3]
    quarantined = spark.read.parquet(bad).select("capture_id", "reason").collect()
    assert [(r.capture_id, r.reason) for r in quarantined] == [(2, "no section below the map")]
    verdicts = {r.capture_id: r.verdict for r in validate.validate_captures(caps).collect()}
    assert verdicts == {1: "accepted", 2: "quarantined", 3: "accepted", 4: "failed"}
    assert validate.validate_captures(caps).filter(F.col("verdict") == "skipped").count() == 0


def test_run_batch_writes_every_output(spark, scratch, data_root):
    from vetsift.plans.batch import run_batch

    out = os.path.join(scratch, f"batch-{uuid.uuid4().hex}")
    result = run_batch(spark, os.path.join(data_root, "sf0.001"), out, os.path.join(out, "ledger"), os.path.join(out, "archive"))
    assert result["ledger_version"] == 1 and result["export_files"] > 0
    for part in ("export", "workbooks", "outcomes", "accepted", "quarantine", "archive", "ledger"):
        assert os.path.isdir(os.path.join(out, part)), part
    assert spark.read.parquet(os.path.join(out, "export")).count() > 0


def test_daily_json_files_read_back(spark, scratch):
    from vetsift.operators.archive import read_daily_json, unreadable_daily_json

    folder = os.path.join(scratch, f"json-{uuid.uuid4().hex}")
    os.makedirs(folder)
    with open(os.path.join(folder, "locations_json_20240301.json"), "w", encoding="utf-8") as fh:
        fh.write('{\n    "o\'fallon_IL": [{"name": "Your Location"}, {"name": "Oak Vet", "lat": 38.6}],\n    "nome_AK": []\n}')
    with open(os.path.join(folder, "locations_json_20240302.json"), "w", encoding="utf-8") as fh:
        fh.write('{"o\'fallon_IL": [')  # made up for the test: a truncated file
    with open(os.path.join(folder, "locations_json_20240303.json"), "w", encoding="utf-8") as fh:
        fh.write('{"nome_AK": []} {"b')  # made up for the test: a second write that was cut short
    rows = sorted((str(r.day), r.key, r.payload) for r in read_daily_json(spark, folder).collect())
    assert rows == [
        ("2024-03-01", "nome_AK", "[]"),
        ("2024-03-01", "o'fallon_IL", '[{"name":"Your Location"},{"lat":38.6,"name":"Oak Vet"}]'),
    ]
    assert {r.path[-13:] for r in unreadable_daily_json(spark, folder).collect()} == {"20240302.json", "20240303.json"}


def test_archive_days_are_not_scattered_over_files(spark, tmp_path):
    from vetsift.operators.archive import write_archive

    rows = spark.range(0, 400, 1, 8).selectExpr(
        "date_add(date'2024-01-01', cast(id % 10 as int)) day", "cast(id as string) key", "'US' country", "'[]' payload", "true is_new"
    )
    for only_new_days in (False, True):
        write_archive(rows, str(tmp_path / "archive"), only_new_days)
        assert len(list((tmp_path / "archive").glob("day=*/*.parquet"))) == 10
        assert spark.read.parquet(str(tmp_path / "archive")).distinct().count() == 400
