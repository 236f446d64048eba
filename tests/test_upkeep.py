"""Reports over all runs, and the batch run that is continued from where the last one stopped."""

import datetime
import os
import uuid

from pages import CAPTURES_DDL, DETAIL_OAK, LEDGER_DDL, SEARCH_OFALLON, capture, ledger_row, search_page
from vetsift.plans.batch import run_batch
from vetsift.sources import html_facts

BLOCKED = search_page("we could not verify your request")
DAY = 24 * 60


def _write(spark, folder, captures, ledger):
    spark.createDataFrame(captures, CAPTURES_DDL).write.parquet(f"{folder}/captures.parquet")
    spark.createDataFrame(ledger, LEDGER_DDL).write.parquet(f"{folder}/ledger.parquet")
    old = [(1, datetime.date(2024, 3, 1), "kept_AK", None, "[]")]
    spark.createDataFrame(old, "seq bigint, day date, key string, country string, payload string").write.parquet(f"{folder}/archive.parquet")


def test_second_batch_takes_only_unfinished_cities_and_keeps_the_archive(spark, scratch):
    base = os.path.join(scratch, f"runs-{uuid.uuid4().hex}")
    ledger = [ledger_row(7, "oak", "IL", None), ledger_row(8, "elm", "IL", ""), ledger_row(9, "fir", "IL", "added")]
    first = [capture(1, 7, "r1", "search", SEARCH_OFALLON, 0), capture(2, 9, "r1", "search", SEARCH_OFALLON, 1)]
    _write(spark, f"{base}/one", first, ledger)
    _write(spark, f"{base}/two", [*first, capture(3, 8, "r2", "search", SEARCH_OFALLON, 9)], ledger)
    store = f"{base}/ledger", f"{base}/archive"

    one = run_batch(spark, f"{base}/one", f"{base}/out-1", *store)
    assert sorted(map(tuple, one["cities"].collect())) == [(7, "r1", "added", 3), (8, None, None, None)]
    assert [tuple(r) for r in one["pages"].collect()] == [("search", "accepted", 1)]
    two = run_batch(spark, f"{base}/two", f"{base}/out-2", *store)
    assert [tuple(r) for r in two["cities"].collect()] == [(8, "r2", "added", 3)]
    assert (one["ledger_version"], two["ledger_version"], two["export_files"]) == (1, 2, 1)
    assert {r.key for r in spark.read.parquet(f"{base}/archive").collect()} == {"kept_AK", "oak_IL", "elm_IL"}


def test_each_page_is_parsed_once(spark, scratch, monkeypatch):
    base = os.path.join(scratch, f"runs-{uuid.uuid4().hex}")
    ledger = [ledger_row(7, "oak", "IL", None), ledger_row(8, "elm", "IL", "")]
    pages = [capture(1, 7, "r1", "search", SEARCH_OFALLON, 0), capture(2, 7, "r1", "detail", DETAIL_OAK, 1, listed_name="Oak Vet")]
    later = [capture(3, 8, "r2", "search", BLOCKED, 9), capture(4, 8, "r2", "search", SEARCH_OFALLON, 10)]
    _write(spark, f"{base}/one", [*pages, later[0]], ledger)
    _write(spark, f"{base}/two", [*pages, *later], ledger)
    log = os.path.join(base, "parsed")
    open(log, "w").close()

    for kind in ("search_facts", "detail_facts"):
        def counted(html, parse=getattr(html_facts, kind), kind=kind):
            with open(log, "a") as fh:
                fh.write(kind[0])
            return parse(html)

        monkeypatch.setattr(html_facts, kind, counted)

    def parsed(run, folder):
        before = os.path.getsize(log)
        run_batch(spark, f"{base}/{folder}", f"{base}/{run}", f"{base}/ledger-{run}", f"{base}/archive-{run}", f"{base}/pages")
        with open(log) as fh:
            return "".join(sorted(fh.read()[before:]))

    assert parsed("first", "one") == "dss"
    assert parsed("second", "two") == "s"
