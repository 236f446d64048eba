"""The directory of a past day, against a plain Python reading of the tables."""

import datetime
import json
import os
import re

from vetsift.operators.archive import directory_as_of
from vetsift.sources.html_facts import search_facts
from vetsift.sources.tables import read_table

PATTERN = re.compile(r"var locations\s*=\s*(\[[\s\S]*?\]);")


def _entries(payload):
    """The array's entries, or None if no directory can be built from it."""
    def refuse(constant):
        raise ValueError(constant)

    try:
        entries = json.loads(payload or "", parse_constant=refuse)
    except ValueError:
        return None
    good = isinstance(entries, list) and all(isinstance(e, dict) and isinstance(e.get("name", ""), str) for e in entries)
    return entries if good else None


def test_past_days_equal_a_plain_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    archive, captures, ledger = (read_table(spark, folder, t) for t in ("archive", "captures", "ledger"))
    keys = {r.entry_id: f"{r.city}_{r.state}" for r in ledger.collect()}
    found = [(r.key, r.day, 0, datetime.datetime.min, r.seq, r.payload) for r in archive.collect()]
    for r in captures.filter("kind = 'search' and html is not null").collect():
        facts, array = search_facts(r.html), PATTERN.search(r.html)
        if array and facts["results_list"] and "You are here" in (facts["locator_text"] or "") and r.entry_id in keys:
            found.append((keys[r.entry_id], r.fetched_at.date(), 1, r.fetched_at, r.capture_id, array[1]))
    found = sorted((f for f in found if _entries(f[5]) is not None), key=lambda f: f[:5])
    days = sorted({f[1] for f in found})
    for as_of in (days[len(days) // 3], days[-1]):
        latest = {f[0]: f for f in found if f[1] <= as_of}
        want = []
        for key, day, *_, payload in latest.values():
            for pos, e in enumerate(_entries(payload)):
                if "Your Location" not in e.get("name", ""):
                    want.append((key, pos, day, e.get("name", "N/A").strip(), e.get("address", "N/A"), e.get("phone", "N/A")))
        got = directory_as_of(archive, captures, ledger, as_of).drop("latitude", "longitude")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
        assert want
