"""What a stream remembers of each city run: the search attempts that count, and where its captures were stored.

Only the earliest four attempts decide a run, so its state never holds more, however often the city is
searched. An attempt that was pushed out is later than these four and would be pushed out again, so captures may
arrive late or twice. A batch reads and writes the state of the runs that it has captures of, and no other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from vetsift.operators.attempts import ATTEMPT_BUDGET

ATTEMPT = "fetched_at string, capture_id bigint, page_class string, ok boolean"
FIELDS = [field.split()[0] for field in ATTEMPT.split(", ")]
STATES = (
    "entry_id bigint, run_id string, "
    "atts array<struct<fetched_at:string,capture_id:bigint,page_class:string,ok:boolean>>, places array<bigint>"
)
# Times as text, which sorts like the times and has no time zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


class RunState(StatefulProcessor):
    """Keeps ``attempts`` and ``places`` of one city run and gives both again after each batch."""

    def __init__(self, budget: int) -> None:
        self.budget = budget

    def init(self, handle) -> None:
        self.attempts = handle.getListState("attempts", ATTEMPT)
        self.places = handle.getListState("places", "place bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        earliest = {tuple(a) for a in self.attempts.get()} if self.attempts.exists() else set()
        places = {p[0] for p in self.places.get()} if self.places.exists() else set()
        for frame in rows:
            places.update(int(p) for p in frame["place"].unique())
            searches = frame[frame["page_class"].notna()]
            earliest.update((at, int(i), c, bool(ok)) for at, i, c, ok in zip(*(searches[f] for f in FIELDS)))
            earliest = set(heapq.nsmallest(self.budget, earliest))
        if earliest:
            self.attempts.put(sorted(earliest))
        self.places.put([(p,) for p in sorted(places)])
        found = [dict(zip(FIELDS, a)) for a in sorted(earliest)]
        yield pd.DataFrame({"entry_id": [key[0]], "run_id": [key[1]], "atts": [found], "places": [sorted(places)]})


def run_states(captures: DataFrame) -> DataFrame:
    """A stream of ``(entry_id, run_id, atts, places)`` for the city runs that each batch of ``captures`` touches, from all their
    captures so far. ``captures`` has ``entry_id``, ``run_id``, ``capture_id``, ``fetched_at``, ``page_class`` (NULL unless it is a search), ``ok``
    and ``place`` (a number that tells where the capture is stored)."""
    rows = captures.withColumn("fetched_at", F.date_format("fetched_at", TIME_FORMAT))
    runs = rows.select("entry_id", "run_id", *FIELDS, "place").groupBy("entry_id", "run_id")
    found = runs.transformWithStateInPandas(RunState(ATTEMPT_BUDGET), STATES, outputMode="Update", timeMode="None")

    def attempt(a):
        return F.struct(a["fetched_at"].cast("timestamp_ntz").alias("fetched_at"), a["capture_id"], a["page_class"], a["ok"])

    return found.withColumn("atts", F.transform("atts", attempt))
