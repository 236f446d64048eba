"""Periods of blocked searches against a loop over all searches in order."""

import datetime
import itertools
import random

from vetsift.operators.blocked_periods import blocked_search_periods, periods
from tests.pages import CAPTURES_DDL, capture, search_page


def test_periods_equal_a_loop(spark):
    rnd = random.Random(5)
    start = datetime.datetime(2024, 3, 30, 20)
    rows = [(i, rnd.randrange(9), start + datetime.timedelta(minutes=rnd.choice([i // 3, i * 7, 5])), rnd.random() < 0.7) for i in range(500)]
    rows += [(1000 + i, i % 4, start + datetime.timedelta(days=9, hours=i), True) for i in range(60)]
    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    want, place = [], 0
    for blocked, run in itertools.groupby(ordered, key=lambda r: r[3]):
        run = list(run)
        place += len(run)
        if blocked:
            after = ordered[place][2] if place < len(ordered) else None
            want.append((run[0][0], run[0][2], run[-1][2], len(run), len({r[1] for r in run}), after))
    rnd.shuffle(rows)
    got = periods(spark.createDataFrame(rows, "capture_id bigint, entry_id bigint, fetched_at timestamp_ntz, blocked boolean"))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert want[-1][3] >= 60 and want[-1][5] is None


def test_failed_loads_end_a_period_and_copies_count_once(spark):
    blocked = search_page("we could not verify your request")
    rows = [capture(1, 1, "r", "search", blocked, 1), capture(1, 1, "r", "search", blocked, 1), capture(2, 2, "r", "search", None, 2),
            capture(3, 1, "r", "refresh", None, 3), capture(4, 1, "r", "search", blocked, 4), capture(5, 1, "s", "search", blocked, 5)]
    got = blocked_search_periods(spark.createDataFrame(rows, CAPTURES_DDL)).select("first_capture_id", "searches", "cities")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1), (4, 2, 1)]
    assert blocked_search_periods(spark.createDataFrame([], CAPTURES_DDL)).count() == 0
