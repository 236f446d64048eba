"""A city run's search attempts reduced to a ledger status."""

import pytest

from pages import CAPTURES_DDL, capture, search_page
from vetsift.operators import attempts

RESULTS = search_page("You are here")
NO_RESULTS = search_page("Please refine your search criteria.", results_list=False)
BLOCKED = search_page("Sorry, we could not verify your request.", results_list=False)
BAD_JSON = search_page("You are here", array="[{'name': 'x'}]")

CASES = [
    ([RESULTS], ("added", "results", 1)),
    ([NO_RESULTS, RESULTS], ("not found", "no_results", 1)),
    ([BLOCKED, BLOCKED, BLOCKED, RESULTS], ("added", "results", 4)),
    ([BLOCKED] * 4 + [RESULTS], ("not found", "blocked", 4)),
    ([BAD_JSON] * 4, (None, None, 4)),
    ([BLOCKED] + [BAD_JSON] * 3, ("not found", "blocked", 4)),
    ([None, RESULTS], ("added", "results", 2)),
]


@pytest.mark.parametrize("pages,expected", CASES)
def test_city_outcome(spark, pages, expected):
    rows = [capture(i + 1, 1, "r", "search", html, i) for i, html in enumerate(pages)]
    caps = spark.createDataFrame(rows, CAPTURES_DDL)
    out = attempts.city_outcomes(caps).collect()
    assert [(r.status, r.reason, r.attempts) for r in out] == [expected]


def test_copies_take_one_attempt_slot(spark):
    rows = [capture(1, 1, "r", "search", BLOCKED, 0), capture(1, 1, "r", "search", BLOCKED, 0)]
    rows += [capture(i, 1, "r", "search", BLOCKED, i) for i in (2, 3)] + [capture(4, 1, "r", "search", RESULTS, 4)]
    out = attempts.city_outcomes(spark.createDataFrame(rows, CAPTURES_DDL)).collect()
    assert [(r.status, r.attempts) for r in out] == [("added", 4)]


def test_detail_attempts_stop_at_first_good_page(spark):
    good = '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"></div></div><div id="HospitalLocatorDetailsBelowMap"></div>'
    rows = [
        capture(1, 1, "r", "detail", None, 0, listed_name="Oak"),
        capture(2, 1, "r", "detail", "<p>broken</p>", 1, listed_name=" Oak"),
        capture(3, 1, "r", "detail", good, 2, listed_name="Oak\n"),
        capture(4, 1, "r", "detail", good, 3, listed_name="Oak"),
    ]
    out = attempts.resolve_detail_attempts(spark.createDataFrame(rows, CAPTURES_DDL)).collect()
    assert [(r.listed_name, r.attempts_used, r.good_capture_id) for r in out] == [("Oak", 3, 3)]


def test_coverage_keeps_runs_with_an_empty_list(spark):
    empty = search_page("You are here")
    listed = ('<div class="hospital-locator">You are here<div id="hospitalLocatorResultsList">'
              '<a class="recno-lookup"><strong>Oak</strong></a><a class="recno-lookup"> Elm </a></div></div>')
    good = '<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"></div></div><div id="HospitalLocatorDetailsBelowMap"></div>'
    rows = [
        capture(1, 1, "a", "search", empty, 0),
        capture(2, 2, "b", "search", listed, 0),
        capture(3, 2, "b", "detail", None, 1, listed_name="Oak"),
        capture(4, 2, "b", "detail", good, 2, listed_name="Elm"),
    ]
    out = attempts.detail_coverage_per_city(spark.createDataFrame(rows, CAPTURES_DDL)).collect()
    got = sorted((r.entry_id, r.listed, r.opened, r.good) for r in out)
    assert got == [(1, 0, 0, 0), (2, 2, 2, 1)]


def test_refresh_classes(spark):
    rows = [
        capture(1, 1, "r", "refresh", '<div class="hospital-locator">Showing updated results</div>', 0),
        capture(2, 1, "r", "refresh", '<div class="hospital-locator">Please try again later</div>', 1),
        capture(3, 1, "r", "refresh", "<p>no locator</p>", 2),
        capture(4, 1, "r", "refresh", None, 3),
    ]
    from vetsift.operators import search

    out = {r.capture_id: r.refresh_class for r in search.classify_refresh_pages(spark.createDataFrame(rows, CAPTURES_DDL)).collect()}
    assert out == {1: "refreshed", 2: "failed", 3: "failed", 4: "failed"}


def test_requeue_only_cities_blocked_every_counted_time(spark):
    from pages import LEDGER_DDL, ledger_row

    rows = [capture(i, 1, "r2", "search", BLOCKED, i) for i in range(1, 5)]
    rows += [capture(10, 2, "r1", "search", BLOCKED, 0), capture(11, 2, "r1", "search", NO_RESULTS, 1)]
    rows += [capture(20, 3, "r1", "search", BLOCKED, 0)]
    ledger = spark.createDataFrame(
        [ledger_row(1, "a", "IL", " not found"), ledger_row(2, "b", "IL", "not found"), ledger_row(3, "c", "IL", "added")],
        LEDGER_DDL,
    )
    out = attempts.requeue_blocked_cities(spark.createDataFrame(rows, CAPTURES_DDL), ledger).collect()
    assert [(r.entry_id, r.last_run_id) for r in out] == [(1, "r2")]
