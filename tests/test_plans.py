"""Physical plans: no pairwise joins, and no Python where the work is native."""

import contextlib
import io
import os

import pytest

from vetsift.functions.locations import array_text, parse_strict
from vetsift.plans import jobs

PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["radius_search", "match_details", "resolve_listing_links", "cities_without_nearby_hospital", "build_directory"])
def test_no_pairwise_joins(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(p in text for p in PAIRWISE)


@pytest.mark.parametrize("name", ["embedded_locations_json", "raw_location_entries", "location_key_completeness", "city_title_case", "pending_cities", "archive_entries", "radius_search"])
def test_native_queries_run_no_python(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert not any(p in text for p in PYTHON)


def test_scans_are_pruned_and_filtered(spark, data_root):
    text = plan_text(jobs.contact_details(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,detail), IsNotNull(html)]" in text
    assert "fetch_error" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_a_page_is_searched_once_for_its_locations(spark):
    pages = spark.createDataFrame([("var locations = [1];",), ("none",), (None,)], "html string")
    found = pages.select(parse_strict(array_text("html")).cast("string").alias("parsed"))
    assert plan_text(found).count("regexp_extract(") == 1
    assert [r.parsed for r in found.collect()] == ["[1]", None, None]
