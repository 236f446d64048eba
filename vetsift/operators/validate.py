"""Check every page against the structure extraction needs, each page on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.operators import details as D
from vetsift.operators.search import page_class
from vetsift.session import materialise
from vetsift.sources.pages import detail_captures, search_captures
from vetsift.sources.tables import once_per_capture

# Reason of a page that the HTML parser failed on.
UNPARSED = "page could not be parsed"


def search_verdicts(captures: DataFrame) -> DataFrame:
    """capture_id, kind, entry_id, verdict and reason of every search capture. A page that did not
    load is ``failed``; one without the results marker is ``skipped`` (it carries no data to
    check); a results page needs a results list and an array of objects with string or absent
    names."""
    df = search_captures(captures)
    elements = L.as_array(L.parse_strict("array_text"))
    has_list = F.coalesce(F.col("page")["results_list"], F.lit(False))
    reason = (
        F.when(F.col("page")["error"].isNotNull(), F.lit(UNPARSED))
        .when(~has_list, F.lit("no results list"))
        .when(F.col("array_text").isNull(), F.lit("no embedded locations array"))
        .when(elements.isNull() & (F.octet_length("array_text") >= L.LARGEST_VALUE), F.lit("locations array is too large to parse"))
        .when(elements.isNull(), F.lit("locations array is not strict JSON"))
        .when(~L.array_of_named_objects(elements), F.lit("location entry is not an object with a string name"))
    )
    cls = page_class()
    verdict = (
        F.when(F.col("page").isNull(), F.lit("failed"))
        .when((cls != "results") & F.col("page")["error"].isNull(), F.lit("skipped"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("quarantined"))
    )
    return df.select(
        "capture_id", "kind", "entry_id", verdict.alias("verdict"),
        F.when(verdict == "quarantined", reason).when(verdict == "failed", F.lit("page did not load")).alias("reason"),
    )


def detail_verdicts(captures: DataFrame) -> DataFrame:
    """Verdicts of detail captures: a page needs a contact card above the map, a section below
    it, an href on every social link and two cells in every hours row."""
    df = detail_captures(captures)
    p = F.col("page")
    broken = F.exists(D.cards(), lambda c: c["bad_hours"])
    reason = (
        F.when(p["error"].isNotNull(), F.lit(UNPARSED))
        .when(~D.has_contact(), F.lit("no contact card above the map"))
        .when(~p["below"], F.lit("no section below the map"))
        .when(~D.social_ok(), F.lit("social link without href"))
        .when(broken, F.lit("hours row with fewer than two cells"))
    )
    verdict = (
        F.when(p.isNull(), F.lit("failed"))
        .when(reason.isNull(), F.lit("accepted"))
        .otherwise(F.lit("quarantined"))
    )
    return df.select(
        "capture_id", "kind", "entry_id", verdict.alias("verdict"),
        F.when(verdict == "quarantined", reason).when(verdict == "failed", F.lit("page did not load")).alias("reason"),
    )


def validate_captures(captures: DataFrame) -> DataFrame:
    """Verdict and reason for every search and detail capture."""
    out = search_verdicts(captures).unionByName(detail_verdicts(captures))
    return once_per_capture(out).select("capture_id", "kind", "verdict", "reason")


def route_captures(captures: DataFrame, accepted_path: str, quarantine_path: str, parsed: DataFrame | None = None) -> DataFrame:
    """Write accepted pages and quarantined pages (with their reason) to separate outputs; a bad
    page never fails the job. Returns the verdicts. ``parsed`` may hold the captures as parsed before; otherwise every
    page is parsed once."""
    verdicts = materialise(validate_captures(captures if parsed is None else parsed))
    for verdict, path in (("accepted", accepted_path), ("quarantined", quarantine_path)):
        # Pages are only shuffled with those of their own verdict.
        wanted = verdicts.filter(F.col("verdict") == verdict).select("capture_id", "reason")
        pages = captures.join(wanted, "capture_id").dropDuplicates(["capture_id"])
        (pages.drop("reason") if verdict == "accepted" else pages).write.mode("overwrite").parquet(path)
    return verdicts
