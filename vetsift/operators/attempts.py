"""Attempts: what each city's searches and each hospital's detail pages came to.

A crawl run may load the same search or detail page several times; only the first few attempts
count. The compact attempt facts are first reduced to one row per capture (a partial
aggregation, so even a capture delivered a great many times collapses before any shuffle); then
"first four by (fetched_at, capture_id)" is a ``dense_rank() <= 4`` filter, which Spark plans as
a partial ``WindowGroupLimit`` before the shuffle, so a city with a third of all captures ships
at most four rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.functions.text import strip
from vetsift.operators.details import good_page
from vetsift.operators.search import array_pages, search_pages
from vetsift.session import materialise
from vetsift.sources.pages import detail_captures, is_loaded
from vetsift.sources.tables import once_per_capture

ATTEMPT_BUDGET = 4

ADDED = "added"
NOT_FOUND = "not found"


def first_attempts(df: DataFrame, keys: list[str], budget: int = ATTEMPT_BUDGET) -> DataFrame:
    """Rows of the first ``budget`` distinct captures per key, by (fetched_at, capture_id), with
    their rank ``rk``."""
    w = Window.partitionBy(*keys).orderBy("fetched_at", "capture_id")
    return df.withColumn("rk", F.dense_rank().over(w)).filter(F.col("rk") <= budget)


def _sorted_attempts(fields: list[str]) -> Column:
    return F.array_sort(F.collect_set(F.struct("rk", "capture_id", *fields)))


ATTEMPT_FACTS = ["entry_id", "run_id", "capture_id", "fetched_at", "page_class", "ok"]


def search_facts(captures: DataFrame) -> DataFrame:
    """The facts an outcome needs of each search capture: entry_id, run_id, capture_id,
    fetched_at, page_class and ok."""
    return once_per_capture(search_pages(captures, dedup=False).select(*ATTEMPT_FACTS))


def attempts_from_facts(facts: DataFrame) -> DataFrame:
    """Per (entry_id, run_id), the counted search attempts as a sorted array of
    (rk, capture_id, fetched_at, page_class, ok)."""
    counted = first_attempts(facts.select(*ATTEMPT_FACTS), ["entry_id", "run_id"])
    return counted.groupBy("entry_id", "run_id").agg(
        _sorted_attempts(["fetched_at", "page_class", "ok"]).alias("atts")
    )


def search_attempts(captures: DataFrame) -> DataFrame:
    """Per (entry_id, run_id), the counted search attempts of the captures."""
    return attempts_from_facts(search_facts(captures))


def outcome_columns(atts="atts") -> list[Column]:
    """Status, reason and attempts used from a run's sorted attempts.

    Attempts stop at the first good results page or a no-results page. ``added`` after a good
    page; ``not found`` when any attempt used was not a results page (blocked, unknown, failed or
    no results); otherwise no status. The reason is the class of the last status-setting attempt.
    """
    a = F.col(atts) if isinstance(atts, str) else atts
    stop = F.array_min(
        F.transform(a, lambda x, i: F.when(x["ok"] | (x["page_class"] == "no_results"), i + 1))
    )
    used = F.coalesce(stop, F.size(a))
    counted = F.slice(a, 1, used)
    status = (
        F.when(F.exists(counted, lambda x: x["ok"]), F.lit(ADDED))
        .when(F.exists(counted, lambda x: x["page_class"] != "results"), F.lit(NOT_FOUND))
    )
    setters = F.filter(counted, lambda x: x["ok"] | (x["page_class"] != "results"))
    reason = F.when(status.isNotNull(), F.try_element_at(setters, F.lit(-1))["page_class"])
    return [status.alias("status"), reason.alias("reason"), used.cast("int").alias("attempts")]


def city_outcomes(captures: DataFrame) -> DataFrame:
    """Status, reason and attempts used per (entry_id, run_id) from its first four search attempts."""
    runs = search_attempts(captures)
    return runs.select("entry_id", "run_id", *outcome_columns())


def run_outcomes(captures: DataFrame) -> DataFrame:
    """City outcomes with the time and id of each run's first search capture, for ordering runs."""
    return outcomes_from_facts(search_facts(captures))


def outcomes_from_facts(facts: DataFrame) -> DataFrame:
    """``run_outcomes`` from search-capture facts."""
    runs = attempts_from_facts(facts)
    first = F.col("atts")[0]
    return runs.select(
        "entry_id", "run_id", *outcome_columns(),
        first["fetched_at"].alias("first_at"), first["capture_id"].alias("first_capture_id"),
    )


def detail_attempts(captures: DataFrame) -> DataFrame:
    """Detail captures (loaded or not) with page facts, ``hospital`` and ``good``."""
    return detail_captures(captures).withColumn("hospital", strip("listed_name")).withColumn("good", good_page())


def resolve_detail_attempts(captures: DataFrame) -> DataFrame:
    """Per hospital opened in a run: attempts up to the first good detail page (four at most) and that page."""
    df = detail_attempts(captures).select("entry_id", "run_id", "hospital", "capture_id", "fetched_at", "good")
    counted = first_attempts(once_per_capture(df), ["entry_id", "run_id", "hospital"])
    grouped = counted.groupBy("entry_id", "run_id", "hospital").agg(_sorted_attempts(["good"]).alias("atts"))
    first_good = F.array_min(F.transform("atts", lambda x, i: F.when(x["good"], i + 1)))
    return grouped.select(
        "entry_id", "run_id", F.col("hospital").alias("listed_name"),
        F.coalesce(first_good, F.size("atts")).cast("int").alias("attempts_used"),
        F.try_element_at(F.col("atts"), first_good)["capture_id"].alias("good_capture_id"),
    )


def run_search_page(pages: DataFrame, flag: str) -> DataFrame:
    """Per (entry_id, run_id), the first search capture (by fetched_at, capture_id) meeting ``flag``."""
    return (
        pages.filter(F.col(flag))
        .groupBy("entry_id", "run_id")
        .agg(F.min_by("capture_id", F.struct("fetched_at", "capture_id")).alias("search_capture_id"))
    )


def location_names(pages: DataFrame) -> DataFrame:
    """(capture_id, name, pos): smallest array position of each stripped string name of a page,
    the origin excluded."""
    df = L.explode_objects(pages.select("capture_id", "elements"))
    df = df.filter(F.coalesce(L.name_is_string("obj") & ~L.is_origin("obj"), F.lit(False)))
    df = df.select("capture_id", strip(L.value_text(F.col("obj")["name"])).alias("name"), "pos")
    return df.groupBy("capture_id", "name").agg(F.min("pos").cast("int").alias("matched_pos"))


def match_details(captures: DataFrame) -> DataFrame:
    """Each loaded detail page with the location row it enriches: the first location of the same
    stripped name on its run's search page. ``matched_pos`` is NULL for an orphan."""
    runs = materialise(run_search_page(search_pages(captures, dedup=False), "ok"))
    names = location_names(array_pages(captures).join(runs.select(F.col("search_capture_id").alias("capture_id")), "capture_id", "left_semi"))
    details = (
        captures.filter((F.col("kind") == "detail") & is_loaded(captures))
        .select("capture_id", "entry_id", "run_id", strip("listed_name").alias("hospital"))
    )
    details = once_per_capture(details)
    joined = details.join(runs, ["entry_id", "run_id"], "left").join(
        names.withColumnRenamed("capture_id", "search_capture_id").withColumnRenamed("name", "hospital"),
        ["search_capture_id", "hospital"],
        "left",
    )
    return joined.select("capture_id", "entry_id", "run_id", "search_capture_id", "matched_pos")


def orphan_details(matched: DataFrame) -> DataFrame:
    """Detail pages that enrich no location row."""
    return matched.filter(F.col("matched_pos").isNull())


def detail_coverage_per_city(captures: DataFrame) -> DataFrame:
    """Per city run with a results list: names listed, names opened, names with a good detail page."""
    pages = search_pages(captures, dedup=False).withColumn("has_div", F.coalesce(F.col("page")["results_div"], F.lit(False)))
    listed = (
        pages.filter("has_div")
        .groupBy("entry_id", "run_id")
        .agg(F.min_by(F.col("page")["list_names"], F.struct("fetched_at", "capture_id")).alias("names"))
        .select(
            "entry_id", "run_id",
            F.explode_outer(F.array_distinct(F.transform("names", lambda n: strip(n)))).alias("hospital"),
        )
    )
    opened = (
        detail_attempts(captures)
        .groupBy("entry_id", "run_id", "hospital")
        .agg(F.max(F.col("good").cast("int")).alias("good"))
    )
    joined = listed.join(opened, ["entry_id", "run_id", "hospital"], "left")
    return joined.groupBy("entry_id", "run_id").agg(
        F.count("hospital").alias("listed"),
        F.count("good").alias("opened"),
        F.sum(F.coalesce(F.col("good"), F.lit(0))).cast("long").alias("good"),
    )


def requeue_blocked_cities(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ledger rows marked not found whose last run's counted searches were blocked and never
    reached a results or no-results page."""
    pages = once_per_capture(
        search_pages(captures, dedup=False).select("entry_id", "run_id", "capture_id", "fetched_at", "page_class")
    )
    last_run = pages.groupBy("entry_id").agg(
        F.max_by("run_id", F.struct("fetched_at", "capture_id")).alias("last_run_id")
    )
    counted = first_attempts(pages, ["entry_id", "run_id"]).groupBy("entry_id", "run_id").agg(
        F.max((F.col("page_class") == "blocked").cast("int")).alias("blocked"),
        F.max(F.col("page_class").isin("results", "no_results").cast("int")).alias("answered"),
    )
    runs = last_run.join(
        counted.withColumnRenamed("run_id", "last_run_id"), ["entry_id", "last_run_id"]
    ).filter((F.col("blocked") == 1) & (F.col("answered") == 0))
    marked = ledger.filter(strip(F.coalesce("data", F.lit(""))) == NOT_FOUND)
    return marked.join(runs, "entry_id").select("entry_id", "country", "city", "state", "last_run_id")


