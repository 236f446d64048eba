"""Search pages: classification, validity, the embedded locations and the results list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.functions import sql as _S
from vetsift.functions.text import strip, strip_all
from vetsift.sources.pages import embedded_text, is_loaded, search_captures, with_search_facts
from vetsift.sources.tables import once_per_capture

# Status texts of the site's locator element, tested in this order.
RESULTS_MARKER = "You are here"
NO_RESULTS_MARKER = "Please refine your search criteria"
BLOCKED_MARKER = "we could not verify your request"
# Text of a repeated search that did not go through.
REFRESH_FAILED_MARKER = "try again"


def page_class(page="page") -> Column:
    """``results``, ``no_results``, ``blocked`` or ``unknown`` from the first locator element's text;
    ``failed`` when the page did not load or has no locator element."""
    p = F.col(page) if isinstance(page, str) else page
    t = p["locator_text"]
    return (
        F.when(p.isNull() | ~p["locator_found"], F.lit("failed"))
        .when(t.contains(RESULTS_MARKER), F.lit("results"))
        .when(t.contains(NO_RESULTS_MARKER), F.lit("no_results"))
        .when(t.contains(BLOCKED_MARKER), F.lit("blocked"))
        .otherwise(F.lit("unknown"))
    )


def refresh_class(page="page") -> Column:
    """``failed`` for a missing page or locator, or text saying ``try again``; else ``refreshed``."""
    p = F.col(page) if isinstance(page, str) else page
    return F.when(
        p.isNull() | ~p["locator_found"] | p["locator_text"].contains(REFRESH_FAILED_MARKER),
        F.lit("failed"),
    ).otherwise(F.lit("refreshed"))


def search_pages(captures: DataFrame, kinds=("search",), dedup: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Search captures with their page facts.

    Columns: capture_id, entry_id, run_id, kind, fetched_at, array_text, page (facts struct),
    elements (``array<variant>``, NULL unless the array text is a strict JSON array), page_class,
    ok (a results page with a results list and an array of objects whose names are absent or
    strings) and archivable (a results page with a results list whose array text parses). Columns named in ``also``
    are kept.
    """
    df = search_captures(captures, kinds, also)
    if dedup:
        df = once_per_capture(df)
    parsed = L.parse_strict("array_text")
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("elements", L.as_array("_parsed"))
        .withColumn("page_class", page_class())
        .withColumn("has_list", F.coalesce(F.col("page")["results_list"], F.lit(False)))
        .withColumn(
            "ok",
            (F.col("page_class") == "results")
            & F.col("has_list")
            & F.coalesce(L.array_of_named_objects("elements"), F.lit(False)),
        )
        .withColumn(
            "archivable",
            (F.col("page_class") == "results") & F.col("has_list") & F.col("_parsed").isNotNull(),
        )
        .drop("_parsed")
    )


def classify_search_pages(captures: DataFrame) -> DataFrame:
    """Class of every search capture by the first locator element's text."""
    df = captures.filter(F.col("kind") == "search").select("capture_id", "entry_id", "run_id", "html")
    df = with_search_facts(df).select("capture_id", "entry_id", "run_id", page_class().alias("page_class"))
    return once_per_capture(df)


def classify_refresh_pages(captures: DataFrame) -> DataFrame:
    """Refreshed or failed for every refresh capture."""
    df = captures.filter(F.col("kind") == "refresh").select("capture_id", "entry_id", "run_id", "html")
    df = with_search_facts(df).select(
        "capture_id", "entry_id", "run_id", refresh_class().alias("refresh_class")
    )
    return once_per_capture(df)


def embedded_locations_json(captures: DataFrame) -> DataFrame:
    """The embedded array text of every loaded search page and whether it is a strict JSON array.
    Needs no HTML parse: the pattern and the JSON parser are native."""
    df = captures.filter((F.col("kind") == "search") & F.col("html").isNotNull()).select(
        "capture_id", L.array_text("html").alias("array_text")
    )
    df = df.withColumn(
        "parses", F.coalesce(L.as_array(L.parse_strict("array_text")).isNotNull(), F.lit(False))
    )
    return once_per_capture(df)


def array_pages(captures: DataFrame) -> DataFrame:
    """Search pages whose embedded array parses: capture_id, entry_id, run_id, fetched_at and
    elements. Needs no HTML pass. Copies of a capture are not removed."""
    df = captures.filter((F.col("kind") == "search") & is_loaded(captures)).select(
        "capture_id", "entry_id", "run_id", "fetched_at",
        L.as_array(L.parse_strict(embedded_text(captures))).alias("elements"),
    )
    return df.filter(F.col("elements").isNotNull())


def location_elements(captures: DataFrame) -> DataFrame:
    """One row per element of each search page's parsable array (origin included): capture_id,
    entry_id, run_id, fetched_at, pos, obj (``map<string,variant>``, NULL for non-objects) and
    ``_elem``. Copies of a capture are not removed here; callers dedup on (capture_id, pos) once
    they have projected what they need."""
    return L.explode_objects(array_pages(captures))


def raw_location_entries(captures: DataFrame) -> DataFrame:
    """One row per element of each parsable array: type, string name and distinct key count."""
    df = location_elements(captures)
    elem = F.col("_elem")
    out = df.select(
        "capture_id",
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("obj").isNotNull(), F.lit("object"))
        .when(F.is_variant_null(elem), F.lit("null"))
        .otherwise(F.lit("other"))
        .alias("element_type"),
        F.when(L.name_is_string("obj"), L.value_text(F.col("obj")["name"])).alias("name"),
        F.when(F.col("obj").isNotNull(), F.size(F.map_keys("obj"))).cast("int").alias("key_count"),
    )
    return out.dropDuplicates(["capture_id", "pos"])


def not_origin(obj="obj") -> Column:
    """Objects whose name is absent or a string without the origin marker."""
    o = F.col(obj) if isinstance(obj, str) else obj
    t = L.value_type(o["name"])
    return (t == "absent") | ((t == "string") & ~L.value_text(o["name"]).contains(L.ORIGIN_MARKER))


def location_rows(valid: DataFrame) -> DataFrame:
    """Location rows of valid search pages: the seven fixed fields with the site's defaults, the
    searcher's own position dropped."""
    df = L.explode_objects(valid.select("capture_id", "entry_id", "run_id", "fetched_at", "elements"))
    df = df.filter(not_origin("obj"))
    o = F.col("obj")
    cols = [
        "capture_id", "entry_id", "run_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.coalesce(strip(L.value_text(o["name"])), F.lit("N/A")).alias("name"),
    ]
    cols += [L.field_or_na("obj", key).alias(out) for out, key in L.LOCATION_FIELDS]
    return df.select(*cols)


def search_locations(captures: DataFrame) -> DataFrame:
    """Location rows with the seven fixed fields from every valid search page."""
    valid = search_pages(captures, dedup=False).filter("ok")
    rows = location_rows(valid).drop("fetched_at")
    return rows.dropDuplicates(["capture_id", "pos"])


def listing_names(captures: DataFrame) -> DataFrame:
    """Names in each search page's results list, in page order, repeats kept."""
    df = captures.filter(F.col("kind") == "search").select("capture_id", "html")
    df = with_search_facts(df).filter(F.col("page")["results_div"])
    df = df.select("capture_id", F.posexplode(F.col("page")["list_names"]).alias("p", "raw"))
    out = df.select(
        "capture_id", (F.col("p") + 1).cast("int").alias("list_pos"), strip("raw").alias("name")
    )
    return out.dropDuplicates(["capture_id", "list_pos"])


def resolve_listing_links(captures: DataFrame) -> DataFrame:
    """Each listed name with the first result link whose bold text contains it. The links are found while the page is
    parsed, through an index of their texts, so names and links never meet pairwise."""
    df = search_captures(captures).filter(F.col("page")["results_div"])
    matched = F.arrays_zip(F.col("page")["list_names"].alias("name"), F.col("page")["name_links"].alias("link"))
    df = df.select("capture_id", F.col("page")["link_texts"].alias("links"), F.posexplode(matched).alias("p", "listed"))
    name, link_pos = strip("listed.name"), F.col("listed.link")
    out = df.select(
        "capture_id", (F.col("p") + 1).cast("int").alias("list_pos"), name.alias("name"), link_pos.alias("link_pos"),
        F.coalesce(strip(F.try_element_at("links", link_pos)) == name, F.lit(False)).alias("exact"),
    )
    return out.dropDuplicates(["capture_id", "list_pos"])


def data_names(elements="elements") -> Column:
    """Stripped string names of the array's objects, the origin excluded."""
    objs = F.transform(F.col(elements), lambda e: L.as_object(e))
    named = F.filter(
        objs, lambda o: F.coalesce(L.name_is_string(o) & ~L.is_origin(o), F.lit(False))
    )
    return F.transform(named, lambda o: strip(L.value_text(o["name"])))


def listing_json_mismatch(captures: DataFrame) -> DataFrame:
    """Per valid search page, names only in the results list or only in the embedded data."""
    valid = search_pages(captures, dedup=False).filter("ok")
    df = valid.select(
        "capture_id",
        F.array_distinct(F.coalesce(strip_all(F.col("page")["list_names"]), F.array())).alias("shown"),
        F.array_distinct(data_names()).alias("data"),
    )
    df = once_per_capture(df)
    list_only = df.select(
        "capture_id", F.explode(F.array_except("shown", "data")).alias("name"), F.lit("list_only").alias("side")
    )
    data_only = df.select(
        "capture_id", F.explode(F.array_except("data", "shown")).alias("name"), F.lit("data_only").alias("side")
    )
    return list_only.unionByName(data_only)



# Reference SQL (DuckDB): the embedded array text of every loaded search page.
EMBEDDED_LOCATIONS_JSON_SQL = f"""
WITH c AS (SELECT DISTINCT capture_id, html FROM captures WHERE kind = 'search' AND html IS NOT NULL),
a AS (SELECT capture_id, nullif(regexp_extract(html, {_S.LOCATIONS_RE}, 1), '') AS array_text FROM c)
SELECT capture_id, array_text,
       {_S.is_json_array("array_text")} AS parses
FROM a
"""

# Reference SQL (DuckDB): one row per raw element of every parsable array.
RAW_LOCATION_ENTRIES_SQL = "WITH " + _S.ELEMENTS_CTE + """
SELECT capture_id, CAST(pos AS INTEGER) AS pos,
       CASE json_type(e) WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'other' END AS element_type,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.name')) = 'VARCHAR'
            THEN json_extract_string(e, '$.name') END AS name,
       CASE WHEN json_type(e) = 'OBJECT' THEN CAST(len(list_distinct(json_keys(e))) AS INTEGER) END AS key_count
FROM el
"""
