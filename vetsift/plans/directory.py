"""The batch job: ledger and captured pages to the flat hospital export per city.

Steps, each a DataFrame-to-DataFrame operator:

1. search attempts per city run are reduced to an outcome; a run is exported when a counted
   attempt was a good results page (``export_runs``);
2. that page's embedded array becomes location rows with the seven fixed fields;
3. every detail page of the run is parsed and attached to the first location of its name;
   fields are merged per location, later pages winning field by field (``merge_detail_fields``);
4. records get all fourteen fields (``standardize``) and are flattened to text (``flatten``),
   with the ledger's state and title-cased city in front.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.functions.text import dict_text, join_list, run_stamp, title_case
from vetsift.operators import details as D
from vetsift.operators.attempts import ADDED, outcome_columns, search_attempts
from vetsift.functions import locations as L
from vetsift.operators.search import array_pages, location_rows, not_origin
from vetsift.session import materialise

# The fourteen record fields, in export order, with the location column each starts from.
RECORD_FIELDS = [
    ("Name", "name"), ("Address", "address"), ("Phone", "phone"), ("Latitude", "latitude"),
    ("Longitude", "longitude"), ("Distance", "distance"), ("Practice", "practice"),
    ("Website", "website"), ("Email", "email"), ("Social Media", "social"),
    ("Veterinarians", "veterinarians"), ("Species Treated", "species"),
    ("Hospital Hours", "hours"), ("Mission", "mission"),
]
EXPORT_COLUMNS = ["State", "City"] + [name for name, _ in RECORD_FIELDS]
DETAIL_FIELDS = ["website", "phone", "email", "social", "veterinarians", "species", "hours", "mission"]

_ENTRIES = "array<struct<key:string,value:string>>"


def results_of_attempts(runs: DataFrame) -> DataFrame:
    """Every city run's outcome (status, reason, attempts), its first search (first_at,
    first_capture_id) and the good results page among the counted attempts (capture_id, fetched_at;
    NULL without one), from its sorted attempts ``atts``."""
    good = F.try_element_at(F.filter("atts", lambda a: a["ok"]), F.lit(1))
    first = F.col("atts")[0]
    return runs.select(
        "entry_id", "run_id", *outcome_columns(),
        first["fetched_at"].alias("first_at"), first["capture_id"].alias("first_capture_id"),
        good["capture_id"].alias("capture_id"), good["fetched_at"].alias("fetched_at"),
    )


def run_results(captures: DataFrame) -> DataFrame:
    """The results of every city run that ``captures`` have a search of."""
    return results_of_attempts(search_attempts(captures))


def export_runs(captures: DataFrame) -> DataFrame:
    """City runs that end ``added``: entry_id, run_id and the good results page (capture_id,
    fetched_at) among the counted attempts."""
    return run_results(captures).filter(F.col("status") == ADDED).select("entry_id", "run_id", "capture_id", "fetched_at")


def exported_pages(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Each exported run's results page with its embedded array, read without another HTML pass."""
    pages = array_pages(captures).join(runs.select("capture_id"), "capture_id", "left_semi")
    return pages.dropDuplicates(["capture_id"])


def export_locations(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Location rows of each exported run's results page."""
    return location_rows(exported_pages(captures, runs))


def matched_details(captures: DataFrame, locations: DataFrame) -> DataFrame:
    """Parsed detail pages attached to the first location of their stripped name in the run."""
    firsts = locations.groupBy("entry_id", "run_id", F.col("name").alias("hospital")).agg(F.min("pos").alias("pos"))
    pages = D.detail_pages(captures, dedup=False)
    parsed = pages.select("capture_id", "entry_id", "run_id", "fetched_at", "hospital", *D.detail_record())
    parsed = parsed.dropDuplicates(["capture_id"])
    return parsed.join(firsts, ["entry_id", "run_id", "hospital"])


def merge_detail_fields(matched: DataFrame) -> DataFrame:
    """Per location (entry_id, run_id, pos): each field from the latest page that wrote it, by
    (fetched_at, capture_id). A page that wrote ``N/A`` still wins; NULL means not written."""
    order = F.struct("fetched_at", "capture_id")
    aggs = [F.max_by(f, F.when(F.col(f).isNotNull(), order)).alias(f) for f in DETAIL_FIELDS]
    return matched.groupBy("entry_id", "run_id", "pos").agg(*aggs, F.count("*").alias("detail_pages"))


def enriched_locations(locations: DataFrame, merged: DataFrame) -> DataFrame:
    """Every location row with the fields that its detail pages wrote; a phone they wrote replaces the listed
    one. Fields no page wrote are NULL, and ``detail_pages`` counts the pages."""
    rows = locations.join(merged.withColumnRenamed("phone", "detail_phone"), ["entry_id", "run_id", "pos"], "left")
    phone, pages = F.coalesce("detail_phone", "phone"), F.coalesce("detail_pages", F.lit(0))
    return rows.withColumns({"phone": phone, "detail_pages": pages}).drop("detail_phone")


def standardize(locations: DataFrame) -> DataFrame:
    """Enriched locations as records with all fourteen fields. Absent fields take the site's defaults (``N/A``,
    an empty list or an empty mapping); explicit JSON nulls stay NULL. ``social_written`` tells whether a page
    set Social Media, since an unset one is exported as empty text."""
    empty_list = F.array().cast("array<string>")
    empty_map = F.array().cast(_ENTRIES)
    return locations.select(
        "entry_id", "run_id", "capture_id", "pos", F.col("social").isNotNull().alias("social_written"),
        F.col("name").alias("Name"),
        F.col("address").alias("Address"),
        F.col("phone").alias("Phone"),
        F.col("latitude").alias("Latitude"),
        F.col("longitude").alias("Longitude"),
        F.col("distance").alias("Distance"),
        F.col("practice").alias("Practice"),
        F.coalesce("website", F.lit("N/A")).alias("Website"),
        F.coalesce("email", F.lit("N/A")).alias("Email"),
        F.coalesce("social", empty_map).alias("Social Media"),
        F.coalesce("veterinarians", empty_list).alias("Veterinarians"),
        F.coalesce("species", empty_list).alias("Species Treated"),
        F.coalesce("hours", empty_map).alias("Hospital Hours"),
        F.coalesce("mission", F.lit("N/A")).alias("Mission"),
    )


def flatten(records: DataFrame) -> DataFrame:
    """Export text: lists joined with ``'; '``, mappings in Python's dict print form, an unset
    Social Media as the empty string; scalars unchanged."""
    out = []
    for name, _ in RECORD_FIELDS:
        c = F.col(f"`{name}`")
        if name in ("Veterinarians", "Species Treated"):
            c = join_list(c)
        elif name == "Hospital Hours":
            c = dict_text(c)
        elif name == "Social Media":
            c = F.when(F.col("social_written"), dict_text(c)).otherwise("")
        out.append(c.alias(name))
    keys = [k for k in ("entry_id", "run_id", "capture_id", "pos", "State", "City") if k in records.columns]
    return records.select(*keys, *out)


def with_city(records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Put the ledger's state as given and its city title-cased in front."""
    names = ledger.select("entry_id", F.col("state").alias("State"), title_case("city").alias("City"))
    return records.join(names, "entry_id", "left")


def build_records(captures: DataFrame, runs: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(runs, locations, standardized records) of every exported city run; ``runs`` may be given
    when already computed."""
    runs = materialise(export_runs(captures)) if runs is None else runs
    locations = export_locations(captures, runs)
    merged = merge_detail_fields(matched_details(captures, locations))
    return runs, locations, standardize(enriched_locations(locations, merged))


def build_directory(captures: DataFrame, ledger: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """The 16-column export of every city run that was added, with entry_id, run_id and pos."""
    _, _, records = build_records(captures, runs)
    flat = flatten(with_city(records, ledger))
    return flat.select("entry_id", "run_id", "pos", *[F.col(f"`{c}`") for c in EXPORT_COLUMNS])


def export_file_name(city: Column, state: Column, at: Column, entry_id: Column, run_id: Column) -> Column:
    """``{city}_{state}_{yyyyMMdd_HHmmss}_{entry_id}_{run_id}.xlsx`` from the raw ledger text: one name per
    city run, also where a city is listed twice. Path separators in the text are replaced so a name can
    never leave its folder."""
    base = F.concat_ws("_", city, state, run_stamp(at), entry_id, run_id)
    return F.concat(F.regexp_replace(base, "[/\\\\]", "-"), F.lit(".xlsx"))


def export_listing(captures: DataFrame, ledger: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """One row per exported city run: entry_id, run_id, file_name and row_count (array entries
    whose name does not hold the origin marker)."""
    runs = export_runs(captures) if runs is None else runs
    counts = exported_pages(captures, runs).select(
        "capture_id",
        F.size(F.filter("elements", lambda e: not_origin(L.as_object(e)))).cast("long").alias("row_count"),
    )
    named = runs.join(counts, "capture_id").join(ledger.select("entry_id", "city", "state", "country"), "entry_id")
    return named.select(
        "entry_id", "run_id", export_file_name(*map(F.col, ("city", "state", "fetched_at", "entry_id", "run_id"))).alias("file_name"),
        "row_count",
    )


def phone_override_conflicts(captures: DataFrame) -> DataFrame:
    """Locations whose exported phone, written by a detail page (``N/A`` included), differs from
    the phone in the search data."""
    runs = materialise(export_runs(captures))
    locations = export_locations(captures, runs)
    merged = merge_detail_fields(matched_details(captures, locations))
    df = locations.join(merged.select("entry_id", "run_id", "pos", F.col("phone").alias("detail_phone")), ["entry_id", "run_id", "pos"])
    return df.filter(F.col("detail_phone").isNotNull() & ~F.col("detail_phone").eqNullSafe(F.col("phone"))).select(
        "entry_id", "run_id", "capture_id", "pos", "name", F.col("phone").alias("search_phone"), "detail_phone"
    )


def write_exports(
    captures: DataFrame, ledger: DataFrame, folder: str, runs: DataFrame | None = None, export: DataFrame | None = None
) -> DataFrame:
    """Write one workbook per added city run under ``folder``, partitioned by country and state
    (``country=<c>/State=<s>/<file_name>``): a header row and the 16 text columns, rows in array
    order. Returns the listing with each written path. ``runs`` and their ``export`` may be given when
    already computed."""
    from vetsift.sources.workbooks import write_workbooks

    runs = materialise(export_runs(captures)) if runs is None else runs
    export = build_directory(captures, ledger, runs) if export is None else export
    listing = export_listing(captures, ledger, runs)
    places = ledger.select("entry_id", "country", F.col("state").alias("_state"))
    # a run without records keeps one row without a position, which gives a file of headers only
    rows = listing.select("entry_id", "run_id", "file_name").join(export, ["entry_id", "run_id"], "left").join(places, "entry_id")
    rows = rows.withColumn(
        "_path",
        F.concat(
            F.lit("country="), F.regexp_replace("country", "[/\\\\]", "-"),
            F.lit("/State="), F.regexp_replace("_state", "[/\\\\]", "-"),
            F.lit("/"), F.col("file_name"),
        ),
    ).withColumn("_sheet", F.lit("Sheet1"))
    written = write_workbooks(rows, folder, "_path", "_sheet", "pos", EXPORT_COLUMNS)
    keys = rows.select("entry_id", "run_id", F.col("_path").alias("file")).distinct()
    files = keys.join(written.select("file", "path"), "file").drop("file")
    return listing.join(files, ["entry_id", "run_id"]).select("entry_id", "run_id", "file_name", "row_count", "path")
