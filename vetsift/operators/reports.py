"""Reports over captures: run summaries, data-quality profiles and per-state counts.

Copies of a capture are removed on compact projected rows (never on pages), and aggregations
that are joined to the ledger are reduced to one row per city first, so the join moves little.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.functions import sql as _S
from vetsift.functions.text import strip
from vetsift.operators import details as D
from vetsift.operators.search import location_elements, not_origin
from vetsift.sources.tables import once_per_capture

# Number of capture-id ranges the late-arrival scan is cut into; each range is sorted in one task.
LATE_BUCKETS = 1024
ONE_DAY_SECONDS = 86400


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated; local wall-clock timestamps are
    compared as they are, with no time-zone shift."""
    return F.timestamp_diff("SECOND", earlier, later).cast("long")


def ledger_state(ledger: DataFrame) -> DataFrame:
    """entry_id to state, upper-cased and stripped."""
    return ledger.select("entry_id", F.upper(strip("state")).alias("state"))


def dedup_captures(captures: DataFrame) -> DataFrame:
    """One row per capture_id with all columns and the number of deliveries."""
    cols = [c for c in captures.columns if c != "capture_id"]
    return captures.groupBy("capture_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count("*").cast("int").alias("copies")
    )


def repeated_deliveries(deduped: DataFrame) -> DataFrame:
    """How many deliveries were copies of an earlier one."""
    return deduped.agg(F.sum(F.col("copies") - 1).cast("long").alias("repeated_deliveries"))


def city_run_timeline(captures: DataFrame) -> DataFrame:
    """Per city run: first and last load, pages of each kind, failed loads, span."""
    df = once_per_capture(
        captures.select("capture_id", "entry_id", "run_id", "kind", "fetched_at", F.col("html").isNull().alias("failed"))
    )
    out = df.groupBy("entry_id", "run_id").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count_if(F.col("kind") == "search").alias("searches"),
        F.count_if(F.col("kind") == "refresh").alias("refreshes"),
        F.count_if(F.col("kind") == "detail").alias("details"),
        F.count_if("failed").alias("failed_loads"),
    )
    return out.withColumn("span_seconds", seconds_between(F.col("last_at"), F.col("first_at")))


def run_report(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per run, country and page kind: loads, failed loads and cities."""
    df = once_per_capture(
        captures.select("capture_id", "entry_id", "run_id", "kind", F.col("html").isNull().alias("failed"))
    )
    per_city = df.groupBy("run_id", "entry_id", "kind").agg(
        F.count("*").alias("captures"), F.count_if("failed").alias("failed_loads")
    )
    joined = per_city.join(ledger.select("entry_id", "country"), "entry_id", "left")
    return joined.groupBy("run_id", "country", "kind").agg(
        F.sum("captures").cast("long").alias("captures"),
        F.sum("failed_loads").cast("long").alias("failed_loads"),
        F.count("*").alias("cities"),
    )


def fetch_error_summary(captures: DataFrame) -> DataFrame:
    """Failed loads per page kind and error class, with cities and first and last time seen."""
    df = captures.filter(F.col("fetch_error").isNotNull()).select(
        "capture_id", "entry_id", "kind", "fetched_at",
        strip(F.substring_index("fetch_error", ":", 1)).alias("error_class"),
    )
    df = once_per_capture(df)
    return df.groupBy("kind", "error_class").agg(
        F.count("*").alias("captures"),
        F.count_distinct("entry_id").alias("cities"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def late_capture_report(captures: DataFrame, buckets: int = LATE_BUCKETS) -> DataFrame:
    """Captures loaded more than a day before the latest capture that arrived ahead of them.

    Arrival order is capture-id order. Instead of one global window (every row in one task), the
    ids are cut into ``buckets`` ranges at approximate quantiles (a list of at most ``buckets``
    numbers on the driver); the running maximum is taken inside each range, and a table of one
    row per range carries the maximum of all earlier ranges. Ranges are contiguous in id order,
    so the result is exact whatever the ids look like.
    """
    df = once_per_capture(captures.select("capture_id", "entry_id", "kind", "fetched_at"))
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile("capture_id", probs, 1.0 / (4 * buckets)))) or [0.0]
    bucketizer = Bucketizer(
        splits=[-float("inf")] + [float(c) for c in cuts] + [float("inf")],
        inputCol="_id", outputCol="bucket", handleInvalid="keep",
    )
    df = bucketizer.transform(df.withColumn("_id", F.col("capture_id").cast("double"))).drop("_id")
    within = Window.partitionBy("bucket").orderBy("capture_id").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("seen_in_bucket", F.max("fetched_at").over(within))
    maxima = df.groupBy("bucket").agg(F.max("fetched_at").alias("bucket_max"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = maxima.withColumn("seen_before", F.max("bucket_max").over(before)).select("bucket", "seen_before")
    df = df.join(prefix, "bucket")
    seen = F.greatest("seen_in_bucket", "seen_before")
    df = df.withColumn("lag_seconds", seconds_between(seen, F.col("fetched_at")))
    return df.filter(F.col("lag_seconds") > ONE_DAY_SECONDS).select(
        "capture_id", "entry_id", "kind", "fetched_at", "lag_seconds"
    )


def _element_rows(captures: DataFrame) -> DataFrame:
    """Location objects whose name is absent or a string without the origin marker."""
    df = location_elements(captures).filter(F.col("obj").isNotNull())
    return df.filter(not_origin("obj"))


KEY_PROFILE = ["address", "phone", "lat", "lng", "distance", "icon"]


def location_key_completeness(captures: DataFrame) -> DataFrame:
    """Per location field: elements, absent, null, number and string counts."""
    df = _element_rows(captures)
    df = df.select("capture_id", "pos", *[L.value_type(F.col("obj")[k]).alias(k) for k in KEY_PROFILE])
    df = df.dropDuplicates(["capture_id", "pos"])
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("field"), F.col(k).alias("t")) for k in KEY_PROFILE])).alias("s")
    ).select("s.field", "s.t")
    return stacked.groupBy("field").agg(
        F.count("*").alias("elements"),
        F.count_if(F.col("t") == "absent").alias("absent"),
        F.count_if(F.col("t") == "null").alias("nulls"),
        F.count_if(F.col("t") == "number").alias("numbers"),
        F.count_if(F.col("t") == "string").alias("strings"),
    )


def practice_mix_by_state(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed locations per state and practice type."""
    df = _element_rows(captures)
    icon = F.col("obj")["icon"]
    t = L.value_type(icon)
    practice = F.when(t == "string", L.value_text(icon)).when(t == "absent", F.lit("N/A"))
    df = df.select("capture_id", "pos", "entry_id", practice.alias("practice")).dropDuplicates(["capture_id", "pos"])
    per_city = df.groupBy("entry_id", "practice").agg(F.count("*").alias("locations"))
    joined = per_city.join(ledger_state(ledger), "entry_id")
    return joined.groupBy("state", "practice").agg(F.sum("locations").cast("long").alias("locations"))


def duplicate_hospital_listings(captures: DataFrame) -> DataFrame:
    """(name, address) listings seen for two or more cities."""
    df = _element_rows(captures)
    o = F.col("obj")
    df = df.filter((L.value_type(o["name"]) == "string") & (L.value_type(o["address"]) == "string"))
    listings = df.select(
        strip(L.value_text(o["name"])).alias("name"), L.value_text(o["address"]).alias("address"), "entry_id"
    ).distinct()
    return (
        listings.groupBy("name", "address")
        .agg(F.count("*").alias("cities"))
        .filter(F.col("cities") >= 2)
    )


def places(captures: DataFrame) -> DataFrame:
    """Geocoded places of every parsable search array, one row per (capture_id, pos): entry_id,
    name (stripped), lat, lng, distance (finite double or NULL)."""
    df = L.places(location_elements(captures).filter(F.col("obj").isNotNull()))
    df = df.select(
        "capture_id", F.col("pos").cast("int").alias("pos"), "entry_id", "name", "lat", "lng",
        L.finite_double(F.col("obj")["distance"]).alias("distance"),
    )
    return df.dropDuplicates(["capture_id", "pos"])


def approx_distinct_hospitals_by_state(captures: DataFrame, ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct (name, lat, lng) hospitals per state.

    Each city is reduced to one mergeable HyperLogLog sketch (``lg_k`` 14: about 0.8% standard
    error) before the ledger join, and the sketches are unioned per state. Copies of a capture
    cannot change a distinct count, so none are removed.
    """
    df = L.places(location_elements(captures).filter(F.col("obj").isNotNull()))
    df = df.select("entry_id", F.xxhash64("name", "lat", "lng").alias("h"))
    per_city = df.groupBy("entry_id").agg(F.hll_sketch_agg("h", lg_k).alias("sketch"))
    joined = per_city.join(ledger_state(ledger), "entry_id")
    return joined.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("hospitals")
    )


def approx_distance_quantiles(captures: DataFrame, ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per state: places with a stated distance, and approximate median and 90th percentile."""
    df = places(captures).filter(F.col("distance").isNotNull())
    joined = df.join(ledger_state(ledger), "entry_id")
    q = F.percentile_approx("distance", [0.5, 0.9], accuracy)
    return joined.groupBy("state").agg(F.count("*").alias("places"), q.alias("q")).select(
        "state", "places", F.col("q")[0].alias("p50_miles"), F.col("q")[1].alias("p90_miles")
    )


def email_domain_counts(captures: DataFrame) -> DataFrame:
    """Hospitals per email domain of the contact card's first mail link."""
    pages = D.detail_pages(captures, dedup=False).filter(D.has_contact())
    href = F.try_element_at(F.col("page")["mail_hrefs"], F.lit(1))
    email = strip(F.substring_index(F.replace(href, F.lit("mailto:"), F.lit("")), "?", 1))
    df = pages.select("entry_id", "hospital", email.alias("email")).filter(F.col("email").contains("@"))
    df = df.select("entry_id", "hospital", F.lower(F.substring_index("email", "@", -1)).alias("domain"))
    return df.distinct().groupBy("domain").agg(F.count("*").alias("hospitals"))


def social_platform_counts(captures: DataFrame) -> DataFrame:
    """Hospitals per social media label."""
    pages = D.detail_pages(captures, dedup=False).filter(D.has_contact() & D.social_ok())
    df = pages.select(
        "entry_id", "hospital", F.explode(F.transform(F.col("page")["socials"], lambda s: strip(s["label"]))).alias("label")
    )
    return df.distinct().groupBy("label").agg(F.count("*").alias("hospitals"))


def _card_items(captures: DataFrame, title: str) -> DataFrame:
    pages = D.detail_pages(captures, dedup=False).filter(F.col("page")["below"])
    items = D.card_list(F.col("used"), title)
    return pages.select("entry_id", "hospital", F.explode(items).alias("item")).distinct()


def species_by_state(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Hospitals treating each species, per state."""
    df = _card_items(captures, D.SPECIES_TITLE)
    joined = df.join(ledger_state(ledger), "entry_id")
    return joined.groupBy("state", F.col("item").alias("species")).agg(F.count("*").alias("hospitals"))


def vets_at_multiple_hospitals(captures: DataFrame) -> DataFrame:
    """Veterinarians listed by two or more hospitals."""
    df = _card_items(captures, D.VETS_TITLE)
    return (
        df.groupBy(F.col("item").alias("veterinarian"))
        .agg(F.count("*").alias("hospitals"))
        .filter(F.col("hospitals") >= 2)
    )



# Reference SQL (DuckDB): per city and run, first and last load and pages of each kind.
CITY_RUN_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT capture_id, entry_id, run_id, kind, fetched_at, html IS NULL AS failed FROM captures)
SELECT entry_id, run_id, min(fetched_at) AS first_at, max(fetched_at) AS last_at,
       count(*) FILTER (kind = 'search') AS searches, count(*) FILTER (kind = 'refresh') AS refreshes,
       count(*) FILTER (kind = 'detail') AS details, count(*) FILTER (failed) AS failed_loads,
       CAST(epoch(max(fetched_at)) - epoch(min(fetched_at)) AS BIGINT) AS span_seconds
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB): per run, country and kind.
RUN_REPORT_SQL = """
WITH d AS (SELECT DISTINCT capture_id, entry_id, run_id, kind, html IS NULL AS failed FROM captures)
SELECT run_id, l.country, kind, count(*) AS captures, count(*) FILTER (failed) AS failed_loads,
       count(DISTINCT d.entry_id) AS cities
FROM d LEFT JOIN ledger l USING (entry_id) GROUP BY ALL
"""

# Reference SQL (DuckDB): failed loads by kind and error class.
FETCH_ERROR_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT capture_id, entry_id, kind, fetched_at, fetch_error FROM captures WHERE fetch_error IS NOT NULL)
SELECT kind, {_S.strip("split_part(fetch_error, ':', 1)")} AS error_class, count(*) AS captures,
       count(DISTINCT entry_id) AS cities, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM d GROUP BY ALL
"""

# Reference SQL (DuckDB): captures loaded more than a day before an earlier-arriving one.
LATE_CAPTURE_REPORT_SQL = """
WITH d AS (SELECT DISTINCT capture_id, entry_id, kind, fetched_at FROM captures),
w AS (SELECT *, max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM d)
SELECT capture_id, entry_id, kind, fetched_at, CAST(epoch(seen) - epoch(fetched_at) AS BIGINT) AS lag_seconds
FROM w WHERE epoch(seen) - epoch(fetched_at) > 86400
"""

# Reference SQL (DuckDB): one row per capture_id with its number of deliveries.
DEDUP_CAPTURES_SQL = """
SELECT capture_id, any_value(entry_id) AS entry_id, any_value(run_id) AS run_id, any_value(kind) AS kind,
       any_value(listed_name) AS listed_name, any_value(fetched_at) AS fetched_at, any_value(html) AS html,
       any_value(fetch_error) AS fetch_error, CAST(count(*) AS INTEGER) AS copies
FROM captures GROUP BY capture_id
"""

# Reference SQL (DuckDB): per field of location objects, how often it is absent, null, a number or a string.
LOCATION_KEY_COMPLETENESS_SQL = "WITH " + _S.OBJECTS_CTE + """,
f AS (SELECT unnest(['address','phone','lat','lng','distance','icon']) AS field),
t AS (SELECT field, json_type(json_extract(e, '$.' || field)) AS jt FROM ob, f)
SELECT field, count(*) AS elements, count(*) FILTER (jt IS NULL) AS absent,
       count(*) FILTER (jt = 'NULL') AS nulls,
       count(*) FILTER (jt IN ('BIGINT','UBIGINT','DOUBLE')) AS numbers,
       count(*) FILTER (jt = 'VARCHAR') AS strings
FROM t GROUP BY field
"""

# Reference SQL (DuckDB): listed locations by practice and state.
PRACTICE_MIX_BY_STATE_SQL = "WITH " + _S.OBJECTS_CTE + f"""
SELECT upper({_S.strip("l.state")}) AS state,
       CASE WHEN json_extract(e, '$.icon') IS NULL THEN 'N/A'
            WHEN json_type(json_extract(e, '$.icon')) = 'VARCHAR' THEN json_extract_string(e, '$.icon') END AS practice,
       count(*) AS locations
FROM ob JOIN ledger l USING (entry_id) GROUP BY ALL
"""

# Reference SQL (DuckDB): (name, address) listings seen for two or more cities.
DUPLICATE_HOSPITAL_LISTINGS_SQL = "WITH " + _S.OBJECTS_CTE + f"""
SELECT {_S.strip("json_extract_string(e, '$.name')")} AS name, json_extract_string(e, '$.address') AS address,
       count(DISTINCT entry_id) AS cities
FROM ob WHERE json_type(json_extract(e, '$.name')) = 'VARCHAR' AND json_type(json_extract(e, '$.address')) = 'VARCHAR'
GROUP BY ALL HAVING count(DISTINCT entry_id) >= 2
"""

# Reference SQL (DuckDB): deliveries that repeated an earlier capture_id.
REPEATED_CAPTURE_DELIVERIES_SQL = """
SELECT CAST(count(*) - count(DISTINCT capture_id) AS BIGINT) AS repeated_deliveries FROM captures
"""
