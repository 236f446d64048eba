"""The daily archive of raw location arrays, keyed by day and ``{city}_{state}``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.functions import locations as L
from vetsift.functions import sql as _S
from vetsift.functions.sql import WS as _WS
from vetsift.functions.text import strip
from vetsift.operators.search import not_origin, search_pages


# Day-named archive files: one JSON object per day, ``{city}_{state}`` to the raw array.
DAILY_FILE_PATTERN = r"locations_json_(\d{8})\.json$"


def read_daily_json(spark, folder: str) -> DataFrame:
    """Archive rows (day, key, payload) from day-named JSON files. Each file is read whole (one
    row per file) and split into its keys natively; an unreadable or corrupt file gives no rows
    and is listed by ``unreadable_daily_json`` instead of being overwritten."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
    day = F.to_date(F.regexp_extract("path", DAILY_FILE_PATTERN, 1), "yyyyMMdd")
    obj = L.as_object(L.parse_strict("value"))
    return files.select(day.alias("day"), F.explode(obj).alias("key", "v")).select(
        "day", "key", F.to_json("v").alias("payload")
    )


def unreadable_daily_json(spark, folder: str) -> DataFrame:
    """Day-named archive files that are not a JSON object."""
    files = spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value")
    )
    obj = L.as_object(L.parse_strict("value"))
    return files.filter(obj.isNull()).select("path")


def latest_rows(archive: DataFrame) -> DataFrame:
    """The last write (largest seq) of each (day, key), with its country and payload as stored."""
    return archive.groupBy("day", "key").agg(
        F.max_by(F.struct("seq", "country", "payload"), "seq").alias("r")
    ).select("day", "key", "r.seq", "r.country", "r.payload")


def payload_problem(payload="payload"):
    """``null``, ``empty`` or ``invalid`` for a payload that cannot be read; NULL when it is a
    strict JSON array."""
    p = F.col(payload)
    return (
        F.when(p.isNull(), F.lit("null"))
        .when(strip(p) == "", F.lit("empty"))
        .when(L.as_array(L.parse_strict(p)).isNull(), F.lit("invalid"))
    )


def archive_corrupt_report(archive: DataFrame) -> DataFrame:
    """Archive rows whose payload cannot be read, superseded ones included. Read-only: the rows
    stay in place."""
    return archive.select("seq", "day", "key", payload_problem().alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def archive_entries(archive: DataFrame) -> DataFrame:
    """The archive read back as one row per entry of each (day, key)'s latest readable payload: position and string name."""
    df = latest_rows(archive).select("day", "key", L.as_array(L.parse_strict("payload")).alias("elements"))
    df = L.explode_objects(df.filter(F.col("elements").isNotNull()))
    return df.select(
        "day", "key", F.col("pos").cast("int").alias("pos"),
        F.when(L.name_is_string("obj"), L.value_text(F.col("obj")["name"])).alias("name"),
    )


def unreadable_archive_days(archive: DataFrame) -> DataFrame:
    """(day, key) whose current payload gives no entries because it cannot be read."""
    return latest_rows(archive).select("day", "key", "seq", payload_problem().alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def archive_day_diff(archive: DataFrame) -> DataFrame:
    """Hospitals that appeared or disappeared per key between consecutive readable days.

    The window runs per key over days, so a key holds at most one row per calendar day."""
    from vetsift.operators.search import data_names

    df = latest_rows(archive).select("day", "key", L.as_array(L.parse_strict("payload")).alias("elements"))
    df = df.filter(F.col("elements").isNotNull()).select("key", "day", F.array_distinct(data_names()).alias("names"))
    w = Window.partitionBy("key").orderBy("day")
    df = df.withColumn("prev", F.lag("names").over(w)).filter(F.col("prev").isNotNull())
    added = df.select("key", "day", F.explode(F.array_except("names", "prev")).alias("name"), F.lit("added").alias("change"))
    removed = df.select("key", "day", F.explode(F.array_except("prev", "names")).alias("name"), F.lit("removed").alias("change"))
    return added.unionByName(removed)


def new_payloads(captures: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw arrays of good results pages, keyed like the archive: day of capture and the ledger's
    raw ``{city}_{state}``."""
    pages = search_pages(captures, dedup=False).filter("archivable")
    keyed = pages.select("entry_id", "capture_id", "fetched_at", F.to_date("fetched_at").alias("day"), F.col("array_text").alias("payload"))
    names = ledger.select("entry_id", F.concat_ws("_", "city", "state").alias("key"), "country")
    return keyed.join(names, "entry_id").select("day", "key", "country", "payload", "fetched_at", "capture_id")


def upsert_archive(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new payloads into the archive: per (day, key) a new payload beats any archived row;
    among new ones the latest (fetched_at, capture_id) wins; among archived rows the largest seq,
    kept as stored (unreadable payloads included). A stored archive, which has one row per (day, key),
    needs no seq."""
    if "seq" not in old.columns:
        old = old.withColumn("seq", F.lit(0))
    order = "struct<prio:int,at:timestamp_ntz,id:bigint>"
    olds = old.select(
        "day", "key", "country", "payload",
        F.struct(F.lit(0).alias("prio"), F.lit(None).cast("timestamp_ntz").alias("at"), F.col("seq").alias("id")).cast(order).alias("o"),
    )
    news = new.select(
        "day", "key", "country", "payload",
        F.struct(F.lit(1).alias("prio"), F.col("fetched_at").alias("at"), F.col("capture_id").alias("id")).cast(order).alias("o"),
    )
    both = olds.unionByName(news)
    return both.groupBy("day", "key").agg(
        F.max_by(F.struct("country", "payload", F.col("o")["prio"].alias("is_new")), "o").alias("w")
    ).select("day", "key", "w.country", "w.payload", (F.col("w.is_new") == 1).alias("is_new"))


def directory_as_of(archive: DataFrame, captures: DataFrame, ledger: DataFrame, as_of: date) -> DataFrame:
    """The listed hospitals as they stood at the end of ``as_of``: for each key the array of its latest day up to then, taken from
    the archive and the captured pages. Arrays that no directory could be built from are passed over for an earlier one."""
    def usable(payloads: DataFrame) -> DataFrame:
        elements = L.as_array(L.parse_strict("payload"))
        return payloads.filter((F.col("day") <= F.lit(as_of)) & F.coalesce(L.array_of_named_objects(elements), F.lit(False)))

    new = new_payloads(captures.filter(F.to_date("fetched_at") <= F.lit(as_of)), ledger)
    days = upsert_archive(usable(archive), usable(new))
    latest = days.groupBy("key").agg(F.max_by(F.struct("day", "payload"), "day").alias("r"))
    rows = latest.select("key", "r.day", L.as_array(L.parse_strict("r.payload")).alias("elements"))
    rows = L.explode_objects(rows).filter(not_origin("obj"))
    fields = {"address": "address", "phone": "phone", "latitude": "lat", "longitude": "lng"}
    return rows.select(
        "key", F.col("pos").cast("int").alias("pos"), "day", strip(L.field_or_na("obj", "name")).alias("name"),
        *[L.field_or_na("obj", key).alias(name) for name, key in fields.items()],
    )


def write_archive(merged: DataFrame, path: str, only_new_days: bool = True) -> None:
    """Write the archive partitioned by day, replacing only the days that received new payloads
    (dynamic partition overwrite); other days, unreadable payloads included, stay untouched.
    ``only_new_days=False`` writes every day, for a first write to an empty folder; only such a write
    leaves the marker ``_SUCCESS``, which tells a complete archive from one that was cut short."""
    rows = merged.drop("is_new")
    if only_new_days:
        touched = merged.filter("is_new").select("day").distinct()
        rows = merged.join(touched, "day", "left_semi").drop("is_new")
    # a day's rows come together first, else every task would write a file for every day
    (
        rows.hint("rebalance", F.col("day")).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if only_new_days else "static")
        .partitionBy("day")
        .parquet(path)
    )



# Reference SQL (DuckDB): archive rows whose payload cannot be read.
ARCHIVE_CORRUPT_REPORT_SQL = f"""
SELECT seq, day, key,
       CASE WHEN payload IS NULL THEN 'null'
            WHEN trim(payload, {_WS}) = '' THEN 'empty'
            ELSE 'invalid' END AS problem
FROM archive
WHERE NOT {_S.is_json_array("payload")}
"""

# Reference SQL (DuckDB): the archive read back entry by entry.
ARCHIVE_ENTRIES_SQL = f"""
WITH l AS (SELECT day, key, arg_max(payload, seq) AS payload FROM archive GROUP BY day, key),
p AS (SELECT day, key, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM l
      WHERE {_S.is_json_array("payload")}),
ix AS (SELECT day, key, j, unnest(range(json_array_length(j)::BIGINT)) AS pos FROM p),
el AS (SELECT day, key, pos, json_extract(j, '$[' || pos || ']') AS e FROM ix)
SELECT day, key, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.name')) = 'VARCHAR'
            THEN json_extract_string(e, '$.name') END AS name
FROM el
"""

# Reference SQL (DuckDB): names added or removed per key between consecutive readable days.
ARCHIVE_DAY_DIFF_SQL = f"""
WITH l AS (SELECT day, key, arg_max(payload, seq) AS payload FROM archive GROUP BY day, key),
p AS (SELECT day, key, CASE WHEN json_valid(payload) THEN payload::JSON END AS j FROM l
      WHERE {_S.is_json_array("payload")}),
ix AS (SELECT day, key, j, unnest(range(json_array_length(j)::BIGINT)) AS pos FROM p),
el AS (SELECT day, key, json_extract(j, '$[' || pos || ']') AS e FROM ix),
nm AS (SELECT day, key, {_S.strip("json_extract_string(e, '$.name')")} AS name FROM el
       WHERE json_type(e) = 'OBJECT' AND json_type(json_extract(e, '$.name')) = 'VARCHAR'
         AND strpos(json_extract_string(e, '$.name'), 'Your Location') = 0),
d AS (SELECT p.day, p.key, coalesce(list_distinct(list(nm.name) FILTER (nm.name IS NOT NULL)), []) AS names
      FROM p LEFT JOIN nm ON p.day = nm.day AND p.key = nm.key GROUP BY p.day, p.key),
w AS (SELECT key, day, names, lag(names) OVER (PARTITION BY key ORDER BY day) AS prev FROM d)
SELECT key, day, unnest(list_filter(names, lambda x: NOT list_contains(prev, x))) AS name, 'added' AS change
FROM w WHERE prev IS NOT NULL
UNION ALL
SELECT key, day, unnest(list_filter(prev, lambda x: NOT list_contains(names, x))) AS name, 'removed' AS change
FROM w WHERE prev IS NOT NULL
"""

# Reference SQL (DuckDB): (day, key) whose latest payload cannot be read.
UNREADABLE_ARCHIVE_DAYS_SQL = f"""
WITH l AS (SELECT day, key, max(seq) AS seq, arg_max(payload, seq) AS payload FROM archive GROUP BY day, key)
SELECT day, key, seq,
       CASE WHEN payload IS NULL THEN 'null' WHEN trim(payload, {_WS}) = '' THEN 'empty' ELSE 'invalid' END AS problem
FROM l WHERE NOT {_S.is_json_array("payload")}
"""
