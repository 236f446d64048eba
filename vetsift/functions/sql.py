"""Fragments for reference SQL (DuckDB) that states what some queries return."""

from vetsift.functions.text import WHITESPACE

# A SQL string literal of the white space Python's str.strip() removes.
WS = "'" + WHITESPACE + "'"

# The embedded locations pattern as a SQL string literal.
LOCATIONS_RE = r"'var locations\s*=\s*(\[[\s\S]*?\]);'"


def is_json_array(expr: str) -> str:
    """True when the text is strict JSON whose top level is an array (casts only valid text)."""
    return f"coalesce(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'ARRAY' ELSE false END, false)"


def strip(expr: str) -> str:
    """SQL for Python's strip of an expression."""
    return f"trim({expr}, {WS})"


# Search captures, one per capture_id, exploded to (capture_id, entry_id, pos, e) for every
# element of a strict JSON array.
ELEMENTS_CTE = f"""
c AS (SELECT DISTINCT capture_id, entry_id, html FROM captures WHERE kind = 'search' AND html IS NOT NULL),
a AS (SELECT capture_id, entry_id, regexp_extract(html, {LOCATIONS_RE}, 1) AS t FROM c),
p AS (SELECT capture_id, entry_id, CASE WHEN json_valid(t) THEN t::JSON END AS j FROM a
      WHERE t <> '' AND CASE WHEN json_valid(t) THEN json_type(t) = 'ARRAY' ELSE false END),
ix AS (SELECT capture_id, entry_id, j, unnest(range(json_array_length(j)::BIGINT)) AS pos FROM p),
el AS (SELECT capture_id, entry_id, pos, json_extract(j, '$[' || pos || ']') AS e FROM ix)
"""

# Elements that are objects whose name is absent or a string without the origin marker.
OBJECTS_CTE = ELEMENTS_CTE + """,
ob AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT'
       AND (json_extract(e, '$.name') IS NULL
            OR (json_type(json_extract(e, '$.name')) = 'VARCHAR'
                AND strpos(json_extract_string(e, '$.name'), 'Your Location') = 0)))
"""

# Places: objects with a string name without the origin marker and finite lat and lng.
PLACES_CTE = ELEMENTS_CTE + f""",
nm AS (SELECT * FROM el WHERE json_type(e) = 'OBJECT'
       AND json_type(json_extract(e, '$.name')) = 'VARCHAR'
       AND strpos(json_extract_string(e, '$.name'), 'Your Location') = 0),
pl0 AS (SELECT capture_id, entry_id, pos, {strip("json_extract_string(e, '$.name')")} AS name,
        CASE WHEN json_type(json_extract(e, '$.lat')) IN ('BIGINT','UBIGINT','DOUBLE','VARCHAR')
             THEN TRY_CAST(trim(json_extract_string(e, '$.lat')) AS DOUBLE) END AS lat,
        CASE WHEN json_type(json_extract(e, '$.lng')) IN ('BIGINT','UBIGINT','DOUBLE','VARCHAR')
             THEN TRY_CAST(trim(json_extract_string(e, '$.lng')) AS DOUBLE) END AS lng,
        CASE WHEN json_type(json_extract(e, '$.distance')) IN ('BIGINT','UBIGINT','DOUBLE','VARCHAR')
             THEN TRY_CAST(trim(json_extract_string(e, '$.distance')) AS DOUBLE) END AS distance
        FROM nm),
pl AS (SELECT * FROM pl0 WHERE isfinite(lat) AND isfinite(lng))
"""


def haversine(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """SQL for the haversine distance in miles between two points in degrees."""
    return (
        f"2 * 3958.8 * asin(least(1.0, sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lng2} - {lng1}) / 2), 2))))"
    )
