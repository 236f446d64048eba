"""The ``var locations = [...]`` array that search pages embed, as native expressions.

The array text is the first match of the site's pattern; it is parsed as strict JSON (double
quotes, no trailing commas, no NaN) into a VARIANT, so every element keeps its JSON type: a key
can be told absent from null, and a number from a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.functions.text import strip
from vetsift.session import prepare

# The pattern that pulls the array out of the page source (lazy: it stops at the first "];").
LOCATIONS_PATTERN = r"var locations\s*=\s*(\[[\s\S]*?\]);"

# The name the site gives the searcher's own position.
ORIGIN_MARKER = "Your Location"

# The seven fields of a location row: output name and JSON key.
LOCATION_FIELDS = [
    ("address", "address"),
    ("phone", "phone"),
    ("latitude", "lat"),
    ("longitude", "lng"),
    ("distance", "distance"),
    ("practice", "icon"),
]

# Spark's VARIANT holds no value of more bytes; a longer text that doesn't parse may still be valid JSON.
LARGEST_VALUE = 128 * 1024 * 1024

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_text(html) -> Column:
    """Group 1 of the first match of the locations pattern, or NULL when nothing matches."""
    found = F.array(F.regexp_extract(_col(html), LOCATIONS_PATTERN, 1))  # in an array, so that a page is searched once
    return F.get(F.filter(found, lambda text: text != ""), F.lit(0))


def parse_strict(text) -> Column:
    """Strict JSON text to VARIANT; NULL when the text is not one valid JSON value. A repeated key
    keeps its last value (the active session is prepared for that).

    The parser ignores what follows a complete value, so the text is read as the first of exactly two elements of an
    array. The second is a hash of the text, which the text cannot hold itself; anything after a value is an error,
    or keeps the hash from being second and last."""
    active = SparkSession.getActiveSession()
    if active is not None:
        prepare(active)

    def parsed(marked: Column) -> Column:
        text, mark = marked["text"], marked["mark"]
        wrapped = as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))))

        def whole(a: Column) -> Column:
            return (F.size(a) == 2) & (F.try_variant_get(F.get(a, F.lit(1)), "$", "bigint") == mark)

        return F.get(F.transform(F.array(wrapped), lambda a: F.when(whole(a), F.get(a, F.lit(0)))), F.lit(0))

    # one pass each for the text and its hash, however costly the text is to get
    texts = F.transform(F.array(_col(text)), lambda t: F.struct(t.alias("text"), F.xxhash64(t).alias("mark")))
    return F.get(F.transform(texts, parsed), F.lit(0))


def as_array(v) -> Column:
    """The VARIANT as ``array<variant>``, NULL unless its top level is an array."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def as_object(v) -> Column:
    """The VARIANT as ``map<string,variant>``, NULL unless it is an object."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def value_type(v) -> Column:
    """``absent`` (SQL NULL), ``null``, ``string``, ``number``, ``boolean``, ``object`` or ``array``."""
    v = _col(v)
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit("absent"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s.rlike(_NUMBER_TYPES), F.lit("number"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("array"))
    )


def value_text(v) -> Column:
    """The value as text: strings unchanged, numbers as their text, JSON null as NULL."""
    return F.try_variant_get(_col(v), "$", "string")


def field_or_na(obj, key: str) -> Column:
    """A location field: ``N/A`` when the key is absent, NULL when it is JSON null, else its text."""
    o = _col(obj)
    return F.when(F.map_contains_key(o, F.lit(key)), value_text(o[key])).otherwise(F.lit("N/A"))


def finite_double(v) -> Column:
    """A JSON number or numeric string as a finite double, else NULL."""
    v = _col(v)
    t = value_type(v)
    d = F.when(t.isin("number", "string"), F.try_variant_get(v, "$", "double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def name_is_string(obj) -> Column:
    """Whether an object's name is a JSON string."""
    o = _col(obj)
    return value_type(o["name"]) == "string"


def name_ok(obj) -> Column:
    """Whether an object's name is absent or a string, as a valid page requires."""
    t = value_type(_col(obj)["name"])
    return t.isin("absent", "string")


def is_origin(obj) -> Column:
    """Whether an object's name is a string containing the origin marker."""
    o = _col(obj)
    return name_is_string(o) & value_text(o["name"]).contains(ORIGIN_MARKER)


def array_of_named_objects(arr) -> Column:
    """True when every element is an object whose name is absent or a string."""
    return F.forall(
        _col(arr), lambda e: F.coalesce(as_object(e).isNotNull() & name_ok(as_object(e)), F.lit(False))
    )


def explode_objects(df: DataFrame, arr_col: str = "elements") -> DataFrame:
    """One row per array element: ``pos`` (0-based) and ``obj`` (``map<string,variant>``, NULL for
    non-objects)."""
    return (
        df.select("*", F.posexplode(arr_col).alias("pos", "_elem"))
        .withColumn("obj", as_object("_elem"))
        .drop(arr_col)
    )


def places(df: DataFrame) -> DataFrame:
    """Geocoded places among exploded elements: objects with a string name not holding the origin
    marker and with finite lat and lng. Adds ``name`` (stripped), ``lat``, ``lng``."""
    named = df.filter(F.coalesce(name_is_string("obj") & ~is_origin("obj"), F.lit(False)))
    return (
        named.withColumn("name", strip(value_text(F.col("obj")["name"])))
        .withColumn("lat", finite_double(F.col("obj")["lat"]))
        .withColumn("lng", finite_double(F.col("obj")["lng"]))
        .filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    )
