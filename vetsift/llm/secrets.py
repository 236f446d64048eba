"""Secrets in texts, from certain patterns and from weak parts that occur together.

Three kinds of match are reported wherever they stand: ``assign`` (a named password, secret, token or
key with a value), ``access`` (an access key id) and ``hex`` (a long hexadecimal string). Three weak kinds
mean little alone: ``name`` (an assigned user or account name), ``value`` (a long random-looking string)
and ``endpoint`` (a URL or an assigned host). A random-looking string is reported as a credential only if
an access id or a name stands within ``SCOPE`` characters of it, or an endpoint, and the parts that
complete it are reported with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How far apart the parts of one credential stand at most, in characters.
SCOPE = 400

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which equal starts are listed: pattern, and the shortest group 2 if any.
BASE = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}",
}
WEAK = {
    "name": r"(?i)\b(?:user(?:name)?|login|account|client_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9_.@-]{2,}",
    "value": r"(?<![A-Za-z0-9+/_-])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{28,}",
    "endpoint": r"(?i)\b(?:[a-z][a-z0-9+]{2,9}://[^\s\"'<>]{4,}|(?:host|endpoint|server)[\"']?\x20*[:=]\x20*[\"']?[a-z0-9.-]{4,})",
}
SHORTEST_VALUE = 6
MATCHES = "array<struct<gap:int,length:int,counts:boolean>>"
KINDS = [*BASE, *WEAK]


def _found(kind: str, pattern: str) -> Column:
    """Matches of one kind, left to right: the characters since the match before, its length, and whether
    it counts. Empty for a text without a match, which a first quick search tells."""
    text, expression = F.col("text"), F.lit(pattern)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.regexp_extract_all(text, expression, F.lit(0))
    if kind == "assign":
        values = F.regexp_extract_all(text, expression, F.lit(2))
        counts = F.transform(values, lambda v: F.length(v) >= SHORTEST_VALUE)
    else:
        counts = F.transform(matches, lambda _: F.lit(True))
    rows = F.arrays_zip(gaps, F.transform(matches, F.length), counts).cast(MATCHES)
    return F.when(text.rlike(pattern), F.filter(rows, lambda r: r["length"].isNotNull())).otherwise(F.lit(None).cast(MATCHES))


def secret_parts(texts: DataFrame) -> DataFrame:
    """``row``, ``kind`` (its number in ``KINDS``), ``start`` and ``end`` in characters of every match in
    ``text``, for texts numbered by ``row``."""
    kinds = F.array(*(
        F.struct(F.lit(i).alias("kind"), _found(kind, pattern).alias("matches"))
        for i, (kind, pattern) in enumerate((BASE | WEAK).items())
    ))
    found = texts.select("row", F.explode(F.filter(kinds, lambda k: k["matches"].isNotNull())).alias("of"))
    found = found.select("row", "of.kind", F.posexplode("of.matches").alias("number", "match"))
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(so_far)
    found = found.select("row", "kind", end.alias("end"), (end - F.col("match.length")).alias("start"), "match.counts")
    return found.filter("counts").select("row", "kind", "start", "end")


def linked_credentials(parts: DataFrame) -> DataFrame:
    """The weak parts that make up credentials: an interval join of values with what completes them.

    Both sides are cut into stretches of ``SCOPE`` characters and joined on stretch and text, each value with
    every stretch from ``SCOPE`` characters before its start to as many after its end. Parts don't overlap within a kind and have a least length, so the
    partners of one value are few however long the text is. Values that a base match covers are left to it.
    """
    number = {kind: i for i, kind in enumerate(KINDS)}
    reached = F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE), F.floor((F.col("end") + SCOPE) / SCOPE))
    values = parts.filter(F.col("kind") == number["value"]).select(
        "row", F.col("start").alias("value_start"), F.col("end").alias("value_end"),
        F.explode(reached).alias("stretch"),
    )
    others = parts.filter(F.col("kind") != number["value"]).withColumn("stretch", F.floor(F.col("start") / SCOPE))
    near = (F.col("start") < F.col("value_end") + SCOPE) & (F.col("start") > F.col("value_start") - SCOPE)
    joined = values.join(others, ["row", "stretch"]).filter(near)
    covers = (F.col("start") < F.col("value_end")) & (F.col("end") > F.col("value_start"))
    completes = F.col("kind").isin(number["access"], number["name"], number["endpoint"]) & ~covers
    credentials = joined.groupBy("row", "value_start", "value_end").agg(
        F.bool_or(covers).alias("covered"),
        F.collect_set(F.when(completes, F.struct("kind", "start", "end"))).alias("partners"),
    ).filter(~F.col("covered") & (F.size("partners") > 0))
    value = F.struct(F.lit(number["value"]).alias("kind"), F.col("value_start").alias("start"), F.col("value_end").alias("end"))
    spans = credentials.select("row", F.explode(F.array_append("partners", value)).alias("span")).select("row", "span.*")
    return spans.filter(F.col("kind") >= len(BASE)).distinct()


def secret_spans(documents: DataFrame) -> DataFrame:
    """Every document with the secrets in its text.

    ``documents`` has ``doc_id`` and ``text``. Its columns are kept, and ``secrets`` is added: an array of
    ``kind``, ``start`` and ``end`` (characters, end exclusive), sorted by start, then kind. It is empty for
    null, empty and clean texts. Rows are told apart by id and text, so repeated rows each get their spans. An
    existing column ``secrets`` is replaced.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    any_kind = F.lit(False)
    for pattern in (BASE | WEAK).values():
        any_kind = any_kind | F.col("text").rlike(pattern)
    texts = documents.filter(any_kind).select(key.alias("row"), F.col("text").cast("string").alias("text")).dropDuplicates(["row"])
    parts = secret_parts(texts)
    spans = parts.filter(F.col("kind") < len(BASE)).unionByName(linked_credentials(parts))
    names = F.array(*map(F.lit, KINDS))
    listed = F.transform(
        F.sort_array(F.collect_list(F.struct("start", "kind", "end"))),
        lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    by_row = spans.groupBy("row").agg(listed.alias("found"))
    kept = documents.drop("secrets").withColumn("secret_row", key)
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    joined = kept.join(by_row, kept["secret_row"] == by_row["row"], "left")
    return joined.withColumn("secrets", F.coalesce("found", none)).drop("secret_row", "row", "found")


def masked_text(text: Column, spans: Column) -> Column:
    """``text`` with every character inside ``spans`` (sorted by start) replaced by ``*``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(done: Column, span: Column) -> Column:
        begin = F.greatest(span["start"], done["at"])
        end = F.greatest(span["end"], done["at"])
        between = F.substring(text, (done["at"] + 1).cast("int"), (begin - done["at"]).cast("int"))
        hidden = F.repeat(F.lit("*"), (end - begin).cast("int"))
        return F.struct(F.concat(done["done"], between, hidden).alias("done"), end.alias("at"))

    def finish(done: Column) -> Column:
        return F.concat(done["done"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, finish)).otherwise(text)
