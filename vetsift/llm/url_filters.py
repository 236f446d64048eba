"""Blocking pages by their URL: a list of rules kept by hand, and rules mined from labelled URLs.

FP-growth finds the combinations of URL words that labelled pages often have. Words that always occur together count as
one there, so long addresses of one pattern don't multiply the combinations. Those whose pages are nearly all blocked become rules. A rule stands in an index under its rarest word, so a URL meets only rules that have a word in common
with it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.llm.skew import join_spread
from vetsift.session import materialise

BLOCKED = "=blocked"  # the label among a URL's words; no word contains "="
# A rule needs this share of the labelled pages, and this number of them.
MIN_SUPPORT, MIN_PAGES = 0.001, 20
MIN_CONFIDENCE = 0.95


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case, and from there up to
    ``?`` or ``#``. Both are empty for a null and without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def listed_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (like ``example.org/en/``) that fits, or null. A rule fits its host and all subdomains where
    the path starts with the rule's. For lists short enough to stand in a query."""

    def fits(rule: str) -> Column:
        domain, start = rule[: rule.index("/")], rule[rule.index("/") :]
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)

    ordered = sorted(rules, key=len, reverse=True)
    return F.coalesce(*(F.when(fits(rule), rule) for rule in ordered), F.lit(None).cast("string"))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a whole URL that rules are made of, sorted: letters and digits between other characters, numbers left
    out. Words of the path begin with ``/``."""

    def words(text: Column) -> Column:
        return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w.rlike(r"\p{L}"))

    return F.array_sort(F.array_distinct(F.concat(words(host), F.transform(words(path), lambda w: F.concat(F.lit("/"), w)))))


def word_groups(items: DataFrame, least: float) -> DataFrame:
    """The words that stand in ``least`` rows of ``items`` or more, grouped by the rows that they stand in: ``word`` (the group's
    first), ``alike`` (all of them) and ``freq``."""
    rows = items.select(F.xxhash64("items").cast("decimal(20,0)").alias("row"), F.explode("items").alias("word")).filter(F.col("word") != BLOCKED)
    words = rows.groupBy("word").agg(F.count("*").alias("freq"), F.sum("row").alias("rows")).filter(F.col("freq") >= least)
    return words.groupBy("freq", "rows").agg(F.array_sort(F.collect_list("word")).alias("alike")).select(F.col("alike")[0].alias("word"), "alike", "freq")


def _one_of_each(groups: Column) -> Column:
    """All ways to take one word of every group."""
    start = F.array(F.array().cast("array<string>"))
    return F.aggregate(groups, start, lambda ways, own: F.flatten(F.transform(ways, lambda way: F.transform(own, lambda w: F.array_append(way, w)))))


def mined_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Rules ``(words, confidence, support, word)`` from ``labelled`` (``words``, ``blocked``): pages with all of ``words`` are blocked
    with at least ``min_confidence``. ``support`` is the share of labelled pages that have the words and are blocked. ``word``
    is the rule's rarest. A rule is left out if it holds without one of its words. Rows with a null don't count."""
    known = labelled.filter("blocked is not null and words is not null")
    items = known.select(F.when(F.col("blocked"), F.array_append("words", BLOCKED)).otherwise(F.col("words")).alias("items"))
    count = max(1, items.count())
    support = min(1.0, max(min_support, min_pages / count))
    groups = materialise(word_groups(items, support * count * (1 - 1e-9)))
    numbered = materialise(items.withColumn("row", F.monotonically_increasing_id()))
    words = numbered.select("row", F.explode("items").alias("word"))
    heads = words.join(groups.select("word"), "word", "left_semi").unionByName(words.filter(F.col("word") == BLOCKED))
    short = heads.groupBy("row").agg(F.collect_list("word").alias("items"))
    # rows without such a word count too
    short = numbered.select("row").join(short, "row", "left").select(F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(short)
    found = materialise(
        model.associationRules.filter(F.col("consequent")[0] == BLOCKED)
        .select(F.array_sort("antecedent").alias("words"), "confidence", "support")
    )
    shorter = found.select("words", F.explode("words").alias("word")).select("words", F.array_remove("words", F.col("word")).alias("fewer"))
    implied = shorter.join(found.select(F.col("words").alias("fewer")), "fewer", "left_semi").select("words")
    kept = found.join(implied, "words", "left_anti")
    parts = kept.select("words", F.explode("words").alias("word")).join(groups, "word").groupBy("words").agg(F.collect_list("alike").alias("alike"))
    rules = kept.join(parts, "words").select(F.explode(_one_of_each(F.col("alike"))).alias("words"), "confidence", "support")
    rules = rules.withColumn("words", F.array_sort("words"))
    often = groups.select(F.explode("alike").alias("word"), "freq")
    rarest = (
        rules.select("words", F.explode("words").alias("word")).join(often, "word").groupBy("words")
        .agg(F.min(F.struct("freq", "word"))["word"].alias("word"))
    )
    return materialise(rules.join(rarest, "words"))


def matched_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (with ``words``) and the surest of ``rules`` that fits: ``mined_rule`` (its words) and ``confidence``, null if
    none does. URLs with the same words are looked up once."""
    sets = pages.select("words").distinct().select("words", F.explode("words").alias("word"))
    index = rules.select("word", F.col("words").alias("rule"), "confidence", "support")
    met = join_spread(sets, index, ["word"], F.col("words"), "inner").filter(F.size(F.array_except("rule", "words")) == 0)
    best = met.groupBy("words").agg(F.max(F.struct("confidence", "support", "rule")).alias("best"))
    best = best.select("words", F.array_join("best.rule", " ").alias("mined_rule"), "best.confidence")
    return join_spread(pages, best, ["words"], F.col("url"))


def judged_urls(pages: DataFrame, labels: DataFrame, block: Sequence[str], allow: Sequence[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` for every row of ``pages`` (``page_id``,
    ``url``).

    ``block`` and ``allow`` are rules kept by hand; the longest one that fits decides. Other pages are blocked if a mined rule fits,
    else allowed. Rules are mined from the pages that the list decides and from ``labels`` (``page_id``, ``blocked``). A page
    listed there several times is blocked if one row says so.

    Repeated rows stay. A null URL has an empty host and path, and is allowed. Without labels nothing is mined. Other
    columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    listed = listed_rule(F.col("host"), F.col("path"), [*block, *allow])
    parts = parts.select("*", listed.alias("rule"), url_words(F.col("host"), F.col("path")).alias("words"))
    verdict = F.when(F.col("rule").isin(*block), "block").when(F.col("rule").isNotNull(), "allow")
    known = labels.groupBy("page_id").agg(F.max("blocked").alias("labelled"))
    blocked = F.coalesce(verdict == "block", F.col("labelled"))
    rules = mined_rules(parts.join(known, "page_id", "left").select("words", blocked.alias("blocked")))
    mined = F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")
    return matched_rules(parts, rules).select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, mined).alias("verdict"), "mined_rule", "confidence"
    )
