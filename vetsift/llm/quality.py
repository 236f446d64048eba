"""Cleaning texts line by line, and rejecting documents that lose too much or repeat themselves."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
# Whole-document rules.
LEAST_WORDS = 10
WINDOW_WORDS = 5
MOST_REPEATED = 20  # percent of words in repeated windows
# A document is rejected if its good lines hold less than this percent of its characters.
LEAST_KEPT = 50

# A line fails if any of these is found in it. Repetitions are bounded, so the cost follows the line's length.
LINE_FAULTS = {
    # long enough for a sentence, but without a mark that ends or divides one in any script; Thai, Lao and the
    # other Tai scripts are written without such marks
    "punctuation": r"^[\P{Po}\x21-\x7E·•&&[^.!?:;,\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}]]{60,}$",
    # exclamation or symbol marks on one word after the other
    "marks": rf"(?:(?:!!|[#*$%&]{{2}})[{SPACE}][^!#*$%&]{{0,40}}){{3}}",
    # menus and bread crumbs: short entries between separators
    "navigation": rf"(?:[{SPACE}][|›»·•>][{SPACE}][^|›»·•>]{{1,40}}){{3}}",
    # notices and prompts that make up a short line
    "boilerplate": r"^.{0,60}(?i:all rights reserved|licensed under|released under the|terms of (?:use|service)"
    r"|privacy policy|use of cookies|accept cookies|enable javascript|subscribe to our|click here).{0,60}$",
}


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` refers to it inside a loop."""
    return F.get(F.transform(F.array(value), use), 0)


def _repeated_words(words: Column) -> Column:
    """How many words stand in windows of ``WINDOW_WORDS`` words that occur twice or more. Sorting brings
    equal windows together, so the cost grows little faster than the text."""
    step = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def covered(windows: Column) -> Column:
        numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(own: Column) -> Column:
            def again(w: Column, k: Column) -> Column:
                near = lambda at: F.coalesce(F.get(own, at)["h"] == w["h"], F.lit(False))
                return near(k - 1) | near(k + 1)

            return F.sort_array(F.transform(F.filter(own, again), lambda w: w["i"]))

        def total(starts: Column) -> Column:
            until = lambda at, k: F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW_WORDS))
            spans = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW_WORDS), until(at, k)))
            return F.aggregate(spans, F.lit(0), lambda a, b: a + b)

        found = with_value(with_value(numbered, repeated), total)
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)

    windows = F.transform(step, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))
    return F.when(F.size(words) > WINDOW_WORDS, with_value(windows, covered)).otherwise(0).cast("long")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def checked_documents(documents: DataFrame) -> DataFrame:
    """Every document with its cleaned text and the verdict on it.

    ``documents`` has ``doc_id`` and ``text``; its columns are kept, and a struct column ``quality`` is added (or
    replaced). Lines that fail a rule in ``LINE_FAULTS`` are taken out first. A document is kept if its whole
    text has ``LEAST_WORDS`` words, at most ``MOST_REPEATED`` percent of them in repeated windows, and the lines
    left hold ``LEAST_KEPT`` percent of its characters. Fields: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``text`` (the lines left). A null or empty
    text has no words and fails.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def good(line: Column) -> Column:
        faults = [line.rlike(pattern) for pattern in LINE_FAULTS.values()]
        return ~reduce(or_, faults)

    words = F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0))
    counts = with_value(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    doubled = with_value(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
    left = F.array_join(F.filter(F.split(text, "\n", -1), good), "\n")
    measured = documents.withColumn(
        "quality",
        F.struct(
            counts.alias("words"), F.length(text).alias("chars"), _length_without(text, "\t\n\x0b\x0c\r ").alias("word_chars"),
            _length_without(text, SYMBOLS).alias("plain"), doubled.alias("doubled"), left.alias("left"),
        ),
    )
    q = F.col("quality")
    failed = (q["words"]["n"] < LEAST_WORDS) | (100 * q["words"]["repeated"] > MOST_REPEATED * q["words"]["n"])
    return measured.withColumn(
        "quality",
        F.struct(
            q["words"]["n"].alias("n_words"), q["word_chars"].cast("long").alias("word_chars"),
            (q["chars"] - q["plain"]).cast("long").alias("n_symbols"), q["doubled"].cast("long").alias("n_dup_lines"),
            q["words"]["repeated"].alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (100 * F.length(q["left"]) >= LEAST_KEPT * q["chars"])).alias("kept"), q["left"].alias("text"),
        ),
    )
