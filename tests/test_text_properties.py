"""Native text functions agree with Python's own str methods on generated input."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vetsift.functions import text as T

ALPHABET = st.characters(
    codec="utf-8",
    categories=["L", "N", "P", "Zs", "Cc", "So"],
    include_characters="'-\t\n\xa0  ",
)
WORDS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=25)


def title_rule(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        is_letter = unicodedata.category(ch).startswith("L")
        if is_letter:
            out.append(ch.lower() if prev_letter else ch.upper())
        else:
            out.append(ch)
        prev_letter = is_letter
    return "".join(out)


def _run(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(WORDS)
def test_strip_matches_python(spark, values):
    assert _run(spark, values, T.strip) == [v.strip() for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(WORDS)
def test_repr_matches_python(spark, values):
    assert _run(spark, values, T.py_repr) == [repr(v) for v in values]


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(st.characters(codec="latin-1", categories=["L", "P", "Zs"], include_characters="'-"), max_size=12), min_size=1, max_size=25))
def test_title_case_rule(spark, values):
    assert _run(spark, values, T.title_case) == [title_rule(v) for v in values]


def test_title_case_examples(spark):
    values = ["o'fallon", "winston-salem", "trois-rivières", "NEW YORK", " ca'mi\t"]
    assert _run(spark, values, T.title_case) == ["O'Fallon", "Winston-Salem", "Trois-Rivières", "New York", " Ca'Mi\t"]


def test_dict_text_matches_python(spark):
    pairs = [("Mon", "8-5"), ("Tue", "it's"), ("We'd", 'say "x"'), ("Sun", "a\\b\xa0")]
    df = spark.createDataFrame([(pairs,)], "e array<struct<key:string,value:string>>")
    assert df.select(T.dict_text("e")).first()[0] == str(dict(pairs))
    empty = spark.createDataFrame([([],)], "e array<struct<key:string,value:string>>")
    assert empty.select(T.dict_text("e")).first()[0] == "{}"


def test_pairs_keep_first_position_and_last_value(spark):
    pairs = [("Mon", "1"), ("Tue", "2"), ("Mon", "3")]
    df = spark.createDataFrame([(pairs,)], "e array<struct<key:string,value:string>>")
    got = [tuple(r) for r in df.select(T.pairs_to_entries("e")).first()[0]]
    assert got == list(dict(pairs).items())
