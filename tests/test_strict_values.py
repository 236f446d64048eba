"""One JSON value and nothing after it; Python's print form of rare characters; empty tables."""

from vetsift.functions import locations as L
from vetsift.functions.text import py_repr
from vetsift.operators.reports import late_capture_report
from pages import CAPTURES_DDL


def test_text_after_a_value_is_not_strict_json(spark):
    texts = ["[1]", " [1] ", "[1] x", "[1][2]", "[1],[2]", "", "null", '{"a": 1}', "['a']", "[1]]", "[", None, "[1],0]", "[1],0] x]", "1,2", "[1],"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i for r in df.filter(L.parse_strict("t").isNotNull()).collect()}
    assert [texts[i] for i in sorted(got)] == ["[1]", " [1] ", "null", '{"a": 1}']


def test_print_form_escapes_like_python(spark):
    texts = ["a b", "icon ", "tag \U000e0067", "é​\xa0", "\U0001f600", "it's", "\x01", "\u0378", "\U0001fae0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(py_repr("t")).collect()] == [repr(t) for t in texts]


def test_late_report_of_no_captures(spark):
    assert late_capture_report(spark.createDataFrame([], CAPTURES_DDL)).collect() == []
