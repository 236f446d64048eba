"""Scalar text functions, all native Spark expressions (no Python on executors)."""

from __future__ import annotations

import functools
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: every code point for which str.isspace() is true.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove Unicode white space from both ends (``trim`` leaves tabs, newlines and NBSP)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_all(arr) -> Column:
    """``strip`` applied to every element of an array of strings."""
    return F.transform(_col(arr), lambda x: strip(x))


def title_case(c) -> Column:
    """Upper-case every letter that starts the text or follows a non-letter; lower-case the rest.

    ``o'fallon`` becomes ``O'Fallon`` and ``trois-rivières`` becomes ``Trois-Rivières``, where
    ``initcap`` would give ``O'fallon``. White space is kept.
    """
    parts = F.split(_col(c), r"(?<=\P{L})(?=\p{L})")
    words = F.transform(
        parts,
        lambda w: F.concat(F.upper(w.substr(F.lit(1), F.lit(1))), F.lower(w.substr(F.lit(2), F.length(w)))),
    )
    return F.array_join(words, "")


def after_last_colon(c) -> Column:
    """Text after the last ``:``, stripped; all of it when there is no colon."""
    return strip(F.substring_index(strip(c), ":", -1))


def mailto_address(c) -> Column:
    """Remove every ``mailto:`` and strip; a ``?subject=`` tail stays."""
    return strip(F.replace(_col(c), F.lit("mailto:"), F.lit("")))


def join_list(c) -> Column:
    """Lists joined with ``'; '``; an empty list gives the empty string."""
    return F.array_join(_col(c), "; ")


# Texts without any of these are printed as they are: control, format, private-use, unassigned and separator characters
# other than the plain space. Java may not know the newest characters, so these are looked at one by one.
_SUSPECT = r"[\p{Cc}\p{Cf}\p{Co}\p{Cs}\p{Cn}\p{Z}&&[^ ]]"


@functools.cache
def _non_printable() -> str:
    """The characters that Python prints as escapes, as a pattern."""
    unprinted = [not chr(code).isprintable() for code in range(sys.maxunicode + 1)]
    starts = [c for c in range(len(unprinted)) if unprinted[c] and (c == 0 or not unprinted[c - 1])]
    ends = [c for c in range(len(unprinted)) if unprinted[c] and (c == sys.maxunicode or not unprinted[c + 1])]
    return "[" + "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in zip(starts, ends)) + "]"


def py_repr(c) -> Column:
    """Python's ``repr`` of a string: single quotes unless it holds ``'`` and no ``\"``, with
    backslashes, the quote, newlines, tabs and non-printable characters escaped."""
    s = _col(c)
    use_double = s.contains("'") & ~s.contains('"')
    quote = F.when(use_double, F.lit('"')).otherwise(F.lit("'"))
    chars = F.split(s, "(?s)(?<=.)(?=.)")

    def esc(ch):
        code = F.ascii(ch)
        hidden = ch.rlike(_non_printable())
        return (
            F.when(ch == "\\", F.lit("\\\\"))
            .when(ch == "\n", F.lit("\\n"))
            .when(ch == "\r", F.lit("\\r"))
            .when(ch == "\t", F.lit("\\t"))
            .when((ch == "'") & ~use_double, F.lit("\\'"))
            .when(hidden & (code < 256), F.format_string("\\x%02x", code))
            .when(hidden & (code < 65536), F.format_string("\\u%04x", code))
            .when(hidden, F.format_string("\\U%08x", code))
            .otherwise(ch)
        )

    body = F.array_join(F.transform(chars, esc), "")
    plain = ~s.rlike(_SUSPECT) & ~s.contains("\\") & ~(s.contains("'") & s.contains('"'))
    return F.when(plain, F.concat(quote, s, quote)).otherwise(F.concat(quote, body, quote))


def dict_text(entries) -> Column:
    """Python's ``str`` of a dict of strings, from ordered ``array<struct<key,value>>`` entries:
    ``{'Mon': '8-5', 'Sun': 'Closed'}``; an empty array gives ``{}``."""
    pairs = F.transform(
        _col(entries), lambda e: F.concat(py_repr(e["key"]), F.lit(": "), py_repr(e["value"]))
    )
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def pairs_to_entries(pairs) -> Column:
    """Build dict-like entries from ordered ``array<struct<key,value>>`` pairs: a repeated key
    keeps the position of its first occurrence and the value of its last."""
    p = _col(pairs)
    keys = F.array_distinct(F.transform(p, lambda e: e["key"]))
    return F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.try_element_at(F.filter(p, lambda e: e["key"].eqNullSafe(k)), F.lit(-1))["value"].alias("value"),
        ),
    )


def run_stamp(ts) -> Column:
    """``yyyyMMdd_HHmmss`` of a timestamp."""
    return F.date_format(_col(ts), "yyyyMMdd_HHmmss")
