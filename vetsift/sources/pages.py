"""Run the HTML pass over a DataFrame of captured pages.

Operators on pages take either captures with their ``html`` or what :func:`parsed_captures` made of them, so a job with
many steps parses each page once.
"""

from __future__ import annotations

import functools

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from vetsift.functions.locations import array_text
from vetsift.sources import html_facts
from vetsift.sources.tables import append_records

# Python workers may not see this package on their path; the parser module is self-contained and
# travels with the task instead.
cloudpickle.register_pickle_by_value(html_facts)


def _with_facts(df: DataFrame, kind: str, html_col: str, out_col: str) -> DataFrame:
    ddl = html_facts.SEARCH_DDL if kind == "search" else html_facts.DETAIL_DDL
    fields = [f for f in df.schema.fields if f.name != html_col]
    schema = StructType(fields + [StructField(out_col, DataType.fromDDL(ddl), True)])
    fn = functools.partial(html_facts.facts_batches, html_col=html_col, out_col=out_col, kind=kind)
    return df.mapInArrow(fn, schema)


def with_search_facts(df: DataFrame, html_col: str = "html", out_col: str = "page") -> DataFrame:
    """Replace ``html`` with a struct of search-page facts: the first ``.hospital-locator``
    element and its text, whether a results list exists, the listed names (raw text) and the
    bold text of each result link. NULL html gives a NULL struct."""
    return _with_facts(df, "search", html_col, out_col)


def with_detail_facts(df: DataFrame, html_col: str = "html", out_col: str = "page") -> DataFrame:
    """Replace ``html`` with a struct of detail-page facts: the above-map contact card (website,
    phone line, mail links, social links) and the below-map cards (title, first table's rows,
    the list and paragraph that follow the card's start)."""
    return _with_facts(df, "detail", html_col, out_col)


# What a parsed capture keeps: all but the page itself, whether it was loaded, and the page's facts.
PARSED_SCHEMA = (
    "capture_id bigint, entry_id bigint, run_id string, kind string, listed_name string, fetched_at timestamp_ntz, "
    f"fetch_error string, loaded boolean, array_text string, search_page {html_facts.SEARCH_DDL}, detail_page {html_facts.DETAIL_DDL}"
)
_KEPT = ["capture_id", "entry_id", "run_id", "kind", "listed_name", "fetched_at", "fetch_error"]


def parsed_captures(captures: DataFrame) -> DataFrame:
    """Captures with their pages' facts in place of ``html``: ``search_page`` and ``array_text`` (the embedded locations) of
    search and refresh pages, ``detail_page`` of detail pages. Each page is parsed once."""
    rows = captures.select(*_KEPT, F.col("html").isNotNull().alias("loaded"), "html")
    searches = rows.filter(F.col("kind").isin("search", "refresh")).withColumn("array_text", array_text("html"))
    details = rows.filter(F.col("kind") == "detail")
    return append_records(with_search_facts(searches, out_col="search_page"), with_detail_facts(details, out_col="detail_page"))


def search_captures(captures: DataFrame, kinds=("search",), also=()) -> DataFrame:
    """Search captures with ``array_text`` and ``page``, the search facts (NULL if the page did not load), and the columns
    named in ``also``."""
    rows = captures.filter(F.col("kind").isin(*kinds))
    columns = ["capture_id", "entry_id", "run_id", "kind", "fetched_at", *also]
    if "search_page" in captures.columns:
        return rows.select(*columns, "array_text", F.col("search_page").alias("page"))
    return with_search_facts(rows.select(*columns, array_text("html").alias("array_text"), "html"))


def detail_captures(captures: DataFrame) -> DataFrame:
    """Detail captures with ``page``, the detail facts (NULL if the page did not load)."""
    rows = captures.filter(F.col("kind") == "detail")
    columns = ["capture_id", "entry_id", "run_id", "kind", "fetched_at", "listed_name"]
    if "detail_page" in captures.columns:
        return rows.select(*columns, F.col("detail_page").alias("page"))
    return with_detail_facts(rows.select(*columns, "html"))


def is_loaded(captures: DataFrame):
    """Whether a capture's page was loaded, for both forms of captures."""
    return F.col("loaded") if "loaded" in captures.columns else F.col("html").isNotNull()


def embedded_text(captures: DataFrame):
    """The embedded locations array of a search capture, for both forms of captures."""
    return F.col("array_text") if "array_text" in captures.columns else array_text("html")
