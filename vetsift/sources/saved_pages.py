"""Pages saved as HTML files, each in a character set of its own, as rows of the captures table."""

from __future__ import annotations

import codecs
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.sources.tables import SCHEMAS

# The decoder travels with its tasks, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MARKS = [(codecs.BOM_UTF8, "utf-8"), (codecs.BOM_UTF16_LE, "utf-16-le"), (codecs.BOM_UTF16_BE, "utf-16-be")]
# Browsers, too, look for a declaration in this many bytes only.
DECLARED_WITHIN = 1024
_DECLARED = re.compile(rb"<meta\s[^>]*?charset\s*=\s*[\"']?\s*([^\s\"'/>;]+)", re.IGNORECASE)
_COMMENT = re.compile(rb"<!--.*?-->", re.DOTALL)


def page_charset(data: bytes) -> str:
    """The character set a page without a byte-order mark declares in a ``meta`` tag; UTF-8 if none or an unknown one.

    As in browsers, Latin-1 and ASCII mean windows-1252, and a declared UTF-16 can't be true, since the tag was readable.
    """
    declared = _DECLARED.search(_COMMENT.sub(b"", data[:DECLARED_WITHIN]))
    try:
        name = codecs.lookup(declared[1].decode("ascii")).name if declared else "utf-8"
        "".encode(name)  # not every codec is one for text
    except (LookupError, UnicodeDecodeError):
        return "utf-8"
    if name in ("iso8859-1", "ascii"):
        return "cp1252"
    return "utf-8" if name.startswith(("utf-16", "utf-32")) else name


def page_text(data: bytes) -> str:
    """The text of a saved page without its byte-order mark. Bytes that mean nothing in its character set become U+FFFD."""
    for mark, name in MARKS:
        if data.startswith(mark):
            return data[len(mark):].decode(name, "replace")
    return data.decode(page_charset(data), "replace")


def _decoded(batches):
    for batch in batches:
        at = batch.schema.get_field_index("content")
        texts = pa.array([None if c is None else page_text(c) for c in batch.column(at).to_pylist()], pa.string())
        yield batch.set_column(at, "html", texts)


def read_page_files(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """The files under ``folder`` (subfolders included) that ``index`` lists by ``file``, their path below it: the columns of
    ``index`` but ``file``, and ``content``. A listed file that is missing has NULL content, like a page that did not load."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    above = F.lit("/" + re.sub(r"^\w+:", "", folder).strip("/") + "/")
    below = F.substring("path", F.instr("path", above) + F.length(above), F.length("path"))
    files = files.select(below.alias("file"), "content")
    return index.join(files, "file", "left").drop("file")


def import_saved_pages(files: DataFrame, path: str) -> DataFrame:
    """Store saved pages as a captures table at ``path`` and return it, so that every job on captures can run on them.

    ``files`` has the captures' columns, as far as known, with the file's bytes as ``content`` in place of ``html``.
    """
    schema = files.sparkSession.createDataFrame([], SCHEMAS["captures"]).schema
    known = [F.col(f.name).cast(f.dataType) if f.name in files.columns else F.lit(None).cast(f.dataType).alias(f.name)
             for f in schema if f.name != "html"]
    files = files.select(*known, "content")
    decoded = files.mapInArrow(_decoded, files.drop("content").schema.add("html", "string"))
    decoded.select(*schema.names).write.mode("errorifexists").parquet(path)
    return files.sparkSession.read.schema(schema).parquet(path)


def page_digests(captures: DataFrame) -> DataFrame:
    """Length and SHA-256 of every page's text, by which an import can be compared with its source."""
    return captures.select(
        "capture_id", "entry_id", "run_id", "kind", "listed_name", "fetched_at",
        F.char_length("html").cast("bigint").alias("characters"), F.sha2(F.encode("html", "UTF-8"), 256).alias("html_sha256"),
    )
