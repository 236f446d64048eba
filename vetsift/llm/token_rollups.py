"""Token totals kept up to date by signed changes.

A folder holds one Parquet table for each committed batch of changes, already summed up by source, language and
tokenizer version. Totals are the sums over all batches. Inserted documents add to them, deleted ones take away,
and a revised count does both. A batch is written under its own name in one commit, so a batch that is delivered
again, or whose job was repeated, counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces
from vetsift.llm.tokens import token_ids

KEYS = ["source", "lang", "tokenizer"]
COMMITTED = "_SUCCESS"


def counted_documents(documents: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (the version's name), ``n_tokens`` and ``text_hash`` of every
    document. A null text is like an empty one and has no tokens. ``tokenizer`` is a path that every worker can read."""
    names = ["doc_id", "source", "lang", "n_tokens", "text_hash"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = token_ids((t or "" for t in batch.column("text").to_pylist()), tokenizer)
            sizes = pa.array([len(own) // 4 for own in ids], pa.int64())
            columns = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*columns, sizes, batch.column("text_hash")], names=names)

    text = F.col("text").cast("string")
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.col("lang").cast("string").alias("lang"), text.alias("text"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_hash"),
    )
    counted = rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long, text_hash string")
    return counted.withColumn("tokenizer", F.lit(version))


def insertions(counts: DataFrame) -> DataFrame:
    """Changes that add documents."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens"))


def deletions(counts: DataFrame) -> DataFrame:
    """Changes that take documents away, given as they were counted."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace counted documents by new counts, also under another source, language or version."""
    return deletions(old).unionByName(insertions(new))


def _files(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def commit_batch(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch of changes to the totals in ``folder``. Returns False, and changes nothing, if that batch has been
    committed before. ``batch`` may hold letters, digits, ``.``, ``_`` and ``-``, and not begin with ``.`` or ``_``."""
    if not re.fullmatch(r"[A-Za-z0-9-][A-Za-z0-9._-]*", batch):
        raise ValueError(f"not a batch name: {batch!r}")
    path = f"{folder}/{batch}"
    files, done = _files(changes.sparkSession, f"{path}/{COMMITTED}")
    if files.exists(done):
        return False
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(path)  # what a broken commit left is not part of the totals yet
    return True


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all committed batches. Groups whose
    documents are all gone are left out; null sources and languages are groups of their own."""
    files, path = _files(spark, folder)
    batches = [str(s.getPath()) for s in (files.listStatus(path) if files.exists(path) else [])]
    batches = [b for b in batches if files.exists(_files(spark, f"{b}/{COMMITTED}")[1])]
    schema = "source string, lang string, tokenizer string, documents long, tokens long"
    changes = spark.read.schema(schema).parquet(*batches) if batches else spark.createDataFrame([], schema)
    sums = changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter("documents <> 0 or tokens <> 0")
