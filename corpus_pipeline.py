"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on everything that the stage before it kept. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.llm import language_id, near_dedup, packing, quality, secrets
from vetsift.llm.queries import END_ID, read_documents
from vetsift.llm.tokens import tokenizer_path
from vetsift.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in missing languages. Without any labelled document to learn from,
    all stay as they are."""
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs
    found = language_id.identified_documents(_carried(docs), model).filter("language.accepted")
    return _restored(docs, found, lang=F.coalesce(F.col("document")["lang"], F.col("language.lang_pred")))


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out bad lines, and drop documents that fail the quality rules."""
    return _with_text(docs, quality.checked_documents(_carried(docs)).filter("quality.kept"), F.col("quality.text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id. Documents without an id are
    all kept."""
    # Several texts can have the same id, so documents are told apart by both.
    known = _carried(docs).filter("doc_id is not null").withColumn("row", F.xxhash64("doc_id", "text"))
    found = near_dedup.near_duplicates(known.select(F.col("row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = known.select("doc_id", "row").join(groups, "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    # Only rows with equal ids are repetitions, even where two hashes are equal by chance.
    kept = known.join(first.select("first.row"), "row", "left_semi").dropDuplicates(["row", "doc_id"])
    return _restored(docs, kept).union(docs.filter("doc_id is null"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by ``*``."""
    return _with_text(docs, secrets.secret_spans(_carried(docs)), secrets.masked_text(F.col("text"), F.col("secrets")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 4096."""
    return packing.packed_documents(docs, tokenizer_path(), END_ID)


def _carried(docs: DataFrame) -> DataFrame:
    """What operators read of ``docs``, and all its columns but the text in one, so that no name can clash with theirs."""
    return docs.select("doc_id", "text", F.struct(*(F.col(_quoted(c)) for c in docs.columns if c != "text")).alias("document"))


def _restored(docs: DataFrame, found: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, in their order and with their types, with those in ``changed`` replaced."""
    own = {c: F.col("text") if c == "text" else F.col("document")[c] for c in docs.columns}
    return found.select(*(changed.get(c, own[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def _with_text(docs: DataFrame, found: DataFrame, text: Column) -> DataFrame:
    return _restored(docs, found, text=text, n_chars=F.length(text))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


STAGES = [
    ("language", identify_language),
    ("quality", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``. Each stage's result is stored in the shared checkpoint folder and read
    by the next."""
    store = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{store}/{name}")
        docs = spark.read.parquet(f"{store}/{name}")
    return docs
