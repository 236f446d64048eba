"""Jobs over the ``documents`` table of a folder: each applies one operator to all documents and returns the full
result, with digests in place of long texts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.llm import (
    bpe, fingerprints, language_id, near_dedup, packing, quality, secrets, sharding, token_files, token_rollups,
    url_filters,
)
from vetsift.llm.tokens import TOKENIZER_FILE, tokenizer_path
from vetsift.session import checkpoint_dir, materialise

# Follows every document in token files and packed sequences.
END_ID = 1
SHARDS = 40
# URLs that are known without looking at their pages; the longest rule that fits decides.
BLOCKED_URLS = ["net/", "example.com/de/"]
ALLOWED_URLS = ["example.net/en/", "org/fr/"]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents``: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of near duplicates by two-word shingles, and whether it is the one to keep."""
    return near_dedup.near_duplicates(read_documents(spark, folder), words=2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model trained on two thirds of the labelled documents."""
    documents = read_documents(spark, folder).select("doc_id", "text", "lang")
    found = language_id.identified_documents(documents.drop("lang"), language_id.fit_language_model(documents))
    return found.select("doc_id", language_id.held_out().alias("held_out"), "language.*")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40, its slot there, and its shard if there were one more."""
    return sharding.sharded_documents(read_documents(spark, folder), sharding.even_tree(SHARDS), SHARDS)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = secrets.secret_spans(read_documents(spark, folder).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"].isin(*secrets.BASE))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, secrets.BASE)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 4096."""
    return packing.packed_documents(read_documents(spark, folder), tokenizer_path(), END_ID)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to binary files in the shared checkpoint folder, and read them back."""
    store = token_files.new_folder(spark, checkpoint_dir(spark))
    parts = token_files.write_token_files(read_documents(spark, folder), store, tokenizer_path(), END_ID)
    return token_files.read_token_files(parts, store)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of each document and whether it is kept after line cleaning."""
    checked = quality.checked_documents(read_documents(spark, folder).select("doc_id", "text"))
    return checked.select("doc_id", "quality.*").drop("text")


def deduplicated_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, without exact copies: all documents are committed as
    one batch, then all but the first of each text are taken away as another. A null text is like an empty one."""
    store = f"{checkpoint_dir(spark)}/token-totals-{uuid.uuid4().hex}"
    counts = materialise(token_rollups.counted_documents(read_documents(spark, folder), tokenizer_path(), TOKENIZER_FILE))
    token_rollups.commit_batch(token_rollups.insertions(counts), store, "documents")
    row = F.struct("doc_id", *(c for c in counts.columns if c != "doc_id"))
    first = counts.groupBy("text_hash").agg(F.min(row).alias("first")).select("first.*")
    # The copies are all documents less the first ones, so no text is joined with its copies.
    copies = token_rollups.deletions(counts).unionByName(token_rollups.insertions(first))
    token_rollups.commit_batch(copies, store, "copies")
    return token_rollups.token_totals(spark, store)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint beside that of a half-replaced version and of the next document."""
    found = fingerprints.edited_fingerprints(read_documents(spark, folder))
    return found.withColumn("edited", F.sha2("edited", 256)).withColumnRenamed("edited", "edited_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    found = bpe.encoded_texts(read_documents(spark, folder), tokenizer_path())
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is blocked: by the list above, else by rules mined from the pages that the list decides
    and from the quality labels of the documents with the pages' numbers."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    return url_filters.judged_urls(pages, labels.select(F.col("doc_id").alias("page_id"), bad.alias("blocked")), BLOCKED_URLS, ALLOWED_URLS)
