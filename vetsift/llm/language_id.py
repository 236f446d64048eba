"""Language identification from hashed subwords.

Runs of two to four bytes are hashed into ``BUCKETS`` rows of an embedding table. A text is the average of
its subwords' embeddings, and a linear softmax gives a probability for each language. The model is trained
on the driver by stochastic gradient descent on a bounded sample of labelled documents; part of the sample
calibrates the probabilities and the threshold below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces, utf8
from vetsift.llm.words import lower_ascii

BUCKETS = 4096
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
# Labelled documents that are brought to the driver, 16 KB each: about so many of each language, and of all together.
LANGUAGE_DOCUMENTS = 750
TRAINING_DOCUMENTS = 6000
EPOCHS = 40
BATCH = 64
RATE = 2.0
# Texts whose subwords are counted at a time. Each takes 32 KB in every temporary array, so that these fit a processor's cache.
TEXTS_AT_A_TIME = 32
# Share of right texts in the calibration part that may fall below the threshold.
REJECTED_SHARE = 0.002
UNKNOWN = "und"
# Ids are hashed to so many numbers to choose a share of them.
HASHES = 1 << 53


def subword_shares(text: pa.Array) -> np.ndarray:
    """For each text, the share of its subwords in every bucket."""
    shares = np.empty((len(text), BUCKETS), np.float32)
    for start in range(0, len(text), TEXTS_AT_A_TIME):
        shares[start : start + TEXTS_AT_A_TIME] = _counted_shares(text.slice(start, TEXTS_AT_A_TIME))
    return shares


def _counted_shares(text: pa.Array) -> np.ndarray:
    content, offsets = utf8(text)
    content = lower_ascii(content).astype(np.uint32)
    rows = np.repeat(np.arange(len(text)), np.diff(offsets))
    counts = np.zeros(len(text) * BUCKETS)
    code = np.zeros(len(content), np.uint32)
    for length in range(1, max(SUBWORD_BYTES) + 1):
        code = (code[: len(content) - length + 1] << np.uint32(8)) | content[length - 1 :]
        if length in SUBWORD_BYTES and len(code):
            bucket = ((code * np.uint32(2654435761)) ^ np.uint32(length * 40503)) >> np.uint32(32 - 12)
            own = rows[: len(code)]
            whole = own == rows[length - 1 :]
            counts += np.bincount((own * BUCKETS + bucket)[whole], minlength=len(counts))
    counts = counts.reshape(len(text), BUCKETS)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has each subword's contribution to every language's logit (embedding times output layer)."""

    languages: tuple[str, ...]
    table: np.ndarray
    threshold: float

    def probabilities(self, shares: np.ndarray) -> np.ndarray:
        return softmax(shares @ self.table)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Rows of probabilities."""
    raised = np.exp(logits - logits.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def train(shares: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit the model to subword shares and their languages. Every fifth row calibrates. Without rows the
    model knows no language."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 0.0)
    rng = np.random.default_rng(11)
    target = np.searchsorted(languages, labels)
    spread = np.sqrt((shares**2).mean(axis=0)).mean() + 1e-9
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)) / (spread * BUCKETS)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(languages)))
    held = np.arange(len(labels)) % 5 == 4
    fitted = np.flatnonzero(~held)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        rng.shuffle(fitted)
        for own in np.split(fitted, range(BATCH, len(fitted), BATCH)):
            middle = shares[own] @ embedding
            error = softmax(middle @ output)
            error[np.arange(len(own)), target[own]] -= 1
            error /= len(own)
            step = shares[own].T @ (error @ output.T)
            output -= rate * middle.T @ error
            embedding -= rate * BUCKETS / 16 * step
    table = embedding @ output
    check = held if held.any() else ~held
    logits, right = shares[check] @ table, target[check]

    def loss(scale: float) -> float:
        return -np.log(softmax(logits * scale)[np.arange(len(right)), right] + 1e-12).mean()

    scale = min(np.geomspace(0.05, 20, 60), key=loss)
    best = softmax(logits * scale)
    sure = best.max(axis=1)[best.argmax(axis=1) == right]
    threshold = float(np.quantile(sure, REJECTED_SHARE)) if len(sure) else 0.0
    return LanguageModel(languages, (table * scale).astype(np.float32), threshold)


def held_out() -> Column:
    """Whether a document is kept out of training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Train on labelled documents that aren't held out: about ``LANGUAGE_DOCUMENTS`` of each language, or fewer if
    all together would be more than ``TRAINING_DOCUMENTS``, chosen by a hash of the id. A language with fewer documents
    gives all it has. Of rows with the same id, the one with the smallest text counts. Only subword shares reach the
    driver."""
    labelled = documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("documents"))
    sizes = sizes.orderBy(F.desc("documents"), "lang").limit(TRAINING_DOCUMENTS).collect()
    if not sizes:
        return train(np.zeros((0, BUCKETS), np.float32), [])
    each = min(LANGUAGE_DOCUMENTS, TRAINING_DOCUMENTS // len(sizes))
    below = F.create_map(*(F.lit(x) for row in sizes for x in (row.lang, HASHES * min(each, row.documents) // row.documents)))
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(HASHES)) < F.try_element_at(below, F.col("lang"))
    sample = labelled.filter(chosen).groupBy("doc_id").agg(F.min(F.struct("text", "lang")).alias("row"))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, rows=256):
            own = [row.tobytes() for row in subword_shares(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(own, pa.binary())], names=["lang", "shares"])

    rows = sample.select("row.*").mapInArrow(shares, "lang string, shares binary").collect()
    rows = sorted(rows, key=lambda r: bytes(r.shares))
    order = np.random.default_rng(3).permutation(len(rows))
    content = np.frombuffer(b"".join(bytes(rows[i].shares) for i in order), np.float32).reshape(-1, BUCKETS)
    return train(content, [rows[i].lang for i in order])


def identified_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Every document with its language.

    ``documents`` has ``text``; its columns are kept, and a struct column ``language`` is added (or replaced):
    ``lang_pred`` (a language of the model, or ``und`` if the text is null or has no letter), ``score`` (its
    calibrated probability, 0 for ``und``) and ``accepted`` (whether the score reaches the threshold).
    """

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def identify(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [model.probabilities(subword_shares(p.column("text"))) for p in pieces(iter([batch]), rows=256)]
        found = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
        names = pa.array(np.array(model.languages, object)[found.argmax(axis=1)], pa.string())
        score = found.max(axis=1).astype(float)
        columns = [names, pa.array(score), pa.array(score >= model.threshold)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "accepted"])

    text = F.col("text").cast("string")
    letters = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return documents.withColumn("language", unknown)
    # Spark would otherwise repeat the call below a filter on the language, in further Python workers.
    found = identify.asNondeterministic()(text)
    return documents.withColumn("language", found).withColumn("language", F.when(letters, F.col("language")).otherwise(unknown))
