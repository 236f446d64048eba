"""Packing tokenized documents into sequences of fixed length, by patterns of document lengths.

Decisions are made on the histogram of lengths, which has at most ``SEQUENCE_TOKENS`` entries however large
the corpus is. Patterns of up to three lengths that fill a sequence are enumerated, the number of times to
use each is fitted to the histogram by non-negative least squares and rounded, and the lengths left over
are packed best fit, longest first. Executors then look up each document's place in that plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces as text_pieces
from vetsift.llm.tokens import token_ids
from vetsift.session import materialise

SEQUENCE_TOKENS = 4096
# In patterns of three lengths the second is a multiple of this, which bounds their number.
SECOND_STEP = 64
FIT_ROUNDS = 400

Run = tuple[int, int, tuple[int, ...]]  # first sequence, how many alike, lengths in each


def full_patterns() -> np.ndarray:
    """Patterns of one to three lengths (0: unused) that add up to ``SEQUENCE_TOKENS``, longest first: all of one or
    two lengths, and those of three whose second length is a multiple of ``SECOND_STEP``."""
    longest = np.arange((SEQUENCE_TOKENS + 1) // 2, SEQUENCE_TOKENS + 1)
    pairs = np.stack([longest, SEQUENCE_TOKENS - longest, np.zeros_like(longest)], axis=1)
    longest, second = np.meshgrid(
        np.arange(1, SEQUENCE_TOKENS + 1), np.arange(SECOND_STEP, SEQUENCE_TOKENS + 1, SECOND_STEP), indexing="ij"
    )
    third = SEQUENCE_TOKENS - longest - second
    valid = (longest >= second) & (second >= third) & (third > 0)
    return np.concatenate([pairs, np.stack([longest[valid], second[valid], third[valid]], axis=1)])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to use each pattern: the non-negative least-squares fit to ``counts`` (by length), by
    multiplicative updates."""
    target = counts.astype(float)
    target[0] = 0
    used = patterns > 0

    def spread(values: np.ndarray) -> np.ndarray:
        return (values[patterns] * used).sum(axis=1)

    wanted = spread(target)
    repeats = wanted / max(1, len(patterns))
    for _ in range(FIT_ROUNDS):
        made = np.bincount(patterns.ravel(), (used * repeats[:, None]).ravel(), SEQUENCE_TOKENS + 1)
        repeats *= wanted / np.maximum(spread(made), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[Run]:
    """Runs of equal sequences that hold ``counts[n]`` documents of ``n`` tokens each."""
    left, runs, sequences = counts.astype(np.int64).tolist(), [], 0
    patterns = full_patterns()
    patterns = patterns[((counts[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = np.rint(fit_repeats(patterns, counts)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[: int((repeats > 0).sum())]:
        lengths = tuple(int(n) for n in patterns[i] if n)
        times = min(int(repeats[i]), *(left[n] // lengths.count(n) for n in lengths))
        if times:
            runs.append((sequences, times, lengths))
            sequences += times
            for n in lengths:
                left[n] -= times
    open_runs: list[list[Run]] = [[] for _ in range(SEQUENCE_TOKENS + 1)]  # by free tokens
    for length in range(SEQUENCE_TOKENS, 0, -1):
        while left[length]:
            free = next((f for f in range(length, SEQUENCE_TOKENS + 1) if open_runs[f]), None)
            if free is None:
                each = min(SEQUENCE_TOKENS // length, left[length])
                first, times, lengths = sequences, left[length] // each, (length,) * each
                sequences += times
                left[length] -= times * each
                free = SEQUENCE_TOKENS
            else:
                first, alike, lengths = open_runs[free].pop()
                times = min(alike, left[length])
                if times < alike:
                    open_runs[free].append((first + times, alike - times, lengths))
                lengths, each = (*lengths, length), 1
                left[length] -= times
            open_runs[free - each * length].append((first, times, lengths))
    return runs + [run for alike in open_runs for run in alike]


def _slots(runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys (length, number among its equals) where a stretch of documents begins, and the first
    sequence of each stretch."""
    used, keys, firsts = [0] * (SEQUENCE_TOKENS + 1), [], []
    for first, times, lengths in runs:
        for length in lengths:
            keys.append((length << 48) + used[length])
            firsts.append(first)
            used[length] += times
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(firsts, np.int64)[order]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's ids, cut only where
    a document is longer than a sequence."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches):
            texts = (t or "" for t in batch.column("text").to_pylist())
            rows = [
                (doc_id, start // SEQUENCE_TOKENS, start, len(part) // 4, zlib.crc32(part))
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), token_ids(texts, tokenizer))
                for ids in [ids + end]
                for start in range(0, len(ids) // 4, SEQUENCE_TOKENS)
                for part in [ids[4 * start : 4 * (start + SEQUENCE_TOKENS)]]
            ]
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_documents(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's pieces with their place in a sequence of ``SEQUENCE_TOKENS`` tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    vocabulary file that every worker can read; ``end_id`` follows each document. Adds ``sequence_id`` and
    ``offset`` (tokens before the piece in its sequence, without gaps) to the columns of
    :func:`token_pieces`. A null or empty text is one piece, the end id. Repeated rows are packed as often
    as they occur.
    """
    # Stored rows keep the number of the task that made them, which numbers equals without one large group.
    stored = materialise(
        token_pieces(documents, tokenizer, end_id).withColumn("block", F.spark_partition_id())
    )
    blocks = materialise(stored.groupBy("length", "block").agg(F.count("*").alias("n")))
    counts = np.zeros(SEQUENCE_TOKENS + 1, np.int64)
    for row in blocks.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most SEQUENCE_TOKENS rows
        counts[row.length] = row.n
    keys, firsts = _slots(plan_sequences(counts))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("length", "block").orderBy("doc_id", "piece")

    @F.pandas_udf("long")
    def sequence(length: pd.Series, number: pd.Series) -> pd.Series:
        own = (length.to_numpy(np.int64) << 48) + number.to_numpy(np.int64)
        at = np.searchsorted(keys, own, side="right") - 1
        return pd.Series(firsts[at] + own - keys[at])

    numbered = stored.withColumn("number", F.row_number().over(within) - 1).join(bases, ["length", "block"])
    placed = numbered.withColumn("sequence_id", sequence("length", F.col("number") + F.col("base")))
    earlier = (
        Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "piece", "block", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", offset)
