"""Document fingerprints from terms of medium rarity (I-Match with randomised lexicons).

The lexicon holds the terms whose document frequency lies in a band: common enough to recur, rare enough to
tell documents apart. Since every lexicon term occurs in at least ``LEAST_SHARE`` of all documents, the lexicon
has at most the mean number of distinct terms a document divided by ``LEAST_SHARE`` terms, whatever the size of
the corpus. Each of ``SUBSETS`` random parts of the lexicon gives one value: a hash of the document's distinct
terms in it. Documents with the same terms have equal fingerprints, and the more terms two documents share, the
more values agree. Parts of four sizes serve short and long documents alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces, utf8
from vetsift.llm.ranges import place, range_number, range_starts
from vetsift.llm.words import distinct_by_row, hashed_words, lower_ascii, mix

LEAST_SHARE = 0.001
MOST_SHARE = 0.1
SUBSETS = 64
# Of so many lexicon terms, a random part holds one; the parts take turns.
PART_SIZES = (8, 32, 128, 512)
# Terms that a task counts before it passes them on.
COUNTED_TERMS = 4_000_000
EMPTY = 0

_SEEDS = np.random.default_rng(41).integers(0, 2**64, SUBSETS, dtype=np.uint64)


def _terms(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct terms."""
    content, offsets = utf8(text)
    return distinct_by_row(*hashed_words(lower_ascii(content), offsets))


def lexicon(documents: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms within the band, from counts over all documents with text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def counted() -> pa.RecordBatch:
            terms, documents = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(documents)], names=["term", "documents"])

        for batch in pieces(batches):
            waiting.append(_terms(batch.column("text"))[1])
            held += len(waiting[-1])
            if held > COUNTED_TERMS:
                yield counted()
                waiting, held = [], 0
        if waiting:
            yield counted()

    texts = documents.select(F.col("text").cast("string").alias("text"))
    total = texts.filter("text is not null").count()
    counts = texts.mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    band = F.col("documents").between(max(2, LEAST_SHARE * total), max(2, MOST_SHARE * total))
    return np.sort(np.array([r.term for r in counts.filter(band).select("term").toLocalIterator()], np.int64).view(np.uint64))


def fingerprint_values(text: pa.Array, terms: np.ndarray) -> np.ndarray:
    """``SUBSETS`` 32-bit values for each text, ``EMPTY`` where it has no term in the part. A text without any
    lexicon term takes its first value from all its terms."""
    rows, hashes = _terms(text)
    values = np.zeros((len(text), SUBSETS), np.uint32)
    if not len(rows):
        return values
    at = np.minimum(np.searchsorted(terms, hashes), max(0, len(terms) - 1))
    known = terms[at] == hashes if len(terms) else np.zeros(len(rows), bool)
    lacking = np.setdiff1d(rows, rows[known])
    begins = np.flatnonzero(np.diff(rows, prepend=-1))
    whole = np.zeros(len(text), np.uint64)
    whole[rows[begins]] = np.add.reduceat(mix(hashes), begins)
    rows, hashes = rows[known], hashes[known]
    if len(rows):
        begins = np.flatnonzero(np.diff(rows, prepend=-1))
        for k, seed in enumerate(_SEEDS):
            drawn = mix(hashes ^ seed)
            drawn[(drawn >> np.uint64(40)) % np.uint64(PART_SIZES[k % len(PART_SIZES)]) != 0] = 0
            values[rows[begins], k] = mix(np.add.reduceat(drawn, begins)) >> np.uint64(32)
    values[lacking, 0] = (whole[lacking] >> np.uint64(32)) | np.uint64(1)
    return values


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For pairs of fingerprints, the share of equal values among those that either has; 1 if neither has any."""
    used = ((a != EMPTY) | (b != EMPTY)).sum(axis=1)
    same = ((a == b) & (a != EMPTY)).sum(axis=1)
    return np.where(used == 0, 1.0, same / np.maximum(used, 1))


def _with_following(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``following`` (the next document's text) and ``borrowed``, in id order within each
    task. Ranges of ids are sorted apart; each also gets the first document of the next range, marked as
    borrowed, and the last gets the very first."""
    starts = range_starts(documents, 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    last = max(0, len(starts) - 1)
    own = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), place().alias("place"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), range_number(starts).alias("own"),
    )
    before = F.when(F.col("own") == 0, F.lit(last)).otherwise(F.col("own") - 1)
    single = F.array(F.struct(F.col("own").alias("range"), F.lit(False).alias("borrowed")))
    double = F.array_append(single, F.struct(before.alias("range"), F.lit(True).alias("borrowed")))
    stands = F.col("place").isin([int(s) for s in starts])
    spread = own.select("doc_id", "place", "text", F.explode(F.when(stands, double).otherwise(single)).alias("at"))
    spread = spread.select("doc_id", "place", "text", "at.*")
    order = Window.partitionBy("range").orderBy("borrowed", "place", "text")
    return spread.select("doc_id", "text", F.lead("text", 1, "").over(order).alias("following"), "borrowed")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited versions, and how alike they are.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. In a text's edited version, the last half
    of its characters (rounded down) are replaced by the first as many of the next document by id; the first
    document follows the last. Returns ``doc_id``, ``n_chars``, ``edited``, ``fingerprint`` and
    ``edited_fingerprint`` (hexadecimal), ``near_edited`` and ``near_next`` (likeness to the edited text's and to
    the next document's fingerprint, 0 to 1). Null texts count as empty; rows without an id come first.
    """
    terms = lexicon(documents)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("following", F.lit(1), half))
    rows = _with_following(documents).select("doc_id", "text", edited.alias("edited"), "borrowed")
    names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the row before this piece, which lacks its next fingerprint
        for batch in pieces(batches):
            texts = batch.column("text")
            own, changed = fingerprint_values(texts, terms), fingerprint_values(batch.column("edited"), terms)
            sizes = pa.compute.utf8_length(texts).cast(pa.int64())
            columns = [batch.column("doc_id"), sizes, batch.column("edited"), batch.column("borrowed")]
            table = pa.Table.from_arrays(columns, names=["doc_id", "n_chars", "edited", "borrowed"])
            if waiting:
                table = pa.concat_tables([waiting[0], table])
                own, changed = np.concatenate((waiting[1], own)), np.concatenate((waiting[2], changed))
            waiting = table.slice(len(table) - 1), own[-1:], changed[-1:]
            ready = table.slice(0, len(table) - 1)
            wanted = np.flatnonzero(~ready.column("borrowed").to_numpy())
            ready = ready.take(pa.array(wanted)).combine_chunks()
            mine, other, later = own[wanted], changed[wanted], own[wanted + 1]
            shown = [pa.array([v.tobytes().hex() for v in x], pa.string()) for x in (mine, other)]
            near = [pa.array(likeness(mine, x), pa.float64()) for x in (other, later)]
            kept = [ready.column(c).combine_chunks() for c in names[:3]]
            yield from pa.Table.from_arrays([*kept, *shown, *near], names=names).to_batches()
        # A task's last row is borrowed, so nothing is left waiting.

    return rows.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
