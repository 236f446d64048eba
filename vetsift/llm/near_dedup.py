"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Documents with the same shingle set form one class, and only one document of a class is compared.
A class has ``COORDINATES`` MinHash values. Two sets of similarity 0.8 agree in about 51 of 64; pairs
that agree in fewer than ``MATCHES`` are given up (a link is missed with a chance of about 1 in
20,000). Pairs are found with the two shortcuts of inverted-list merging:

* prefix: sorted from rare to common, two lists of 64 coordinate values with ``MATCHES`` in common
  share one of the first ``64 - MATCHES + 1``. Only those are posted, so values that very many
  documents share are hardly ever posted, and values that occur once never are;
* skip: the other values are not merged. Each posting list names its most central member, the list's
  leader, and members are compared with their leader first. Members that link to it are connected; only
  those that don't are compared with the rest of the leader's lists, in blocks of bounded size. No pairs
  within a group are ever written out, and no link between groups is lost.

Signatures are compared first. Whole shingle sets, which confirm every link, are only made for documents
that agree with another one in ``MATCHES`` coordinates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces, utf8
from vetsift.llm.components import connected_components
from vetsift.llm.words import hashed_words, lower_ascii, mix, shingles
from vetsift.session import materialise

COORDINATES = 64
MATCHES = 38
# Linked: 100 * |A and B| >= SIMILARITY * |A or B|.
SIMILARITY = 80
# Values (coordinates or shingles) in one block of a group; two blocks are compared by one task step.
BLOCK_VALUES = 1 << 19
# Ids sent to every executor to select texts; beyond that, the join shuffles.
BROADCAST_IDS = 4_000_000

_FACTORS = np.random.default_rng(97).integers(0, 2**64, COORDINATES, dtype=np.uint64) | np.uint64(1)


def _shingle_sets(text: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted shingle hashes of all rows together, where each filled row begins, and its number."""
    content, offsets = utf8(text)
    rows, hashes = shingles(*hashed_words(lower_ascii(content), offsets), words)
    begins = np.flatnonzero(np.diff(rows, prepend=-1))
    return hashes, begins, rows[begins]


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        hashes, begins, filled = _shingle_sets(batch.column("text"), words)
        size = np.zeros(batch.num_rows, np.int64)
        keys = np.zeros((2, batch.num_rows), np.int64)
        values = np.zeros((batch.num_rows, COORDINATES), np.uint32)
        if len(begins):
            size[filled] = np.diff(begins, append=len(hashes))
            keys[0, filled] = np.add.reduceat(hashes, begins).view(np.int64)
            keys[1, filled] = np.bitwise_xor.reduceat(mix(hashes + np.uint64(1)), begins).view(np.int64)
            for k, factor in enumerate(_FACTORS):
                values[filled, k] = np.minimum.reduceat(hashes * factor, begins) >> np.uint64(32)
        empty = size == 0
        ends = np.concatenate(([0], np.cumsum(~empty * COORDINATES))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(size),
                pa.array(keys[0], mask=empty),
                pa.array(keys[1], mask=empty),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values[~empty].ravel().view(np.int32))),
            ],
            names=["doc_id", "n_shingles", "key", "key2", "coordinates"],
        )


def _whole_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        hashes, begins, filled = _shingle_sets(batch.column("text"), words)
        keys = np.add.reduceat(hashes, begins).view(np.int64) if len(begins) else np.zeros(0, np.int64)
        ends = np.append(begins[1:], len(hashes))
        asked = batch.column("key").to_numpy(zero_copy_only=False)[filled] == keys  # a repeated id can have another text
        sets = [hashes[a:b].tobytes() for a, b in zip(begins[asked], ends[asked])]
        own = [batch.column(c).take(pa.array(filled[asked])) for c in ("id", "n")]
        yield pa.RecordBatch.from_arrays([*own, pa.array(sets, pa.binary())], names=["id", "n", "shingles"])


def linked(common: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of sizes ``a`` and ``b`` with ``common`` shared members are similar enough."""
    return 100 * common >= SIMILARITY * (a + b - common)


def _compare_with_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for x, y in zip(batch.column("leader_shingles"), batch.column("shingles")):
            x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
            short, long = (x, y) if len(x) < len(y) else (y, x)
            at = np.minimum(np.searchsorted(long, short), len(long) - 1)
            found.append(bool(linked(int((long[at] == short).sum()), len(x), len(y))))
        columns = [batch.column("leader"), batch.column("id"), batch.column("n"), pa.array(found, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, names=["leader", "id", "n", "linked"])


def links_between(asked: list[bytes], asked_ids: np.ndarray, others: list[bytes], other_ids: np.ndarray) -> list[tuple[int, int]]:
    """Links between two blocks of shingle sets, enough to connect all sets that are linked."""
    sizes = np.array([len(s) // 8 for s in others])
    begins = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    known, codes = np.unique(np.frombuffer(b"".join(others), np.uint64), return_inverse=True)
    joined = {int(i): int(i) for i in np.concatenate((asked_ids, other_ids))}

    def top(i: int) -> int:
        while joined[i] != i:
            joined[i] = i = joined[joined[i]]
        return i

    found = []
    for own, shingles in zip(asked_ids.tolist(), asked):
        shingles = np.frombuffer(shingles, np.uint64)
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        present = np.zeros(len(known), np.int32)
        present[at[known[at] == shingles]] = 1
        common = np.add.reduceat(present[codes], begins)
        for other in other_ids[linked(common, len(shingles), sizes)].tolist():
            if top(own) != top(other):
                joined[top(own)] = top(other)
                found.append((own, other))
    return found


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            asked, members = (batch.column(c)[row].values for c in ("asked", "members"))
            ids = [block.field("id").to_numpy() for block in (asked, members)]
            sets = [block.field("content").to_pylist() for block in (asked, members)]
            found = links_between(sets[0], ids[0], sets[1], ids[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )


def _find_agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members asked about that agree with another member in ``MATCHES`` coordinates, and those members."""
    for batch in batches:
        for row in range(batch.num_rows):
            asked, members = (batch.column(c)[row].values for c in ("asked", "members"))
            ids = [block.field("id").to_numpy() for block in (asked, members)]
            signs = [
                np.frombuffer(b"".join(block.field("content").to_pylist()), np.uint32).reshape(-1, COORDINATES)
                for block in (asked, members)
            ]
            found = set()
            for own, signature in zip(ids[0], signs[0]):
                near = ids[1][((signs[1] == signature).sum(axis=1) >= MATCHES) & (ids[1] != own)]
                found.update(near.tolist(), [int(own)] if len(near) else [])
            leaders = pa.array([batch.column("leader")[row].as_py()] * len(found), pa.int64())
            yield pa.RecordBatch.from_arrays([leaders, pa.array(sorted(found), pa.int64())], names=["leader", "id"])


def _classes(sketches: DataFrame) -> DataFrame:
    """``id`` (the smallest of its documents) and ``coordinates`` of each distinct shingle set."""
    return sketches.filter("n_shingles > 0").groupBy("key", "key2").agg(
        F.min("doc_id").alias("id"), F.first("coordinates").alias("coordinates")
    )


def _postings(classes: DataFrame) -> DataFrame:
    """``(value, score, id)``: each class under the coordinate values of its prefix. ``score`` is higher
    for a class whose values are common, which makes it a good leader."""
    value = F.shiftleft(F.col("k").cast("long"), 32).bitwiseOR(F.col("v").cast("long").bitwiseAND(0xFFFFFFFF))
    values = classes.select("id", F.posexplode("coordinates").alias("k", "v")).select("id", value.alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("documents")).filter("documents > 1")
    ranked = values.join(shared, "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("documents", "value"))).alias("shared")
    )
    prefix = F.slice("shared", 1, F.size("shared") - MATCHES + 1)
    score = F.aggregate("shared", F.lit(0.0), lambda total, x: total + F.log(x["documents"]))
    return (
        ranked.filter(F.size("shared") >= MATCHES)
        .select("id", F.round(score, 6).alias("score"), F.explode(prefix).alias("posted"))
        .select("posted.value", "score", "id")
    )


def near_duplicates(documents: DataFrame, words: int = 5) -> DataFrame:
    """Components of near-duplicate documents.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of characters
    other than ASCII white space, with A-Z in lower case; a document's set holds its distinct shingles of
    ``words`` words (a shorter text is one shingle). Documents whose sets have a Jaccard similarity of 0.8
    or more are linked.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether the document is that one). A null or blank text has no shingles and is
    linked with nothing. Repeated rows come out as often as they went in; a null id stays null, is
    linked with nothing and is kept.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = materialise(
        texts.mapInArrow(
            lambda batches: _sketches(batches, words),
            "doc_id long, n_shingles long, key long, key2 long, coordinates array<int>",
        )
    )
    named = sketches.filter("doc_id is not null")
    postings = materialise(_postings(_classes(named)))
    leaders = postings.groupBy("value").agg(
        F.max(F.struct("score", (-F.col("id")).alias("minus_id"))).alias("top"), F.count("*").alias("n")
    )
    pairs = (
        postings.join(leaders.filter("n > 1"), "value")
        .select((-F.col("top.minus_id")).alias("leader"), "id")
        .filter("leader <> id")
        .distinct()
    )
    pairs = _agreeing_pairs(pairs, named)
    compared = pairs.select(F.explode(F.array("leader", "id")).alias("id")).distinct()
    keys = named.groupBy(F.col("doc_id").alias("id")).agg(F.min(F.struct("key", F.col("n_shingles").alias("n"))).alias("set"))
    wanted = materialise(compared.join(keys, "id").select("id", "set.key", "set.n"))
    asked = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = texts.join(asked, texts["doc_id"] == asked["id"]).select("id", "key", "n", "text")
    sets = materialise(sets.mapInArrow(lambda batches: _whole_sets(batches, words), "id long, n long, shingles binary"))
    leader_sets = sets.select(F.col("id").alias("leader"), F.col("shingles").alias("leader_shingles"))
    star = materialise(
        pairs.join(sets, "id").join(leader_sets, "leader")
        .mapInArrow(_compare_with_leader, "leader long, id long, n long, linked boolean")
    )
    open_members = star.join(sets.select("id", F.col("shingles").alias("content")), "id")
    rest = _in_blocks(open_members, ~F.col("linked")).mapInArrow(_compare_blocks, "a long, b long")
    found = star.filter("linked").select(F.col("leader").alias("a"), F.col("id").alias("b")).union(rest)
    components = connected_components(found)
    classes = named.filter("n_shingles > 0").groupBy("key", "key2").agg(F.min("doc_id").alias("id"))
    classes = classes.join(components, "id", "left").select("key", "key2", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "key", "key2").join(classes, ["key", "key2"], "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _agreeing_pairs(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The (leader, id) pairs of members that agree with their leader, or with another member of its lists, in
    ``MATCHES`` coordinates."""
    signature = F.struct("n_shingles", "coordinates")
    signs = sketches.filter("n_shingles > 0").select(F.col("doc_id").alias("id"), signature.alias("own"))
    ids = pairs.select(F.explode(F.array("leader", "id")).alias("id")).distinct()
    signs = materialise(signs.join(ids, "id", "left_semi").select("id", F.col("own.coordinates").alias("own")))
    led = signs.select(F.col("id").alias("leader"), F.col("own").alias("other"))
    same = F.size(F.filter(F.zip_with("own", "other", lambda a, b: a == b), lambda equal: equal))
    compared = materialise(
        pairs.join(signs, "id").join(led, "leader")
        .select("leader", "id", F.lit(COORDINATES).alias("n"), (same >= MATCHES).alias("linked"))
    )
    as_bytes = signs.mapInArrow(_signature_bytes, "id long, content binary")
    others = _in_blocks(compared.join(as_bytes, "id"), ~F.col("linked")).mapInArrow(_find_agreeing, "leader long, id long")
    return materialise(compared.filter("linked").select("leader", "id").union(others).distinct())


def _signature_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signs = batch.column("own").flatten().to_numpy().reshape(-1, COORDINATES)
        content = pa.array([s.tobytes() for s in signs], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("id"), content], names=["id", "content"])


def _in_blocks(rows: DataFrame, asked: Column) -> DataFrame:
    """Members of each leader's group, in pairs of blocks: ``asked``, those for which the condition holds, and
    ``members``, all of the group. ``rows`` has ``leader``, ``id``, ``n`` (values in ``content``) and ``content``.
    A block holds about ``BLOCK_VALUES`` values, however large the group is. Groups with nothing to ask are left out."""
    groups = rows.groupBy("leader").agg(
        F.ceil(F.sum("n") / BLOCK_VALUES).alias("blocks"), F.count("*").alias("size"), F.count_if(asked).alias("open")
    )
    rows = rows.join(groups.filter("size > 1 and open > 0").select("leader", "blocks"), "leader")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    listed = F.collect_list(F.struct("id", "content"))
    members = rows.groupBy("leader", block).agg(listed.alias("members")).drop("block")
    return rows.filter(asked).groupBy("leader", block).agg(listed.alias("asked")).drop("block").join(members, "leader")
