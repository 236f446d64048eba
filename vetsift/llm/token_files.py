"""Token ids in flat binary files, with 64-bit offsets, for memory-mapped reading.

A folder holds three files for each range of ascending document ids: ``N.ids`` (unsigned 16- or 32-bit
integers, all documents in a row), ``N.offsets`` (64-bit, one more than documents, from 0) and
``N.docs`` (64-bit document ids). A range's place among all ids is the sum of the ranges before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetsift.llm.arrow import pieces
from vetsift.llm.ranges import NO_ID, place, range_number, range_starts
from vetsift.llm.tokens import token_ids

# Documents that are summed up at a time when files are read.
READ_DOCUMENTS = 5_000


def _store(folder: str, name: str, content: Iterator[bytes]) -> None:
    """Write one file under its final name only when it is whole, so that a task can run again."""
    files, path = fs.FileSystem.from_uri(folder)
    own = f"{path}/{name}.{uuid.uuid4().hex}"
    with files.open_output_stream(own) as out:
        for part in content:
            out.write(part)
    files.move(own, f"{path}/{name}")


def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's integers: memory-mapped on a file system that the machine mounts, else read."""
    files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if files.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int, wide: bool = False) -> DataFrame:
    """Encode every document and write the files described above to ``folder``, a new folder that driver
    and executors share.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer`` is the path of a
    vocabulary file that every worker can read; ``end_id`` follows each document. ``wide`` stores 32-bit
    ids, for vocabularies of more than 65,536 tokens. Null and empty texts are the end id alone; rows
    without an id come first. Returns one row per range: ``part``, ``base`` (ids before it), ``tokens`` and
    ``documents``.
    """
    spark = documents.sparkSession
    kind = "<u4" if wide else "<u2"
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    starts = range_starts(documents, int(spark.conf.get("spark.sql.shuffle.partitions")))
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, places, sizes = None, [], [0]

        def encoded() -> Iterator[bytes]:
            nonlocal part
            for batch in pieces(batches):
                part = batch.column("part")[0].as_py()
                ids = [own + end for own in token_ids((t or "" for t in batch.column("text").to_pylist()), tokenizer)]
                places.append(batch.column("place").to_numpy())
                sizes.extend(len(own) // 4 for own in ids)
                yield np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes()

        content = encoded()
        first = next(content, None)
        if first is None:
            return
        _store(folder, f"{part}.ids", (x for source in ((first,), content) for x in source))
        offsets = np.cumsum(sizes, dtype="<i8")
        _store(folder, f"{part}.offsets", iter([offsets.tobytes()]))
        _store(folder, f"{part}.docs", iter([np.concatenate(places).astype("<i8").tobytes()]))
        row = {"part": part, "tokens": int(offsets[-1]), "documents": len(sizes) - 1}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("tokens", pa.int64()), ("documents", pa.int64())]))

    parts = (
        documents.select(place().alias("place"), F.col("text").cast("string").alias("text"), range_number(starts).alias("part"))
        .repartitionById(max(1, len(starts)), F.col("part"))
        .sortWithinPartitions("place")
        .mapInArrow(write, "part int, tokens long, documents long")
    )
    written = sorted(parts.collect())  # one row per range
    bases = accumulate((p.tokens for p in written), initial=0)
    rows = [(p.part, base, p.tokens, p.documents) for p, base in zip(written, bases)]
    return spark.createDataFrame(rows, "part int, base long, tokens long, documents long")


def read_token_files(parts: DataFrame, folder: str, wide: bool = False) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers) per document. ``parts`` is
    what :func:`write_token_files` returned."""
    kind = "<u4" if wide else "<u2"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, base in ((p["part"], p["base"]) for batch in batches for p in batch.to_pylist()):
            ids, offsets, places = (_mapped(folder, f"{part}.{x}", k) for x, k in (("ids", kind), ("offsets", "<i8"), ("docs", "<i8")))
            for first in range(0, len(places), READ_DOCUMENTS):
                own = places[first : first + READ_DOCUMENTS]
                cuts = offsets[first : first + len(own) + 1]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own, mask=own == NO_ID), pa.array(cuts[:-1] + base), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = parts.select("part", "base").repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def new_folder(spark: SparkSession, shared: str) -> str:
    """The path of a new folder under ``shared``."""
    return os.path.join(shared, f"token-files-{uuid.uuid4().hex}")
