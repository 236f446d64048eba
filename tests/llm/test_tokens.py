"""Encoding, token files, packing and totals against the tokenizers library."""

import hashlib
import os
import random
import uuid
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from corpus import frame, odd_texts, sentence
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vetsift.llm import packing, queries, token_files, token_rollups
from vetsift.llm.bpe import encoded_texts
from vetsift.llm.tokens import ChunkCache, tokenizer_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


def texts():
    rng = random.Random(1)
    letters = "aàßéÉœΣσςİıǆﬁ가힣각ไทยक्षि中文̸́'.,!-_ \n\t\x1c\x85\xa0  019٣Ⅷ\U0001f469‍"
    return odd_texts() + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(300)]


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_prefix_encoding_is_exact(spark, library):
    rows = encoded_texts(frame(spark, texts()).withColumn("ids", F.lit(1)), tokenizer_path()).collect()
    for row in rows:
        ids = ids_of(library, texts()[row.doc_id])
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert len(rows) == len(texts())


def test_chunks_are_encoded_again_after_the_cache_was_emptied():
    cache = ChunkCache(lambda words: [w.encode() for w in words], limit=2)
    for _ in range(3):
        assert cache.look_up(["one two. three,", "", "two two"]) == [b"onetwo.three,", b"", b"twotwo"]


def test_token_files_round_trip(spark, library, scratch):
    docs = frame(spark, texts())
    folder = os.path.join(scratch, "token-files")
    parts = token_files.write_token_files(docs, folder, tokenizer_path(), 1)
    start = 0
    for row in token_files.read_token_files(parts, folder).orderBy("doc_id").collect():
        ids = [*ids_of(library, texts()[row.doc_id]), 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), folder + "-empty", tokenizer_path(), 1)
    assert token_files.read_token_files(empty, folder + "-empty").collect() == []


def test_packed_sequences_are_whole_and_few(spark, library):
    rng = random.Random(9)
    own = texts() + [sentence(rng, rng.choice([5, 40, 300, 900, 2500])) for _ in range(150)]
    rows = packing.packed_documents(frame(spark, own).withColumn("length", F.lit("x")), tokenizer_path(), 1).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_document[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for number, text in enumerate(own):
        ids, at = array("I", [*ids_of(library, text), 1]), 0
        for piece, row in enumerate(sorted(by_document[number], key=lambda r: r.piece)):
            part = ids[at : at + 4096]
            assert (row.piece, row.start, row.length, row.ids_crc32) == (piece, at, len(part), zlib.crc32(part.tobytes()))
            at += len(part)
        assert at == len(ids)
    total = 0
    for sequence in by_sequence.values():
        at = 0
        for row in sorted(sequence, key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= 4096
        total += at
    assert len(by_sequence) <= 1.05 * total / 4096 + 2
    assert packing.packed_documents(frame(spark, []), tokenizer_path(), 1).collect() == []


def test_short_documents_fill_sequences_without_gaps():
    counts = np.zeros(packing.SEQUENCE_TOKENS + 1, np.int64)
    counts[[1, 3, 1001]] = 4096, 4096, 400
    runs = packing.plan_sequences(counts)
    assert all(sum(lengths) <= packing.SEQUENCE_TOKENS for _, _, lengths in runs)
    assert sum(times for _, times, _ in runs) == -(-int(counts @ np.arange(len(counts))) // packing.SEQUENCE_TOKENS)


def test_totals_follow_inserts_deletes_and_revisions_once(spark, library, scratch):
    docs = frame(spark, [*texts()[:40], "one two", "three"], lang=["en", None] * 21)
    folder = os.path.join(scratch, "totals")
    assert token_rollups.token_totals(spark, folder).collect() == []
    counts = token_rollups.counted_documents(docs, tokenizer_path(), "v1")
    gone, changed = counts.filter("doc_id < 5"), counts.filter("doc_id between 10 and 20")
    better = changed.withColumn("tokenizer", F.lit("v2")).withColumn("n_tokens", F.col("n_tokens") + 1)
    for _ in range(2):  # every batch is delivered twice
        token_rollups.commit_batch(token_rollups.insertions(counts), folder, "a")
        token_rollups.commit_batch(token_rollups.deletions(gone), folder, "b")
        token_rollups.commit_batch(token_rollups.revisions(changed, better), folder, "c")
    want = defaultdict(lambda: [0, 0])
    for row in docs.filter("doc_id >= 5").collect():
        new = 10 <= row.doc_id <= 20
        total = want["made-up", row.lang, "v2" if new else "v1"]
        total[0] += 1
        total[1] += len(ids_of(library, row.text)) + new
    got = token_rollups.token_totals(spark, folder).collect()
    assert {(r.source, r.lang, r.tokenizer): [r.documents, r.tokens] for r in got} == want
    with pytest.raises(ValueError):
        token_rollups.commit_batch(token_rollups.insertions(counts), folder, "../elsewhere")
    assert hashlib.sha256(b"one two").hexdigest() in {r.text_hash for r in counts.collect()}


def test_totals_count_each_text_once(spark, library, scratch):
    own = [*texts()[:30], None, "", "one two", "one two", texts()[11]]
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    docs = frame(spark, own, lang=["en", None, "fr", "de", "es"] * 7)
    docs.union(docs.filter("doc_id = 3")).write.parquet(f"{folder}/documents.parquet")
    want, seen = defaultdict(lambda: [0, 0]), set()
    for i, text in enumerate(own):
        if (text or "") not in seen:
            seen.add(text or "")
            total = want["made-up", ["en", None, "fr", "de", "es"][i % 5]]
            total[0] += 1
            total[1] += len(ids_of(library, text))
    got = queries.deduplicated_token_totals(spark, folder).collect()
    assert {(r.source, r.lang): [r.documents, r.tokens] for r in got} == want
