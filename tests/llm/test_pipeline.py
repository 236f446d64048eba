"""Every stage keeps the columns of documents and works on what the stage before kept."""

import os
import random
import uuid

import corpus_pipeline
from corpus import SCHEMA, frame, odd_texts, sentence
from pyspark.sql import functions as F


def test_stages_from_raw_documents_to_sequences(spark, scratch):
    rng = random.Random(21)
    texts = [sentence(rng, 80) for _ in range(30)]
    secret = f"{sentence(rng, 40)} password=madeup1234 {sentence(rng, 40)}"  # made up for this test
    texts += [texts[0], texts[1].replace(" ", "  "), secret, *odd_texts()]
    folder = os.path.join(scratch, f"corpus-{uuid.uuid4().hex}")
    frame(spark, texts, lang=["aa"] * len(texts)).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        assert docs.dtypes == before.dtypes
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {30, 31} & kept["near_duplicates"].keys() and {0, 1} <= kept["near_duplicates"].keys()
    assert len(kept["secrets"]) == len(kept["near_duplicates"]) > 25
    assert kept["secrets"][32] == secret.replace("password=madeup1234", "*" * 19)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == kept["secrets"].keys()


def test_texts_that_share_word_pairs_but_few_longer_runs_both_stay(spark):
    words = sentence(random.Random(22), 100).split()
    other = [f"changed{i}" if i % 20 == 10 else word for i, word in enumerate(words)]
    docs = frame(spark, [" ".join(words), " ".join(other)])
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 1}


def test_documents_without_id_stay_and_repeated_rows_stay_once(spark):
    rng = random.Random(23)
    first, second, third, fourth = (sentence(rng, 60) for _ in range(4))
    rows = [(None, first), (None, second), (1, third), (1, third), (1, fourth), (2, third), (3, fourth), (3, fourth)]
    docs = spark.createDataFrame([(i, t, "aa", "made-up", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.dtypes == docs.dtypes
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, first), (0, second), (1, third), (1, fourth)])
    assert corpus_pipeline.mask_secrets(spark, kept, "").count() == 4
    assert corpus_pipeline.pack_sequences(spark, kept, "").count() == 4


def test_unlabelled_documents_and_columns_of_any_name_survive(spark):
    rng = random.Random(24)
    rows = [(i, sentence(rng, 80), None, "made-up", 1) for i in range(6)]
    docs = spark.createDataFrame(rows, SCHEMA)
    names = ["quality", "language", "row", "found", "secrets", "document", "a.b"]
    for name in names:
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, "")
        assert docs.dtypes == before.dtypes
    kept = docs.collect()
    assert {r.doc_id for r in kept} == set(range(6))
    assert all(r[name] == f"own {name}" for r in kept for name in names)
