"""Language model, fingerprints and shards."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from corpus import frame, odd_texts, sentence
from pyspark.sql import functions as F

from vetsift.llm import language_id
from vetsift.llm.fingerprints import edited_fingerprints
from vetsift.llm.sharding import even_tree, grown_tree, shard_of, sharded_documents

SOUNDS = {"aa": "bal dor kin mes".split(), "bb": "schu öng ptz üri".split(), "cc": "ção nhe ilho ável".split()}


def labelled(count):
    rng = random.Random(12)
    langs = rng.choices(list(SOUNDS), k=count)
    return langs, [" ".join("".join(rng.choices(SOUNDS[x], k=3)) for _ in range(rng.randint(4, 40))) for x in langs]


def test_languages_of_held_out_texts(spark):
    langs, texts = labelled(600)
    extra = odd_texts()
    docs = frame(spark, texts + extra, lang=langs + [None] * len(extra)).withColumn("language", F.lit(1))
    model = language_id.fit_language_model(docs)
    assert model.languages == ("aa", "bb", "cc")
    rows = language_id.identified_documents(docs, model).withColumn("held", language_id.held_out()).collect()
    tested = [r for r in rows if r.held and r.doc_id < 600]
    assert len(tested) > 150
    assert np.mean([r.language.lang_pred == r.lang for r in tested]) > 0.97
    assert np.mean([r.language.accepted for r in tested]) > 0.97
    assert [r.language.lang_pred for r in rows if not any(c.isalpha() for c in r.text or "")] == ["und"] * 3
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_a_rare_language_is_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 20)
    langs, texts = labelled(600)
    docs = frame(spark, texts + ["жук юла щит"] * 4, lang=langs + ["dd"] * 4)
    assert language_id.fit_language_model(docs).languages == ("aa", "bb", "cc", "dd")


def test_a_filter_on_the_language_does_not_repeat_the_model(spark):
    langs, texts = labelled(60)
    docs = frame(spark, texts, lang=langs)
    found = language_id.identified_documents(docs, language_id.fit_language_model(docs)).filter("language.accepted")
    plan = found.select("doc_id", "language.lang_pred")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_counting_subwords_takes_little_more_memory_than_its_result():
    texts = pa.array(labelled(256)[1])
    tracemalloc.start()
    shares = language_id.subword_shares(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * shares.nbytes
    assert np.array_equal(shares[200:], language_id.subword_shares(texts[200:]))


def test_no_labels_and_no_documents(spark):
    docs = frame(spark, ["some words", None])
    model = language_id.fit_language_model(docs)
    assert [r.language.lang_pred for r in language_id.identified_documents(docs, model).collect()] == ["und", "und"]
    one = frame(spark, ["some words"] * 4, lang=["aa"] * 4)
    model = language_id.fit_language_model(one)
    assert {r.language.lang_pred for r in language_id.identified_documents(one, model).collect()} == {"aa"}
    assert language_id.identified_documents(one.limit(0), model).collect() == []


def test_edited_texts_and_equal_fingerprints(spark):
    rng = random.Random(13)
    texts = odd_texts() + [sentence(rng, rng.randint(5, 200)) for _ in range(80)]
    texts += texts[20:30]
    rows = {r.doc_id: r for r in edited_fingerprints(frame(spark, texts).withColumn("place", F.lit(1))).collect()}
    assert len(rows) == len(texts)
    by_text = {}
    for i, text in enumerate(t or "" for t in texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)] or ""
        assert rows[i].n_chars == len(text)
        assert rows[i].edited == text[: len(text) - half] + following[:half]
        assert by_text.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_next <= 1
        if rows[i].edited == text:
            assert rows[i].near_edited == 1
    long = [r for r in rows.values() if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > 3 * np.mean([r.near_next for r in long])
    assert edited_fingerprints(frame(spark, [])).collect() == []


def test_shards_are_even_and_grow_by_moves_into_the_new_one(spark):
    texts = odd_texts() * 300
    rows = sharded_documents(frame(spark, texts).withColumn("shard", F.lit(1)), even_tree(40), 40).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        assert r.grown_shard in (r.shard, 40)
    assert sorted(slots) == list(range(40))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) < 1.6 * len(texts) / 40
    assert 0.01 < np.mean([r.grown_shard == 40 for r in rows]) < 0.04
    assert sharded_documents(frame(spark, []), even_tree(40), 40).collect() == []


def test_a_changed_weight_moves_rows_only_into_its_subtree(spark):
    before, after = even_tree(16), even_tree(16)
    after["region-1"]["rack-2"][9] = 3.0
    keys = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    moved = keys.select(shard_of(F.col("k"), before).alias("a"), shard_of(F.col("k"), after).alias("b")).filter("a <> b").collect()
    assert moved and all(r.b // 8 == 1 for r in moved)
    assert grown_tree(before, 16).keys() - before.keys() == {"region-of-16"}
