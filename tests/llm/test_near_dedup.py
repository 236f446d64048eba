import random
import re

import pytest
from corpus import frame, odd_texts, sentence

from vetsift.llm import near_dedup
from vetsift.llm.near_dedup import near_duplicates


def shingles(text, length):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return set(zip(*(words[k:] for k in range(length)))) or ({tuple(words)} if words else set())


def by_brute_force(texts, length):
    """(shingles, smallest reachable document) of every text, comparing all pairs."""
    sets = [shingles(t, length) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label)]


def variants(rng, words, count, edits):
    base = sentence(rng, words).split()
    for _ in range(count):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = rng.choice(["changed", "other", "", sentence(rng, 1)])
        yield " ".join(copy)


def corpus():
    rng = random.Random(3)
    texts = odd_texts() + [sentence(rng, rng.randint(2, 300)) for _ in range(60)]
    for words, count, edits in ((120, 60, 14), (30, 25, 5), (12, 12, 3), (400, 8, 40)):
        texts += variants(rng, words, count, edits)
    return texts + texts[20:30]


@pytest.mark.parametrize("length", [2, 5])
def test_components_equal_brute_force(spark, length):
    texts = corpus()
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts), length).collect()}
    want = by_brute_force(texts, length)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == dict(enumerate(want))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_groups_split_into_blocks_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_VALUES", 500)
    texts = list(variants(random.Random(8), 100, 150, 16))
    got = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, texts), 2).collect()}
    assert got == {i: c for i, (_, c) in enumerate(by_brute_force(texts, 2))}


def test_empty_table_clashing_columns_and_repeated_or_null_ids(spark):
    from pyspark.sql import functions as F

    assert near_duplicates(frame(spark, [])).collect() == []
    docs = frame(spark, ["one two three", "one two three", "four five"])
    docs = docs.union(docs.filter("doc_id = 2")).union(docs.filter("doc_id = 1").withColumn("doc_id", F.lit(None)))
    docs = docs.withColumn("id", F.lit("x")).withColumn("component_id", F.lit(1)).withColumn("key", F.lit(2))
    got = sorted((tuple(r) for r in near_duplicates(docs, 2).collect()), key=repr)
    assert got == sorted(
        [(0, 2, 0, True), (1, 2, 0, False), (2, 1, 2, True), (2, 1, 2, True), (None, 2, None, True)], key=repr
    )
