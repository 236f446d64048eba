"""URL parts, listed rules and mined rules, on made-up addresses."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from vetsift.llm.url_filters import host_and_path, judged_urls, listed_rule, matched_rules, mined_rules, url_words


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "words"),
    [
        ("https://WWW.Shop-4.Example.net/en/a?b=/c#d", "www.shop-4.example.net", "/en/a", "example.net/en/", ["/a", "/en", "example", "net", "shop", "www"]),
        ("http://example.net?x://y.org/", "example.net", "", None, ["example", "net"]),
        ("ftp://net/EN/", "net", "/EN/", "net/", ["/en", "net"]),
        ("http://éX.internet/en/", "éx.internet", "/en/", None, ["/en", "internet", "éx"]),
        ("no address", "", "", None, []),
        ("http://", "", "", None, []),
        (None, "", "", None, []),
    ],
)
def test_parts_of_a_url(spark, url, host, path, rule, words):
    df = spark.createDataFrame([(url,)], "url string")
    own = host_and_path(F.col("url"))
    found = df.select(*own, listed_rule(*own, ["net/", "example.net/en/"]), url_words(*own)).first()
    assert tuple(found) == (host, path, rule, words)


def test_mined_rules_equal_brute_force(spark):
    rng = random.Random(31)
    words = ["ads", "bets", "com", "net", "www"]
    rows = [(sorted(rng.sample(words, rng.randint(0, 4))), None) for _ in range(900)]
    rows = [(w, "ads" in w and "net" in w or "bets" in w and rng.random() < 0.97) for w, _ in rows] + [(None, True), (["com"], None)]
    known = [(set(w), b) for w, b in rows if w is not None and b is not None]
    sure = {}
    for size in range(1, 6):
        for own in itertools.combinations(words, size):
            having = [b for w, b in known if w >= set(own)]
            if sum(having) >= 20 and sum(having) / len(having) >= 0.9:
                sure[own] = sum(having) / len(having)
    wanted = {w: c for w, c in sure.items() if not any(tuple(x for x in w if x != gone) in sure for gone in w)}
    rules = mined_rules(spark.createDataFrame(rows, "words array<string>, blocked boolean"), min_pages=20, min_confidence=0.9)
    found = {tuple(r.words): r for r in rules.collect()}
    assert {w: pytest.approx(r.confidence) for w, r in found.items()} == wanted and ("ads", "net") in wanted
    counts = {w: sum(w in own for own, _ in known) for w in words}
    assert all(counts[r.word] == min(counts[w] for w in r.words) for r in found.values())

    pages = spark.createDataFrame([(w, str(i), 1) for i, (w, _) in enumerate(rows)], "words array<string>, url string, rule int")
    best = {r.url: r.confidence for r in matched_rules(pages, rules).collect()}
    for i, (own, _) in enumerate(rows):
        fitting = [c for w, c in wanted.items() if own is not None and set(w) <= set(own)]
        assert best[str(i)] == (pytest.approx(max(fitting)) if fitting else None)


def test_words_anywhere_in_a_url_make_rules(spark):
    """Deep hosts and paths count to their ends, and what all addresses of one pattern share doesn't multiply the combinations."""
    path = "/".join(f"part{chr(97 + i)}" for i in range(24))
    pages = [(i, f"https://a.b.c.d.e.f.g.h.example.org/{path}/{'casino' if i % 2 else 'garden'}/{i}") for i in range(80)]
    pages += [(100, "https://example.com/one/two/three/casino"), (101, "https://example.com/one/two/three/garden")]
    labels = spark.createDataFrame([(i, i % 2 == 1) for i in range(80)], "page_id long, blocked boolean")
    rows = judged_urls(spark.createDataFrame(pages, "page_id long, url string"), labels, [], []).collect()
    assert {r.page_id: r.mined_rule for r in rows} == {i: "/casino" if i % 2 or i == 100 else None for i, _ in pages} | {101: None}


def test_words_that_always_occur_together_all_make_rules(spark):
    rows = [(["ads", "bets", "net"], True)] * 30 + [(["net"], False)] * 30 + [(["ads", "bets"], False)] * 20 + [(["net", "org"], False)] * 20
    rules = mined_rules(spark.createDataFrame(rows, "words array<string>, blocked boolean"))
    assert sorted((r.words, r.word) for r in rules.collect()) == [(["ads", "net"], "ads"), (["bets", "net"], "bets")]


def test_verdicts(spark):
    pages = [(i, f"https://p{'q' * (i % 7)}.casino-win.example.com/en/{i}") for i in range(60)]
    pages += [(100 + i, f"https://shop.example.com/en/{i}") for i in range(60)]
    pages += [(300, "https://new.casino-win.example.org/de/"), (301, "https://a.net/"), (301, "https://a.net/"), (302, None)]
    labels = [(i, i < 100) for i in (*range(50), *range(100, 150))] + [(None, True), (1, None), (999, True)]
    frames = [spark.createDataFrame(pages, "page_id long, url string").withColumn("words", F.lit("made up"))]
    frames.append(spark.createDataFrame(labels, "page_id long, blocked boolean"))
    rows = judged_urls(*frames, ["net/"], ["a.org/"]).collect()
    verdicts = {r.page_id: r.verdict for r in rows}
    assert len(rows) == len(pages) == 124
    assert all(verdicts[i] == ("block" if i < 100 or i in (300, 301) else "allow") for i in verdicts)
    none = [f.limit(0) for f in frames]
    assert judged_urls(*none, ["net/"], []).collect() == []
    assert judged_urls(frames[0], none[1], [], []).filter("verdict = 'block'").isEmpty()
