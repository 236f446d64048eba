"""The HTML pass on its own: tree repair, text, sole strings and the facts it reports."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vetsift.operators.validate import validate_captures
from vetsift.sources import html_facts
from vetsift.sources.html_facts import detail_facts, links_of_names, page_facts, search_facts


def test_locator_is_the_first_class_token_match():
    html = ('<div class="hospital-locator-x">You are here</div>'
            '<div class="a hospital-locator">Please &amp; <b>refine</b></div>'
            '<div class="hospital-locator">You are here</div>')
    f = search_facts(html)
    assert f["locator_found"] and f["locator_text"] == "Please & refine"


def test_text_skips_scripts_and_comments():
    f = search_facts('<div class="hospital-locator">A<!-- You are here --><script>x="You are here"</script>B</div>')
    assert f["locator_text"] == "AB"


def test_unclosed_tags_nest_until_an_end_tag_closes_them():
    html = ('<div id="hospitalLocatorResultsList"><p><a class="recno-lookup">One<p>'
            '<a class="recno-lookup"> Two </a></div><a class="recno-lookup">Outside</a>')
    f = search_facts(html)
    assert f["list_names"] == ["One Two ", " Two "]


def test_links_take_the_first_text_node_of_direct_strong_children():
    html = ('<a class="x recno-lookup-y"><strong>Oak &quot;Vet&quot;<i>x</i>tail</strong></a>'
            '<a class="recno-lookup"><span><strong>Nested</strong></span></a>')
    assert search_facts(html)["link_texts"] == ['Oak "Vet"']


def test_contact_card_rules():
    html = ('<div id="hospitalLocatorDetailsAboveMap"><div class="card-body"><div>Phone: 1</div></div>'
            '<div class="card-body"><a href="x">no colon</a><a href=" http://a ">http://a</a>'
            '<div><b>Phone:</b> 555</div><div><span>Phone: 555 ext: 9</span></div>'
            '<a href="mailto:a@b.example?subject=hi">mail</a>'
            '<ul class="socials1-items"><li><a href="u1">X</a></li><li><a>Y</a></li></ul></div></div>')
    f = detail_facts(html)
    assert f["card_bodies"] == 2
    assert f["website_href"] == " http://a "
    assert f["phone_text"] == "Phone: 555 ext: 9"
    assert f["mail_hrefs"] == ["mailto:a@b.example?subject=hi"]
    assert f["socials"] == [{"label": "X", "href": "u1"}, {"label": "Y", "href": None}]
    assert not f["below"]


def test_cards_find_the_next_list_and_paragraph_anywhere_after_their_start():
    html = ('<div id="HospitalLocatorDetailsBelowMap">'
            '<div class="card"><div class="card-header"> Veterinarians </div></div>'
            '<div class="card card-body"><div class="card-header">Species Treated</div><ul><li>Cats</li></ul></div>'
            '<div class="card-body">not a card</div>'
            '<div class="card"><div class="card-header">Hospital Hours</div>'
            '<table><tr><th>Day</th></tr><tr><td>Mon</td><td>1</td></tr></table></div></div>'
            '<p>After</p>')
    cards = detail_facts(html)["cards"]
    assert [c["title"] for c in cards] == [" Veterinarians ", "Species Treated", "Hospital Hours"]
    assert cards[0]["items"] == ["Cats"] and cards[1]["items"] == ["Cats"]
    assert cards[2]["rows"] == [[], ["Mon", "1"]]
    assert cards[0]["paragraph"] == "After"
    assert cards[2]["items"] is None


def test_bare_less_than_stays_in_its_text():
    from vetsift.sources.html_facts import _parse

    root = _parse("<p>Cats < Dogs <b>5 < 6</b><![foo[x]]> end</p>").root
    paragraph = root.children[0]
    assert paragraph.children[0] == "Cats < Dogs "
    assert paragraph.children[1].sole_string() == "5 < 6"
    assert paragraph.children[-1] == " end"


def test_links_of_names_equal_a_plain_search():
    rnd = random.Random(3)
    links = ["".join(rnd.choice("ab c") for _ in range(rnd.randrange(9))) for _ in range(200)] + [None, "é Vet"]
    names = [" " + "".join(rnd.choice("ab c") for _ in range(rnd.randrange(7))) for _ in range(300)] + ["é", "Vet", "none"]
    want = [next((i + 1 for i, t in enumerate(links) if t is not None and n.strip() in t), None) for n in names]
    assert links_of_names(names, links) == want
    assert links_of_names(["a"], []) == [None]


def test_long_lists_are_not_compared_pairwise():
    class Counted(str):
        looks = 0

        def __contains__(self, part):
            Counted.looks += 1
            return str.__contains__(self, part)

    texts = [f"Animal Clinic {i:05}" for i in range(10_000)]
    assert links_of_names(texts, [Counted(t) for t in texts]) == list(range(1, 10_001))
    assert Counted.looks < 1_000_000


def test_a_page_that_breaks_the_parser_is_quarantined(spark, monkeypatch):
    def broken(html):
        raise AssertionError("unexpected call")

    monkeypatch.setattr(html_facts, "_parse", lambda html: broken(html) if html else html_facts._TreeBuilder())
    facts = [page_facts("<p>half", kind) for kind in ("search", "detail")]
    assert [f["error"] for f in facts] == ["AssertionError: unexpected call"] * 2
    assert not facts[0]["locator_found"] and not facts[1]["above"]
    parsed = spark.sql(
        "select id capture_id, 1L entry_id, 'r' run_id, if(id = 1, 'search', 'detail') kind, '' listed_name, "
        "timestamp_ntz'2024-01-01' fetched_at, '' array_text from range(1, 3)"
    )
    for column, ddl in (("search_page", html_facts.SEARCH_DDL), ("detail_page", html_facts.DETAIL_DDL)):
        parsed = parsed.withColumn(column, F.from_json(F.lit('{"error": "x", "above": false, "locator_found": false}'), ddl))
    rows = validate_captures(parsed).select("verdict", "reason").collect()
    assert [tuple(r) for r in rows] == [("quarantined", "page could not be parsed")] * 2


def test_large_batches_are_taken_in_small_parts():
    pages = [f"<div class=hospital-locator>{i}</div>" if i % 7 else None for i in range(1000)]
    batch = pa.record_batch({"id": range(1000), "html": pages})
    parts = list(html_facts.facts_batches(iter([batch, batch.slice(0, 0)]), "html", "page", "search"))
    assert max(p.num_rows for p in parts) <= 100
    rows = [r for p in parts for r in p.to_pylist()]
    assert [(r["id"], r["page"] and r["page"]["locator_text"]) for r in rows] == [(i, str(i) if i % 7 else None) for i in range(1000)]


def _tree(node):
    own = [_tree(c) if isinstance(c, html_facts._Node) else (type(c), str(c)) for c in node.children]
    return node.tag, node.attrs, node.order, own


@pytest.mark.parametrize(
    ("page", "usual"),
    [
        ("<!DOCTYPE html><p class=\"a b\" ID='x'>1 &amp; 2<br/><IMG src=\"\"></P>3", True),
        ("<title>a &lt; b</title><script>var a = \"&amp;\";</script><!-- note --><ul><li>1<li>2</ul></div>", True),
        ("<p>1 < 2</p>", False),
        ("<a href=\"?a=1&amp;b=2\">x</a>", False),
        ("<script>if (a < b) {}</script>", False),
        ("<title><b>x</b></title>", False),
        ("<textarea>x</textarea>", False),
        ("<p class=a hidden>x", False),
        ("<script>never closed", False),
        ("", True),
    ],
)
def test_usual_markup_gives_the_same_tree(page, usual):
    fast, library = html_facts._TreeBuilder(), html_facts._TreeBuilder()
    library.feed(page)
    library.close()
    assert fast.read_usual(page) == usual
    assert _tree(html_facts._parse(page).root) == _tree(library.root)
