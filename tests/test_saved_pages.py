"""Saved pages: finding the character set, files in folders, and the captures table made of them."""

import os

import pytest

from vetsift.operators.search import classify_search_pages
from vetsift.sources.saved_pages import import_saved_pages, page_digests, page_text, read_page_files
from tests.pages import search_page

TEXT = "Tierärzte – Żółw\r\n獣医\n"


@pytest.mark.parametrize("data, text", [
    (TEXT.encode(), TEXT),
    (b"\xef\xbb\xbf" + TEXT.encode(), TEXT),
    (b"\xff\xfe" + TEXT.encode("utf-16-le"), TEXT),
    (b"\xfe\xff" + TEXT.encode("utf-16-be"), TEXT),
    (b'<META http-equiv=x content="text/html; charset=Shift_JIS">' + "獣医".encode("shift_jis"), None),
    (b"<meta charset=iso-8859-1>\x80 \xe4", "<meta charset=iso-8859-1>€ ä"),
    (b"<!-- <meta charset=big5> -->" + "ä".encode(), "<!-- <meta charset=big5> -->ä"),
    (b"<meta charset='utf-16'>" + "ä".encode(), "<meta charset='utf-16'>ä"),
    (b"<meta charset=nonsense>" + "ä".encode(), "<meta charset=nonsense>ä"),
    (b"<meta charset=base64>" + "ä".encode(), "<meta charset=base64>ä"),
    (b"\xef\xbb\xbf<meta charset=windows-1252>" + "ä".encode(), "<meta charset=windows-1252>ä"),
    (b"a\xffb", "a�b"),
    (b"", ""),
])
def test_page_text(data, text):
    assert page_text(data) == text if text is not None else page_text(data).endswith("獣医")


def test_folder_in_mixed_encodings_gives_the_same_results(spark, tmp_path):
    """Status texts after a letter that each character set writes differently."""
    page = "é" + search_page("You are here")
    folder = tmp_path / "saved" / "saved"
    os.makedirs(folder / "a b")
    (folder / "one+1.html").write_bytes(page.encode())
    (folder / "a b" / "two%20.html").write_bytes(b"\xff\xfe" + page.encode("utf-16-le"))
    (folder / "unlisted.html").write_bytes(b"x")
    index = spark.createDataFrame(
        [("one+1.html", 1, "search"), ("a b/two%20.html", 2, "search"), ("missing.html", 3, "search")],
        "file string, capture_id bigint, kind string",
    )
    captures = import_saved_pages(read_page_files(spark, str(folder), index), str(tmp_path / "captures"))
    assert {r.capture_id: r.html for r in captures.collect()} == {1: page, 2: page, 3: None}
    classes = {r.capture_id: r.page_class for r in classify_search_pages(captures).collect()}
    assert classes == {1: "results", 2: "results", 3: "failed"}
    assert {r.characters for r in page_digests(captures).collect()} == {len(page), None}
