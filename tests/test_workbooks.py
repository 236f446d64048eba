"""Workbooks written and read back unchanged; exports and ledger versions written as files."""

import os
import uuid

from pages import CAPTURES_DDL, DETAIL_OAK, LEDGER_DDL, SEARCH_OFALLON, capture, ledger_row
from vetsift.plans import directory
from sheets import read_sheets
from vetsift.sources.workbooks import read_ledger_workbooks, workbook_bytes


def test_sheets_round_trip_text_exactly():
    # made-up cell text, including formula-looking, control and escape-looking characters
    rows = [["City", "State", "Data"], ["o'fallon", "IL", "NA"], ["=1+1", "<tx>", None], ["a_x0041_b", "\x01", "None"]]
    back = read_sheets(workbook_bytes([("United States", rows), ("Canada", [["City"]])]))
    assert back[0] == ("United States", [r if r[-1] is not None else r[:-1] for r in rows])
    assert back[1] == ("Canada", [["City"]])


def test_ledger_rows_of_intake_workbooks(spark):
    rows = [
        ("/in/a.xlsx", 0, "United States", 0, ["City", "note", "State", "Data"]),
        ("/in/a.xlsx", 0, "United States", 1, ["nome", None, "AK", "NA"]),
        ("/in/a.xlsx", 0, "United States", 2, [None, " ", None]),
        ("/in/a.xlsx", 0, "United States", 3, [" o'fallon", "x", "il"]),
        ("/in/a.xlsx", 1, "Canada", 0, ["state", " city "]),
        ("/in/a.xlsx", 1, "Canada", 1, ["QC", "trois-rivières"]),
        ("/in/a.xlsx", 2, "Notes", 0, ["free text"]),
        ("/in/a.xlsx", 2, "Notes", 1, ["more"]),
        ("/in/other.xlsx", 0, "Canada", 0, ["City"]),
        ("/in/other.xlsx", 0, "Canada", 1, ["banff"]),
    ]
    cells = spark.createDataFrame(rows, "path string, sheet_pos int, sheet_name string, row_pos int, cells array<string>")
    files = spark.createDataFrame([("/in/a.xlsx",)], "path string")
    got = sorted((tuple(r)[1:] for r in read_ledger_workbooks(cells, files).collect()), key=repr)
    assert got == [
        ("Canada", 1, 0, "trois-rivières", "QC", None),
        ("United States", 0, 0, "nome", "AK", "NA"),
        ("United States", 0, 2, " o'fallon", "il", None),
    ]


def test_runs_in_one_second_and_runs_without_records_get_files_of_their_own(spark, scratch):
    only_origin = """<div class="hospital-locator">You are here</div><div id="hospitalLocatorResultsList"></div>
    <script>var locations = [{"name": "Your Location"}];</script>"""
    caps = spark.createDataFrame(
        [
            capture(1, 7, "r1", "search", SEARCH_OFALLON, 0), capture(2, 8, "r1", "search", SEARCH_OFALLON, 0),
            capture(3, 9, "r1", "search", only_origin, 0),
        ],
        CAPTURES_DDL,
    )
    ledger = spark.createDataFrame([ledger_row(i, "o'fallon", "IL", "") for i in (7, 8, 9)], LEDGER_DDL)
    folder = os.path.join(scratch, f"exports-{uuid.uuid4().hex}")
    listing = directory.write_exports(caps, ledger, folder).collect()
    sizes = {r.entry_id: (r.row_count, len(read_sheets(open(r.path, "rb").read())[0][1])) for r in listing}
    assert sizes == {7: (3, 4), 8: (3, 4), 9: (0, 1)}


def test_exports_are_written_per_city_run(spark, scratch):
    caps = spark.createDataFrame(
        [capture(1, 7, "r1", "search", SEARCH_OFALLON, 0), capture(2, 7, "r1", "detail", DETAIL_OAK, 5, listed_name="Oak Vet")],
        CAPTURES_DDL,
    )
    ledger = spark.createDataFrame([ledger_row(7, "o'fallon", "IL", "")], LEDGER_DDL)
    folder = os.path.join(scratch, f"exports-{uuid.uuid4().hex}")
    listing = directory.write_exports(caps, ledger, folder).collect()
    assert [(r.file_name, r.row_count) for r in listing] == [("o'fallon_IL_20240301_090000_7_r1.xlsx", 3)]
    path = os.path.join(folder, "country=United States", "State=IL", "o'fallon_IL_20240301_090000_7_r1.xlsx")
    assert listing[0].path == path
    (name, rows), = read_sheets(open(path, "rb").read())
    EXPORT_SOCIAL = directory.EXPORT_COLUMNS.index("Social Media")
    assert rows[0] == directory.EXPORT_COLUMNS
    assert [r[2] for r in rows[1:]] == ["Oak Vet", "Elm Clinic", "Oak Vet"]
    assert rows[1][EXPORT_SOCIAL] == "{'Blog': 'https://example.com/new'}"
