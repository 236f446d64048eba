"""Statuses written back into intake workbooks: the rows that change, the files and their backup."""

from vetsift.plans.workbook_status import update_intake_workbooks
from tests.pages import LEDGER_DDL, ledger_row
from tests.sheets import read_sheets

CELLS_DDL = "row_id bigint, path string, sheet_pos int, sheet_name string, row_pos int, cells array<string>"
BOOK = "/in/cities_input.xlsx"


def _rows(us_data):
    us = [["Note", "Data", "State", "City"], ["=1+1", us_data[0], "mo", " o'fallon "], None, ["", us_data[1], "IL", "Alton"], ["x", us_data[2], "MO"]]
    rows = [(i, BOOK, 0, "United States", i, r) for i, r in enumerate(us) if r is not None]
    rows += [(10, BOOK, 1, "Canada", 0, ["City", "State", "Other", "Data"]), (11, BOOK, 1, "Canada", 1, ["Alton", "IL"])]
    rows += [(20, BOOK, 2, "Notes", 0, ["City", "data"]), (21, BOOK, 2, "Notes", 1, ["Alton", None]), (30, "/in/other.xlsx", 0, "Canada", 0, ["City"])]
    return rows


def test_statuses_are_written_back(spark, tmp_path):
    ledger = spark.createDataFrame([
        ledger_row(1, "O'Fallon", "MO", "error"), ledger_row(2, "O'FALLON ", "Mo", " added "), ledger_row(3, "Alton", "IL", "Added"),
        ledger_row(4, "", "MO", "added"), ledger_row(5, "alton", "il", "not found", country="Canada"),
    ], LEDGER_DDL)
    files = spark.createDataFrame([(BOOK,)], "path string")

    def update(rows, folder):
        got = update_intake_workbooks(spark.createDataFrame(rows, CELLS_DDL), files, ledger, str(tmp_path / folder))
        return {r.row_id: (r.old_data, r.new_data) for r in got.collect()}

    before = _rows(["", "old", None])
    assert update(before, "first") == {1: ("", "added"), 3: ("old", "old"), 4: ("", ""), 11: ("", "not found")}
    backup = read_sheets((tmp_path / "first/backup/in/cities_input.xlsx").read_bytes())
    updated = read_sheets((tmp_path / "first/workbooks/in/cities_input.xlsx").read_bytes())
    assert [name for name, _ in updated] == ["United States", "Canada", "Notes"]
    assert backup[0][1] == [["Note", "Data", "State", "City"], ["=1+1", "", "mo", " o'fallon "], [], ["", "old", "IL", "Alton"], ["x", None, "MO"]]
    assert backup[1][1][1] == ["Alton", "IL"] and updated[1][1][1] == ["Alton", "IL", None, "not found"]
    backup[0][1][1][1] = "added"
    assert updated[0] == backup[0] and updated[2] == backup[2]
    assert not (tmp_path / "first/workbooks/in/other.xlsx").exists()

    again = [(i, p, s, n, r, ["Alton", "IL", None, "not found"] if i == 11 else c) for i, p, s, n, r, c in _rows(["added", "old", None])]
    assert all(old == new for old, new in update(again, "second").values())
