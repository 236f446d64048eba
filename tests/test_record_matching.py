"""Hospital records linked by two equal values, against comparing all pairs."""

import itertools
import json
import random

from vetsift.operators.clusters import listed_records, match_records
from tests.pages import CAPTURES_DDL, capture, search_page


def test_matching_equals_comparing_all_pairs(spark):
    rnd = random.Random(8)
    rows = {(rnd.choice(["", "a", "b", "c", "d"]), rnd.choice(["", *"klmnopqrst"]), rnd.choice(["", *"0123456789"]), rnd.randrange(4))
            for _ in range(90)}
    records = sorted({r[:3] for r in rows})
    label = {r: r for r in records}
    for _ in records:
        for a, b in itertools.combinations(records, 2):
            if sum(x == y != "" for x, y in zip(a, b)) >= 2:
                label[a] = label[b] = min(label[a], label[b])
    want = []
    for r in records:
        group = {m for m in records if label[m] == label[r]}
        want.append((*r, *label[r], len(group), len({row[3] for row in rows if row[:3] in group})))
    got = match_records(spark.createDataFrame(list(rows), "name string, address string, phone string, entry_id bigint"))
    assert sorted(map(tuple, got.collect())) == want
    assert len(records) > len(set(label.values())) > 5


def test_listed_values_are_normalised(spark):
    entries = [{"name": " Oak \t VET ", "address": "1  Oak St", "phone": "(555) 01-00"}, {"name": "Elm", "address": None, "phone": 5},
               {"name": "Your Location"}, {"address": "x"}, {"name": 3}, 7]
    page = capture(1, 4, "r", "search", search_page("x", False, json.dumps(entries)), 1)
    got = listed_records(spark.createDataFrame([page, page], CAPTURES_DDL))
    assert sorted(map(tuple, got.collect())) == [("elm", "", "", 4), ("oak vet", "1 oak st", "5550100", 4)]
