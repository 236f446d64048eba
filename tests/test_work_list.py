"""Intake workbooks loaded into the ledger, and the snapshot merged from several deliveries."""

import os
import uuid

from helpers import rows_of
from pages import CAPTURES_DDL, SEARCH_OFALLON, capture
from vetsift.operators import history
from vetsift.plans.snapshot_store import update_snapshot
from vetsift.plans.work_list import refresh_work_list


def test_snapshot_merges_deliveries(spark, scratch):
    later = SEARCH_OFALLON.replace("555-0101", "555-7777")
    one = spark.createDataFrame([capture(1, 7, "r1", "search", SEARCH_OFALLON, 0)], CAPTURES_DDL)
    two = spark.createDataFrame([capture(2, 7, "r2", "search", later, 5)], CAPTURES_DDL)
    base = os.path.join(scratch, f"sightings-{uuid.uuid4().hex}")
    update_snapshot(spark, base, one)
    want = rows_of(history.latest_hospital_snapshot(one.unionByName(two)))
    assert rows_of(update_snapshot(spark, base, two)) == want
    assert rows_of(update_snapshot(spark, base, two)) == want
