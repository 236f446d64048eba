"""Approximate aggregates stay within their stated error of the exact answers."""

import math
import os

import duckdb

from helpers import TABLES
from vetsift.functions.sql import PLACES_CTE, strip
from vetsift.plans import jobs


def _duck(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_distinct_hospitals_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = dict(_duck(folder, "WITH " + PLACES_CTE + f"""
        SELECT upper({strip("l.state")}), count(DISTINCT (name, lat, lng))
        FROM pl JOIN ledger l USING (entry_id) GROUP BY 1"""))
    got = {r.state: r.hospitals for r in jobs.approx_distinct_hospitals_by_state(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_distance_quantiles_within_one_percent_rank(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = _duck(folder, "WITH " + PLACES_CTE + f"""
        SELECT upper({strip("l.state")}), list(distance ORDER BY distance)
        FROM (SELECT DISTINCT capture_id, pos, entry_id, distance FROM pl) p JOIN ledger l USING (entry_id)
        WHERE isfinite(distance) GROUP BY 1""")
    exact = dict(rows)
    got = {r.state: r for r in jobs.approx_distance_quantiles(spark, folder).collect()}
    assert set(got) == set(exact)
    for state, values in exact.items():
        n = len(values)
        assert got[state].places == n
        for q, v in ((0.5, got[state].p50_miles), (0.9, got[state].p90_miles)):
            want_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, q, v)
            assert min(abs(r - want_rank) for r in ranks) <= max(1, 0.01 * n)
