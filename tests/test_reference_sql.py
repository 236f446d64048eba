"""Every query that has reference SQL returns what the SQL returns, on the sf0.01 tables and on
the small table copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from helpers import duck_rows, rows_of
from vetsift.oracles import ORACLE_SQL
from vetsift.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = duck_rows(ORACLE_SQL[name], root)
    assert df.columns == cols
    assert rows_of(df) == expected
