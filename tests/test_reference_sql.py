"""Every query with reference SQL returns exactly the rows the SQL states.

Run on the clean tables and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from ledgerwarden import jobs
from ledgerwarden.reference_sql import reference_sql

from compare import assert_same_rows, duck

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    result = getattr(jobs, name)(spark, tables)
    expected = duck(tables).execute(SQL[name]).fetchall()
    assert_same_rows(result.collect(), expected, name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_retention_rows_match_sql_apart_from_random_pseudonyms(spark, request, folder):
    from ledgerwarden.plans.retention import RUN_ROWS_WITHOUT_PSEUDONYMS_SQL

    tables = request.getfixturevalue(folder)
    rows = getattr(jobs, "run_retention")(spark, tables).drop("anon_id")
    expected = duck(tables).execute(RUN_ROWS_WITHOUT_PSEUDONYMS_SQL).fetchall()
    assert_same_rows(rows.collect(), expected, "run_retention")
