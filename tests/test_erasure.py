"""Erasure of stored copies after retention."""

from __future__ import annotations

import os

import pytest

from ledgerwarden import jobs, schemas
from ledgerwarden.plans import erasure
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, read_table


def test_no_file_keeps_an_archived_client_and_the_tables_still_read(spark, sf0001):
    current, removed = erasure.retain_and_erase(spark, sf0001, "2026-07-01")
    gone = {r.client_id for r in removed.collect()}
    given = read_table(spark, sf0001, "live_clients")
    emails = {r.email.encode() for r in given.where("email is not null").collect() if r.client_id in gone and len(r.email) > 8}
    assert gone and emails
    folder = os.path.dirname(current)
    for place, _, names in os.walk(folder):
        for name in (n for n in names if n.endswith(".parquet")):
            columns = spark.read.parquet(os.path.join(place, name))
            if "email" in columns.columns:
                assert not emails & {r.email.encode() for r in columns.where("email is not null").collect()}
    state = read_state(spark, current)
    kept = jobs.run_retention(spark, sf0001).groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in kept} == {t: state.table(t).count() for t in schemas.STATE_TABLES}
    assert given.count() > 0


def test_nothing_is_deleted_when_a_table_is_missing(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/copy/live_clients/a")
    store.write_manifest(spark, f"{tmp_path}/current", {"live_clients": [f"{tmp_path}/copy/live_clients/a"]})
    with pytest.raises(RuntimeError):
        erasure._erase_unused(spark, f"{tmp_path}/copy", f"{tmp_path}/current")
    assert spark.read.parquet(f"{tmp_path}/copy/live_clients/a").count() == 3
