"""Tables addressed by database and name."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from ledgerwarden import jobs, schemas
from ledgerwarden.operators.invoices import delete_invoices, live_not_archived
from ledgerwarden.plans import databases
from ledgerwarden.sources.tables import read_state, table_paths

WITHOUT_PSEUDONYMS = ["table_name", "row_id", "client_id", "amount", "invoice_date", "archived_at"]


def rows(frame):
    return sorted(map(tuple, frame.select(WITHOUT_PSEUDONYMS).collect()), key=repr)


def test_tables_are_created_and_filled_once(spark, odd):
    created = sorted(jobs.create_tables(spark, odd, "odd_live", "odd_archive").collect())
    assert sorted(jobs.create_tables(spark, odd, "odd_live", "odd_archive").collect()) == created
    expected = sorted(
        ("archived" if table.startswith("archived") else "live", table, field.name, place, field.dataType.simpleString(), read_state(spark, odd).table(table).count())
        for table in schemas.STATE_TABLES
        for place, field in enumerate(schemas.TABLES[table].fields, 1)
    )
    assert list(map(tuple, created)) == expected


def test_jobs_return_the_same_rows_by_name(spark, sf0001):
    jobs.create_tables(spark, sf0001, "shop", "shop_archive")
    by_name = "databases:shop,shop_archive"
    assert jobs.revenue_report(spark, by_name).collect() == jobs.revenue_report(spark, sf0001).collect()
    assert rows(jobs.run_retention(spark, by_name)) == rows(jobs.run_retention(spark, sf0001))


def test_retention_on_databases_survives_a_stop(spark, sf0001, monkeypatch):
    jobs.create_tables(spark, sf0001, "stopped", "stopped_archive")
    expected = rows(jobs.run_retention(spark, sf0001))
    refresh = spark.catalog.refreshTable

    def stop(name):
        if "archived_clients" in name:
            raise RuntimeError("stopped")
        refresh(name)

    monkeypatch.setattr(type(spark.catalog), "refreshTable", lambda self, name: stop(name))
    with pytest.raises(RuntimeError):
        databases.retention_on_databases(spark, "stopped", "stopped_archive")
    monkeypatch.undo()
    location = "databases:stopped,stopped_archive"
    assert databases.pending_result(spark, location) is not None
    assert rows(databases.retention_on_databases(spark, "stopped", "stopped_archive")) == expected
    assert databases.pending_result(spark, location) is None
    left = read_state(spark, sf0001).live_clients.join(read_state(spark, location).live_clients, "client_id", "left_anti")
    stored = spark.read.schema(schemas.LIVE_CLIENTS).parquet(*table_paths(spark, location, "live_clients"))
    assert left.count() > 0 and stored.join(left, "client_id", "left_semi").count() == 0


def test_bucketed_invoices_are_joined_by_key_without_a_shuffle(spark, sf0001):
    jobs.create_tables(spark, sf0001, "keyed", "keyed_archive", buckets=4)
    location = "databases:keyed,keyed_archive"
    before = rows(jobs.run_retention(spark, sf0001))

    def unmoved(given):
        state = read_state(spark, given)
        gone = state.live_invoices.where(F.col("invoice_id") % 3 == 0)
        return live_not_archived(state.live_invoices, state.archived_invoices), delete_invoices(state.live_invoices, gone)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for named, landed in zip(unmoved(location), unmoved(sf0001)):
            assert "Exchange" not in named._jdf.queryExecution().executedPlan().toString()
            assert sorted(named.collect(), key=repr) == sorted(landed.collect(), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

    assert rows(databases.retention_on_databases(spark, "keyed", "keyed_archive")) == before
    stored = [path for path in read_state(spark, location).live_invoices.inputFiles()]
    assert len(stored) == 4, "one file per bucket after a run"
