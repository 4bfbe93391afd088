"""Creating the tiers, bulk inserts and result sets."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest

from ledgerwarden import schemas
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import append_rows, create_tables, read_state, write_state

from seed import seed_state


def test_create_tables_is_idempotent(spark, tmp_path):
    create_tables(spark, "shop_live", "shop_archive", str(tmp_path))
    create_tables(spark, "shop_live", "shop_archive", str(tmp_path))
    described = spark.table("shop_archive.archived_invoices").schema
    assert described.fieldNames() == schemas.ARCHIVED_INVOICES.fieldNames()
    assert spark.table("shop_live.live_invoices").schema["amount"].dataType == schemas.MONEY
    assert spark.table("shop_live.live_clients").count() == 0


def test_append_rows_fills_defaults(spark):
    now = _dt.datetime(2026, 1, 1, 12, 0)
    existing = spark.createDataFrame([], schemas.LIVE_CLIENTS)
    # Made-up client for the test.
    rows = spark.createDataFrame([(11, "Doe", "Jo", "jo@example.com", "x")], "client_id long, last_name string, first_name string, email string, password_hash string")
    result = append_rows(existing, rows, "live_clients", now).collect()
    assert len(result) == 1 and result[0].address is None and result[0].created_at == now


def test_result_set_round_trip_and_refusal(spark):
    state = seed_state(spark)
    target = store.new_work_dir(spark, "tables")
    write_state(spark, target, {name: state.table(name) for name in schemas.STATE_TABLES})
    back = read_state(spark, target)
    for name in schemas.STATE_TABLES:
        assert sorted(map(tuple, back.table(name).collect())) == sorted(map(tuple, state.table(name).collect()))
    assert back.live_invoices.agg({"amount": "sum"}).first()[0] == Decimal("5898.34")
    with pytest.raises(FileExistsError):
        write_state(spark, target, {"live_clients": state.live_clients})
