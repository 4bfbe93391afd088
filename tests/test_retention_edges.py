"""Cutoffs, leap days, leftovers and the daily replay."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions.dates import first_day_older_than
from ledgerwarden.operators.activity import inactive_clients
from ledgerwarden.plans import retention, schedule
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state

from seed import AS_OF, client_rows, seed_state

D = _dt.date


def inactive_ids(spark, rows, as_of=AS_OF, clients=(1, 2)):
    state = seed_state(spark, invoices=rows, clients=client_rows(clients))
    return sorted(r.client_id for r in inactive_clients(state.live_clients, state.live_invoices, as_of).collect())


def test_three_year_cutoff_is_strict(spark):
    rows = [(1, 1, D(2023, 1, 15), "1.00"), (2, 2, D(2023, 1, 14), "1.00")]
    assert inactive_ids(spark, rows) == [2]


def test_leap_day_cutoff(spark):
    rows = [(1, 1, D(2025, 2, 28), "1.00"), (2, 2, D(2025, 2, 27), "1.00")]
    assert inactive_ids(spark, rows, as_of="2028-02-29") == [2]


def test_client_without_invoices_is_inactive_however_new(spark):
    clients = client_rows([1])
    state = seed_state(spark, invoices=[], clients=clients)
    assert inactive_clients(state.live_clients, state.live_invoices, AS_OF).count() == 1


def test_ten_year_cutoff_is_strict_and_one_uuid_per_owner(spark):
    rows = [
        (1, 1, D(2025, 6, 1), "5.00"),
        (2, 1, D(2016, 1, 15), "2.00"),
        (3, 1, D(2016, 1, 14), "3.00"),
        (4, 1, D(2015, 3, 1), "4.00"),
    ]
    state = seed_state(spark, invoices=rows, clients=client_rows([1]))
    out = retention.retain(spark, state, AS_OF, store.new_work_dir(spark, "edge-expired"))
    assert sorted(r.invoice_id for r in out.archived_invoices.collect()) == [3, 4]
    assert out.archived_invoices.select("anon_id").distinct().count() == 1
    assert out.archived_clients.count() == 1 and out.live_clients.count() == 1


def test_leftover_in_both_tiers_is_dropped_from_live(spark):
    anon = "0f0e0d0c-0b0a-4908-8706-050403020100"
    state = seed_state(
        spark,
        invoices=[(1, 1, D(2025, 6, 1), "5.00"), (2, 1, D(2025, 7, 1), "6.00")],
        clients=client_rows([1]),
        archived_clients=[(1, anon, _dt.datetime(2025, 12, 1))],
        archived_invoices=[(2, anon, Decimal("6.00"), D(2025, 7, 1), _dt.datetime(2025, 12, 1))],
    )
    out = retention.retain(spark, state, AS_OF, store.new_work_dir(spark, "edge-leftover"))
    assert [r.invoice_id for r in out.live_invoices.collect()] == [1]
    assert out.archived_invoices.count() == 1


def _add_months(day: _dt.date, months: int) -> _dt.date:
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = [31, 29 if (year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)) else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1]
    return _dt.date(year, month, min(day.day, last))


def test_first_day_older_than_matches_day_by_day_search(spark):
    start = D(2019, 1, 1)
    days = spark.range(0, 3 * 366).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    for months in (36, 120):
        got = {r.d: r.first for r in days.select("d", first_day_older_than(F.col("d"), months).alias("first")).collect()}
        for day, first in got.items():
            probe = _add_months(day, months)
            while not day < _add_months(probe, -months):
                probe += _dt.timedelta(days=1)
            assert first == probe, (day, months)


def test_closed_form_replay_equals_day_by_day_runs(spark):
    rows = [
        (1, 1, D(2023, 1, 16), "1.00"),
        (2, 2, D(2023, 1, 18), "2.00"),
        (3, 3, D(2016, 1, 17), "3.00"),
        (4, 3, D(2025, 12, 1), "4.00"),
        (5, 4, None, "5.00"),
        (6, 5, D(2016, 1, 20), None),
        (7, None, D(2010, 1, 1), "7.00"),
        (8, 99, D(2016, 1, 16), "8.00"),
    ]
    state = seed_state(spark, invoices=rows, clients=client_rows([1, 2, 3, 4, 5]))
    fast = schedule.replay_daily(spark, state, "2026-01-15", "2026-01-21", store.new_work_dir(spark, "replay"))
    slow = retention.replay_daily_stepwise(spark, state, "2026-01-15", "2026-01-21", store.new_work_dir(spark, "replay-step"))
    columns = ["table_name", "row_id", "client_id", "amount", "invoice_date", "archived_at"]
    a = sorted(map(tuple, retention.state_rows(fast).select(columns).collect()), key=repr)
    b = sorted(map(tuple, retention.state_rows(slow).select(columns).collect()), key=repr)
    assert a == b
    stamps = {r.invoice_id: r.archived_at for r in fast.archived_invoices.collect()}
    assert stamps[1] == _dt.datetime(2026, 1, 17) and stamps[3] == _dt.datetime(2026, 1, 18)


def test_replay_started_again_returns_committed_result(spark):
    state = seed_state(spark)
    root = store.new_work_dir(spark, "replay-again")
    first = schedule.replay_daily(spark, state, "2026-01-10", "2026-01-15", root)
    again = schedule.replay_daily(spark, state, "2026-01-10", "2026-01-15", root)
    assert sorted(map(tuple, first.archived_clients.collect())) == sorted(map(tuple, again.archived_clients.collect()))
    days = [n for n in store.list_children(spark, root) if n.startswith("day=")]
    assert len(days) == 6
    tables = read_state(spark, f"{root}/day=2026-01-10")
    assert tables.archived_clients.count() == first.archived_clients.count() > 0


def test_phase_a_alone_leaves_other_invoices_even_if_archived(spark):
    rows = [(10, 1, D(2025, 5, 1), "1.00"), (11, 1, D(2025, 5, 2), "2.00"), (12, 2, D(2020, 5, 1), "3.00"), (13, 2, D(2020, 5, 2), "4.00")]
    archived = [(11, "a", Decimal("2.00"), D(2025, 5, 2), None), (13, "b", Decimal("4.00"), D(2020, 5, 2), None)]
    state = seed_state(spark, invoices=rows, clients=client_rows((1, 2)), archived_invoices=archived)
    after = retention.retain(spark, state, AS_OF, store.new_work_dir(spark, "phase-a"), retention.PHASE_A)
    assert sorted(r.invoice_id for r in after.live_invoices.collect()) == [10, 11]
    assert sorted(r.invoice_id for r in after.archived_invoices.collect()) == [11, 12, 13]
    both = retention.retain(spark, state, AS_OF, store.new_work_dir(spark, "both-phases"))
    assert [r.invoice_id for r in both.live_invoices.collect()] == [10]


def test_phase_b_policy_guard():
    import pytest

    with pytest.raises(ValueError):
        retention.Policy(inactive_years=5, invoice_years=3)
    assert schemas.INVOICE_YEARS >= schemas.INACTIVE_YEARS
