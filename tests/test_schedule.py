"""The schedule planned in one pass against a plain loop over the days. All clients and orders are made up."""

from __future__ import annotations

import calendar
import datetime as _dt
import random
from decimal import Decimal

import pytest

from ledgerwarden import schemas
from ledgerwarden.functions import periods
from ledgerwarden.plans import reports, schedule
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state

from seed import client_rows

D = _dt.date
FIRST, LAST = D(2026, 2, 24), D(2026, 3, 9)


def months_before(day: D, months: int) -> D:
    at = day.year * 12 + day.month - 1 - months
    year, month = divmod(at, 12)
    return D(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def made_tables():
    """Clients near every limit, leftovers of a stopped run, and orders that keep some of them."""
    chance = random.Random(11)
    near = lambda years: months_before(FIRST, 12 * years) + _dt.timedelta(days=chance.randint(-6, 20))
    clients, invoices, messages, archived = list(range(1, 121)), [], [], []
    for number in range(1, 420):
        day = chance.choice([near(3), near(3), near(10), near(12), None, D(2026, 2, 10)] if number % 9 else [near(3)])
        amount = None if chance.random() < 0.05 else Decimal(number)
        invoices.append((number, amount, day, chance.choice([*clients[:110], 500, None])))
        if chance.random() < 0.08:
            archived.append((number, "a-" + str(number), Decimal(number), day or FIRST, None))
    for number in range(1, 300):
        sent = _dt.datetime.combine(FIRST, _dt.time()) + _dt.timedelta(hours=chance.randint(-60, 24 * 16))
        day = chance.choice([near(3), near(10), D(2026, 2, 15), D(2026, 3, 1), D(2027, 1, 1)]).isoformat()
        typed = chance.choice([str(1000 + number), str(1000 + number), "junk"])
        row = (number, sent, chance.choice([*clients, 900, None]), typed, chance.choice([day, day, day, "2026-02-30"]))
        messages += [row] * chance.choice([1, 1, 2]) + [(number, sent + _dt.timedelta(days=2), *row[2:])] * (number % 7 == 0)
    return clients, invoices, archived, messages


def day_by_day(clients, invoices, archived, messages):
    """The tables and counts of every day, one day after the other."""
    live, owners, moved = {i: (a, d, c) for i, a, d, c in invoices}, set(clients), {row[0]: row[2:4] for row in archived}
    people, judged, earliest = set(), set(), {}
    for row in messages:
        earliest[row[0]] = min(row, earliest.get(row[0], row), key=lambda r: r[1])
    day = FIRST
    while day <= LAST:
        accepted = refused = 0
        for number, sent, client, amount, date in earliest.values():
            if number in judged or sent >= _dt.datetime.combine(day, _dt.time()):
                continue
            judged.add(number)
            if client in owners and amount != "junk" and date != "2026-02-30":
                live[f"order {number}"] = (Decimal(amount), D.fromisoformat(date), client)
                accepted += 1
            else:
                refused += 1
        active = {c for _, d, c in live.values() if d and d >= months_before(day, 36)}
        gone = owners - active
        before = len(moved)
        for key, (amount, date, client) in list(live.items()):
            whole = None not in (amount, date, client)
            if key in moved:
                del live[key]
            elif client in gone or (whole and date < months_before(day, 120)):
                if whole:
                    moved[key] = (amount, date)
                    people.add(client)
                del live[key]
        owners, people = owners - gone, people | gone
        total = None
        if day.day == 1:
            month = months_before(day, 1)
            rows = [v[:2] for k, v in live.items() if k not in moved] + list(moved.values())
            total = sum((a for a, d in rows if a is not None and d and (d.year, d.month) == (month.year, month.month)), Decimal(0))
        yield day, (accepted, refused, len(gone), len(moved) - before, total), (
            set(owners), sorted(map(repr, live.values())), set(people), sorted(map(repr, moved.values()))
        )
        day += _dt.timedelta(days=1)


def contents(state):
    return (
        {r.client_id for r in state.live_clients.collect()},
        sorted(repr((r.amount and Decimal(r.amount), r.invoice_date, r.client_id)) for r in state.live_invoices.selectExpr("cast(amount as int) amount", "invoice_date", "client_id").collect()),
        {r.client_id for r in state.archived_clients.collect()},
        sorted(repr((Decimal(r.amount), r.invoice_date)) for r in state.archived_invoices.selectExpr("cast(amount as int) amount", "invoice_date").collect()),
    )


@pytest.fixture(scope="module", params=[True, False], ids=["with orders", "retention alone"])
def run(spark, request):
    clients, invoices, archived, messages = made_tables()
    state = schemas.State(
        spark.createDataFrame(client_rows(clients), schemas.LIVE_CLIENTS),
        spark.createDataFrame(invoices + invoices[::5], schemas.LIVE_INVOICES),
        spark.createDataFrame([], schemas.ARCHIVED_CLIENTS),
        spark.createDataFrame(archived, schemas.ARCHIVED_INVOICES),
    )
    feed = spark.createDataFrame(messages, schemas.INVOICE_INTAKE) if request.param else None
    root = store.new_work_dir(spark, "schedule-test")
    schedule.run_days(spark, state, FIRST, LAST, root, feed=feed)
    return state, feed, root, list(day_by_day(clients, invoices, archived, messages if request.param else []))


def test_the_tables_of_every_day_equal_those_of_a_loop(spark, run):
    _, _, root, days = run
    for day, _, expected in days:
        assert contents(read_state(spark, f"{root}/day={day}")) == expected, day


def test_the_account_of_each_day_equals_that_of_a_loop(spark, run):
    _, feed, root, days = run
    if feed is None:
        return
    rows = schedule.run_summary(spark, root, FIRST, LAST).orderBy("run_date").collect()
    assert [(r.run_date, tuple(r)[1:]) for r in rows] == [(day, counts) for day, counts, _ in days]
    assert store.list_children(spark, f"{root}/reports") == ["report-26-02-to-26-02.txt"]


def test_history_gives_the_rows_of_each_day(spark, run):
    _, _, root, days = run
    rows = schedule.tier_history(spark, root).collect()
    assert len({(r.table_name, r.row_id) for r in rows}) == len(rows)
    for day, _, (clients, invoices, people, moved) in days:
        held = [r for r in rows if (r.entered_on is None or r.entered_on <= day) and (r.left_on is None or r.left_on > day)]
        counts = [sum(r.table_name == name for r in held) for name in schemas.STATE_TABLES]
        assert counts == [len(clients), len(invoices), len(people), len(moved)]


def test_no_personal_data_of_clients_that_left_is_stored(spark, run):
    _, _, root, days = run
    stored = spark.read.option("recursiveFileLookup", "true").schema(schemas.LIVE_CLIENTS).parquet(f"{root}/live_clients")
    assert {r.client_id for r in stored.where("email is not null").collect()} == days[-1][2][0]


def test_reports_do_not_each_read_the_whole_live_tier(spark, run, monkeypatch):
    state, feed, _, _ = run
    if feed is None:
        return
    root, read, revenue = store.new_work_dir(spark, "schedule-test"), [], reports.revenue_for_period
    monkeypatch.setattr(reports, "revenue_for_period", lambda live, *rest: read.append(live.inputFiles()) or revenue(live, *rest))
    schedule.run_days(spark, state, FIRST, D(2026, 4, 1), root, feed=feed)
    assert len(read) == 2 and not any("live_invoices/same" in path for paths in read for path in paths)
    for day in (D(2026, 3, 1), D(2026, 4, 1)):
        held = read_state(spark, f"{root}/day={day}")
        expected = revenue(held.live_invoices, held.archived_invoices, periods.previous_month(day)).collect()
        assert spark.read.parquet(store.committed_attempt(spark, f"{root}/_work/revenue/day={day}")).collect() == expected


def test_a_stopped_run_goes_on_at_the_first_day_without_tables(spark, run, monkeypatch):
    state, feed, root, _ = run
    if feed is None:
        return
    write, again = store.write_manifest, store.new_work_dir(spark, "schedule-test")

    def stop(spark, location, tables):
        if location.endswith("2026-03-03"):
            raise RuntimeError("stopped")
        write(spark, location, tables)

    monkeypatch.setattr(store, "write_manifest", stop)
    with pytest.raises(RuntimeError):
        schedule.run_days(spark, state, FIRST, LAST, again, feed=feed)
    monkeypatch.setattr(store, "write_manifest", write)
    early = read_state(spark, f"{again}/day=2026-03-02").archived_clients.collect()
    schedule.run_days(spark, state, FIRST, LAST, again, feed=feed)
    assert contents(read_state(spark, f"{again}/day={LAST}")) == contents(read_state(spark, f"{root}/day={LAST}"))
    assert set(early) <= set(read_state(spark, f"{again}/day={LAST}").archived_clients.collect())
