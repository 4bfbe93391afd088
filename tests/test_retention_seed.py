"""Retention on the worked example, with the states worked out by hand."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwarden.plans import retention
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state

from seed import AS_OF, seed_state, totals


def ids(df, column):
    return sorted(r[0] for r in df.select(column).collect())


@pytest.fixture(scope="module")
def after_run(spark):
    return retention.retain(spark, seed_state(spark), AS_OF, store.new_work_dir(spark, "seed"))


def test_phase_a_alone_as_written(spark):
    out = retention.retain(spark, seed_state(spark), AS_OF, store.new_work_dir(spark, "seed-a"), retention.PHASE_A)
    assert ids(out.live_clients, "client_id") == [1, 2, 3, 4, 5]
    assert totals(out.live_invoices) == (11, Decimal("2845.04"))
    assert ids(out.archived_clients, "client_id") == [6, 7, 8, 9, 10]
    assert totals(out.archived_invoices) == (10, Decimal("3053.30"))


def test_daily_run(after_run):
    assert ids(after_run.live_clients, "client_id") == [1, 2, 3, 4, 5]
    assert totals(after_run.live_invoices) == (10, Decimal("2654.64"))
    assert ids(after_run.archived_clients, "client_id") == [1, 6, 7, 8, 9, 10]
    assert totals(after_run.archived_invoices) == (11, Decimal("3243.70"))


def test_pseudonyms_are_random_v4_and_one_per_client(after_run):
    rows = after_run.archived_clients.collect()
    anon = [r.anon_id for r in rows]
    assert len(set(anon)) == len(anon)
    assert all(len(a) == 36 and a == a.lower() and a[14] == "4" for a in anon)
    stamps = {r.archived_at for r in rows}
    assert stamps == {_dt.datetime(2026, 1, 15)}


def test_no_personal_column_reaches_the_archive(after_run):
    assert after_run.archived_clients.columns == ["client_id", "anon_id", "archived_at"]
    assert after_run.archived_invoices.columns == ["invoice_id", "anon_id", "amount", "invoice_date", "archived_at"]


def test_archive_tables_agree_on_pseudonyms(after_run):
    dangling = after_run.archived_invoices.join(after_run.archived_clients, "anon_id", "left_anti")
    assert dangling.count() == 0


def test_each_invoice_ends_in_exactly_one_tier(after_run):
    live = set(ids(after_run.live_invoices, "invoice_id"))
    archived = set(ids(after_run.archived_invoices, "invoice_id"))
    assert not live & archived and live | archived == set(range(1, 22))


def test_second_run_same_day_changes_nothing(spark, after_run):
    again = retention.retain(spark, after_run, AS_OF, store.new_work_dir(spark, "seed-again"))
    for name in ("live_clients", "live_invoices", "archived_clients", "archived_invoices"):
        assert sorted(map(tuple, again.table(name).collect())) == sorted(map(tuple, after_run.table(name).collect()))


def test_two_runs_keep_one_pseudonym(spark, after_run):
    later = retention.retain(spark, after_run, "2027-03-23", store.new_work_dir(spark, "seed-later"))
    assert ids(later.live_clients, "client_id") == [2, 3, 4, 5]
    assert totals(later.live_invoices) == (8, Decimal("2273.39"))
    assert ids(later.archived_clients, "client_id") == [1, 6, 7, 8, 9, 10]
    assert totals(later.archived_invoices) == (13, Decimal("3624.95"))
    client1 = later.archived_clients.where("client_id = 1").first()
    assert client1.archived_at == _dt.datetime(2026, 1, 15)
    owners = later.archived_invoices.where(F.col("invoice_id").isin(1, 2, 21)).select("anon_id").distinct().collect()
    assert [r.anon_id for r in owners] == [client1.anon_id]
    first_uuid = after_run.archived_clients.where("client_id = 1").first().anon_id
    assert first_uuid == client1.anon_id


def test_committed_location_is_refused(spark):
    target = store.new_work_dir(spark, "seed-refuse")
    retention.retain(spark, seed_state(spark), AS_OF, target)
    with pytest.raises(FileExistsError):
        retention.retain(spark, seed_state(spark), AS_OF, target)


def test_restart_after_stop_reuses_stored_pseudonyms(spark):
    target = store.new_work_dir(spark, "seed-restart")
    state = seed_state(spark)
    subjects = retention.subjects(state, AS_OF, retention.Policy())
    stored = store.store_once(spark, retention.resolve_subjects(state, subjects, AS_OF), f"{target}/_work/subjects")
    before = {r.client_id: r.anon_id for r in spark.read.parquet(stored).collect()}
    result = retention.retain(spark, state, AS_OF, target)
    after = {r.client_id: r.anon_id for r in result.archived_clients.collect()}
    assert after == before
    assert read_state(spark, target).archived_clients.count() == 6


def test_empty_tables_stay_empty(spark):
    empty = seed_state(spark, invoices=[], clients=[])
    out = retention.retain(spark, empty, AS_OF, store.new_work_dir(spark, "seed-empty"))
    for name, table in (("live_clients", out.live_clients), ("archived_invoices", out.archived_invoices)):
        assert table.count() == 0
    assert out.live_invoices.schema == empty.live_invoices.schema


def test_revenue_is_conserved(spark, after_run):
    from ledgerwarden.operators.invoices import countable_invoices
    from ledgerwarden.operators.revenue import revenue_totals

    state = seed_state(spark)
    before = sorted(map(tuple, revenue_totals(countable_invoices(state.live_invoices, state.archived_invoices)).collect()))
    after = sorted(map(tuple, revenue_totals(countable_invoices(after_run.live_invoices, after_run.archived_invoices)).collect()))
    assert before == after


def test_purge_after_run(spark, after_run):
    _, purged = retention.purge_archive(spark, after_run, AS_OF, store.new_work_dir(spark, "seed-purge"))
    rows = {(r.table_name, r.row_id) for r in purged.collect()}
    assert rows == {("archived_invoices", i) for i in range(17, 22)} | {("archived_clients", c) for c in (1, 9, 10)}


def test_shared_archive_writes_only_new_rows(spark, after_run):
    base = store.new_work_dir(spark, "seed-base")
    from ledgerwarden.sources.tables import write_state

    state = seed_state(spark)
    write_state(spark, base, {name: state.table(name) for name in ("live_clients", "live_invoices", "archived_clients", "archived_invoices")})
    first = store.new_work_dir(spark, "seed-shared-1")
    one = retention.retain(spark, read_state(spark, base), AS_OF, first, archive_from=base)
    second = store.new_work_dir(spark, "seed-shared-2")
    two = retention.retain(spark, one, "2027-03-23", second, archive_from=first)
    assert totals(two.archived_invoices) == (13, Decimal("3624.95"))
    assert ids(two.archived_clients, "client_id") == [1, 6, 7, 8, 9, 10]
    manifest = store.read_manifest(spark, second)
    assert len(manifest["archived_invoices"]) == 3 and any(p.startswith(base) for p in manifest["archived_invoices"])


def test_checks_stay_empty_after_a_run(after_run):
    from ledgerwarden.operators import checks

    assert checks.check_all_columns(after_run).count() == 0
    assert checks.check_unique_keys(after_run).count() == 0
    assert checks.check_references(after_run).count() == 0
    assert checks.invoices_in_both_tiers(after_run).count() == 0
