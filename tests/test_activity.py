"""The stored activity of clients, and pseudonyms of a run, against a full recount."""

from __future__ import annotations

from ledgerwarden import jobs
from ledgerwarden.operators.activity import last_activity
from ledgerwarden.plans.retention import RUN_ROWS_WITHOUT_PSEUDONYMS_SQL
from ledgerwarden.sources.tables import read_state

from compare import assert_same_rows, duck


def recount(spark, location):
    state = read_state(spark, location)
    return sorted(last_activity(state.live_clients, state.live_invoices).collect())


def test_stored_activity_equals_a_recount_after_each_job(spark, sf0001, tmp_path):
    found = jobs.last_activity_after_intake(spark, sf0001, f"{tmp_path}/a")
    assert sorted(found.collect()) == recount(spark, f"{tmp_path}/a/after") != recount(spark, sf0001)
    files = [name for name in found.inputFiles() if "invoices" in name]
    assert not files, "the answer is read from the clients and their stored activity"
    jobs.run_retention(spark, f"{tmp_path}/a/after", "2027-03-01", f"{tmp_path}/b")
    assert sorted(jobs.last_activity(spark, f"{tmp_path}/b").collect()) == recount(spark, f"{tmp_path}/b")
    jobs.merge_duplicate_clients(spark, f"{tmp_path}/b", f"{tmp_path}/c").count()
    assert sorted(jobs.last_activity(spark, f"{tmp_path}/c").collect()) == recount(spark, f"{tmp_path}/c")


def test_pseudonym_jobs_cover_the_rows_of_a_run(spark, sf001):
    expected = duck(sf001).execute(RUN_ROWS_WITHOUT_PSEUDONYMS_SQL).fetchall()
    new = [row for row in expected if row[5] is not None and f"{row[5]:%Y-%m-%d}" == "2026-07-01"]
    people = jobs.resolve_anon_ids(spark, sf001)
    assert_same_rows(people.select("client_id").collect(), [row[1:2] for row in expected if row[0] == "archived_clients"], "resolve_anon_ids")
    invoices = jobs.pseudonymise_invoices(spark, sf001)
    moved = [(row[1], *row[3:]) for row in new if row[0] == "archived_invoices"]
    assert_same_rows(invoices.select("invoice_id", "amount", "invoice_date", "archived_at").collect(), moved, "pseudonymise_invoices")
    lapsed = {r.client_id for r in jobs.inactive_clients(spark, sf001).collect()}
    given = jobs.pseudonymise_clients(spark, sf001).collect()
    assert {r.client_id for r in given} == lapsed and len({r.anon_id for r in given}) == len(given) == len(lapsed)
