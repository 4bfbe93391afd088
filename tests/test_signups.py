"""Intake of new clients from the sign-up form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerwarden import jobs
from ledgerwarden.plans.signups import SIGNUP_STATUS_SQL, judge
from ledgerwarden.sources.tables import read_table

from compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decisions_match_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    result = jobs.ingest_client_signups(spark, tables).select("signup_id", "status")
    expected = duck(tables).execute(SIGNUP_STATUS_SQL).fetchall()
    assert_same_rows(result.collect(), sorted(set(expected)), "ingest_client_signups")


def test_first_proper_form_of_an_email_wins(spark):
    # Made-up clients: the same address in other case, with an accent, and with a blank that counts.
    form = "signup_id long, last_name string, first_name string, email string, password_hash string, created_at timestamp"
    rows = [
        (1, "A", None, "ann@x.fr", "h", None),
        (2, "A" * 101, "a", "ann@x.fr", "h", None),
        (3, "", "a", "Ann@x.fr", "h", None),
        (4, "A", "a", "ànn@x.fr", "h", None),
        (5, "A", "a", "ann@x.fr ", "h", None),
        (6, "A", "a", "BOB@x.fr", "h", None),
    ]
    live = spark.createDataFrame([(1, "bob@x.fr")], "client_id long, email string")
    found = {r.signup_id: r.status for r in judge(spark.createDataFrame(rows, form), live).collect()}
    assert found == {1: "missing", 2: "too_long", 3: "accepted", 4: "email_taken", 5: "accepted", 6: "email_taken"}


def test_rerun_on_the_result_adds_nobody_twice(spark, sf0001, tmp_path):
    one, two = f"{tmp_path}/one", f"{tmp_path}/two"
    first = jobs.ingest_client_signups(spark, sf0001, out_dir=one)
    accepted = first.where("status = 'accepted'")
    used = jobs.highest_used_ids(spark, sf0001).first()["max_client_id"]
    ids = [r.client_id for r in accepted.collect()]
    assert ids and min(ids) > used and len(set(ids)) == len(ids)
    assert accepted.where("created_at is null").isEmpty() and first.where("status != 'accepted' and client_id is not null").isEmpty()
    clients = read_table(spark, one, "live_clients")
    assert clients.count() == read_table(spark, sf0001, "live_clients").count() + len(ids)
    refused = read_table(spark, one, "signup_quarantine")
    assert refused.count() == first.where(F.col("status") != "accepted").count()
    again = jobs.ingest_client_signups(spark, one, out_dir=two, feed=sf0001)
    assert_same_rows(again.collect(), [tuple(r) for r in first.collect()], "ingest_client_signups")
    assert read_table(spark, two, "live_clients").count() == clients.count()
