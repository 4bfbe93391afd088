"""Integrity checks on planted violations, and parsing of typed intake text."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwarden import jobs, schemas
from ledgerwarden.functions.text import parse_amount, parse_invoice_date
from ledgerwarden.operators import checks
from ledgerwarden.plans import intake, integrity
from ledgerwarden.sources import store

from seed import seed_state

D = _dt.date


def test_planted_column_violations(spark):
    # Made-up client rows with deliberately broken fields.
    clients = [
        (1, None, "Ann", "a@example.com", None, "h", None),
        (2, "B" * 101, "Bob", "b@example.com", None, "h", None),
        (3, "", "Cy", "c@example.com", None, "h", None),
        (4, "D" * 99 + "é", "Di", "d@example.com", None, "h", None),
    ]
    state = seed_state(spark, invoices=[(1, 1, None, "1.00")], clients=clients)
    found = {tuple(r) for r in checks.check_all_columns(state).collect()}
    assert found == {
        ("live_clients", 1, "last_name", "null"),
        ("live_clients", 2, "last_name", "too_long"),
        ("live_clients", 4, "last_name", "too_long"),
        ("live_invoices", 1, "invoice_date", "null"),
    }


def test_email_case_and_accent_variants_are_one_finding(spark):
    # Made-up addresses: the same mailbox typed four ways.
    clients = [
        (1, "A", "A", "Elodie@Example.test", None, "h", None),
        (2, "B", "B", "élodie@example.test", None, "h", None),
        (3, "C", "C", "élodie@example.test", None, "h", None),
        (4, "D", "D", " elodie@example.test", None, "h", None),
        (5, "E", "E", None, None, "h", None),
    ]
    state = seed_state(spark, invoices=[], clients=clients)
    found = [tuple(r) for r in checks.check_email_unique(state.live_clients).collect()]
    assert found == [("elodie@example.test", 3, [1, 2, 3])]


def test_missing_owners(spark):
    anon = "0f0e0d0c-0b0a-4908-8706-050403020100"
    state = seed_state(
        spark,
        invoices=[(1, 7, D(2025, 1, 1), "1.00"), (2, None, D(2025, 1, 1), "1.00")],
        clients=[],
        archived_invoices=[(3, anon, Decimal("1.00"), D(2020, 1, 1), None)],
    )
    found = {tuple(r) for r in checks.check_references(state).collect()}
    assert found == {("live_invoices", 1, "7"), ("archived_invoices", 3, anon)}


def test_repeated_keys_and_pseudonyms(spark):
    anon = "0f0e0d0c-0b0a-4908-8706-050403020100"
    state = seed_state(
        spark,
        invoices=[(1, 1, D(2025, 1, 1), "1.00"), (1, 1, D(2025, 1, 1), "1.00")],
        archived_clients=[(5, anon, None), (6, anon, None)],
    )
    found = {tuple(r) for r in checks.check_unique_keys(state).collect()}
    assert found == {("live_invoices", "invoice_id", "1", 2), ("archived_clients", "anon_id", anon, 2)}


def test_amount_text(spark):
    cases = {
        "123.45": Decimal("123.45"),
        "123,45": Decimal("123.45"),
        "1 234,56": Decimal("1234.56"),
        "1\u00a0234,5": Decimal("1234.50"),
        "1\u202f234": Decimal("1234.00"),
        " 12.3 ": Decimal("12.30"),
        "-7": Decimal("-7.00"),
        "99999999.99": Decimal("99999999.99"),
        "100000000": None,
        "12.345": None,
        "1.2.3": None,
        "abc": None,
        "": None,
        "12.": None,
        "12\n": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_amount(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_date_text(spark):
    cases = {
        "2026-06-30": D(2026, 6, 30),
        "30/06/2026": D(2026, 6, 30),
        "2024-02-29": D(2024, 2, 29),
        "2026-02-30": None,
        "2026-6-30": None,
        "31/04/2026": None,
        "2026-06-30 ": None,
        "junk": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_invoice_date(F.col("t")).alias("v")).collect()}
    assert got == cases


def test_screening_order_and_earliest_delivery(spark):
    t = _dt.datetime
    feed = spark.createDataFrame(
        [
            (1, t(2026, 7, 2), 1, "10.00", "2026-07-01"),
            (1, t(2026, 7, 1), 1, "11.00", "2026-07-01"),
            (2, t(2026, 7, 1), None, "bad", "bad"),
            (3, t(2026, 7, 1), 1, "bad", "bad"),
            (4, t(2026, 7, 1), 1, "5", "bad"),
            (5, t(2026, 7, 1), 42, "5", "2026-07-01"),
        ],
        schemas.INVOICE_INTAKE,
    )
    clients = seed_state(spark).live_clients
    screened = {r.intake_id: (r.amount, r.reason) for r in intake.screen(intake.earliest_deliveries(feed), clients).collect()}
    assert screened == {
        1: (Decimal("11.00"), None),
        2: (None, "client"),
        3: (None, "amount"),
        4: (Decimal("5.00"), "date"),
        5: (Decimal("5.00"), "client"),
    }


def test_new_ids_are_dense_over_many_partitions(spark, tmp_path):
    path = str(tmp_path / "staged")
    rows = spark.range(0, 5000, 1, 13).select(F.col("id").alias("intake_id"))
    intake.numbered_places(rows).write.parquet(path)
    numbered = intake.with_new_ids(spark, path, 1000).collect()
    assert sorted(r.invoice_id for r in numbered) == list(range(1001, 6001))
    # Later scans may split the files otherwise, as when an executor joins.
    plan = intake.with_new_ids(spark, path, 1000)
    spark.conf.set("spark.sql.files.minPartitionNum", "40")
    again = {r.intake_id: r.invoice_id for r in plan.collect()}
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert again == {r.intake_id: r.invoice_id for r in numbered}


def test_landed_tables_are_split_by_stored_violations(spark, sf0001, tmp_path):
    jobs.load_landed_exports(spark, sf0001, f"{tmp_path}/loaded").collect()
    assert store.committed_attempt(spark, f"{tmp_path}/loaded/_work/violations")


def test_landed_rows_are_told_apart_by_key(spark):
    # Made-up invoices: 2 landed twice, 3 landed in two versions, 4 lacks a date, two have no id.
    day = D(2025, 1, 1)
    invoices = [(1, 1, day, "1.00"), (2, 1, day, "2.00"), (2, 1, day, "2.00"), (3, 1, day, "3.00"), (3, 1, day, "3.50")]
    invoices += [(4, 1, None, "4.00"), (4, 1, None, "4.00"), (None, 1, day, "5.00"), (None, 1, day, None)]
    listed = [(4, "null:invoice_date"), (None, "null:invoice_id"), (None, "null:amount")]
    violations = spark.createDataFrame([("live_invoices", *v) for v in listed], "table_name string, row_id bigint, violation string")
    landed = seed_state(spark, invoices=invoices).live_invoices
    loaded, quarantined = integrity.split_landed(landed, "live_invoices", violations)
    assert loaded.columns == landed.columns and quarantined.columns == [*landed.columns, "violations"]
    assert sorted((r.invoice_id, str(r.amount)) for r in loaded.collect()) == [(1, "1.00"), (2, "2.00")]
    assert sorted((str(r.invoice_id), str(r.amount), r.violations) for r in quarantined.collect()) == [
        ("3", "3.00", ["duplicate_key"]),
        ("3", "3.50", ["duplicate_key"]),
        ("4", "4.00", ["null:invoice_date"]),
        ("None", "5.00", ["null:amount", "null:invoice_id"]),
        ("None", "None", ["null:amount", "null:invoice_id"]),
    ]


def test_landed_rows_without_doubt_are_loaded_without_a_shuffle(spark, sf0001):
    violations = spark.createDataFrame([], "table_name string, row_id bigint, violation string")
    loaded, _ = integrity.split_landed(jobs.read_table(spark, sf0001, "live_invoices"), "live_invoices", violations)
    union = loaded._jdf.queryExecution().executedPlan().toString().split("Union\n")[1]
    undoubted = union.split("\n   +- ")[0]
    assert "LeftAnti" in undoubted and "hashpartitioning" not in undoubted


def test_invoices_are_not_shuffled_by_owner_to_list_the_few_without_one(spark, sf0001):
    plan = jobs.check_references(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(client_id" not in plan and "hashpartitioning(anon_id" not in plan
