"""Properties of the retention run on dirty tables, and of typed-text parsing."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwarden import jobs, schemas
from ledgerwarden.functions.text import parse_amount
from ledgerwarden.plans import retention
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state


@pytest.fixture(scope="module")
def odd_run(spark, odd):
    before = read_state(spark, odd)
    after = retention.retain(spark, before, "2026-07-01", store.new_work_dir(spark, "odd-run"))
    return before, after


def test_each_invoice_id_ends_in_exactly_one_tier(odd_run):
    before, after = odd_run
    live = {r.invoice_id for r in after.live_invoices.select("invoice_id").collect()}
    archived = [r.invoice_id for r in after.archived_invoices.select("invoice_id").collect()]
    assert len(archived) == len(set(archived)) and not live & set(archived)
    start = {r.invoice_id for r in before.live_invoices.select("invoice_id").collect()}
    start |= {r.invoice_id for r in before.archived_invoices.select("invoice_id").collect()}
    deleted = before.live_invoices.where(F.col("amount").isNull() | F.col("invoice_date").isNull())
    gone = start - live - set(archived)
    assert gone <= {r.invoice_id for r in deleted.select("invoice_id").collect()}


def test_pseudonyms_one_to_one_and_existing_ones_kept(odd_run):
    before, after = odd_run
    rows = after.archived_clients.collect()
    assert len({r.client_id for r in rows}) == len(rows) == len({r.anon_id for r in rows})
    old = {tuple(r) for r in before.archived_clients.collect()}
    assert old <= {tuple(r) for r in rows}


def test_no_personal_value_reaches_the_archive(odd_run):
    before, after = odd_run
    emails = {r.email for r in before.live_clients.where(F.col("email").isNotNull()).collect()}
    archived_values = {v for r in after.archived_clients.collect() for v in r if isinstance(v, str)}
    assert not emails & archived_values
    assert set(after.archived_clients.columns).isdisjoint(schemas.PERSONAL_COLUMNS)


def test_every_archived_invoice_has_its_client(odd_run):
    before, after = odd_run
    dangling_before = before.archived_invoices.join(before.archived_clients, "anon_id", "left_anti").count()
    dangling_after = after.archived_invoices.join(after.archived_clients, "anon_id", "left_anti").count()
    assert dangling_after == dangling_before


def test_revenue_conserved_on_dirty_tables(spark, odd):
    audit = jobs.revenue_conservation_audit(spark, odd)
    assert audit.where(F.col("difference") != 0).count() == 0


def _reference_amount(text):
    if text is None:
        return None
    compact = re.sub("[ \u00a0\u202f]", "", text)
    if not re.fullmatch(r"-?[0-9]+([.,][0-9]{1,2})?", compact):
        return None
    try:
        value = Decimal(compact.replace(",", "."))
    except InvalidOperation:
        return None
    return value.quantize(Decimal("0.01")) if abs(value) < 100_000_000 else None


ALPHABET = st.sampled_from(list("0123456789.,- ") + ["\u00a0", "\u202f", "a", "\n"])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(ALPHABET, min_size=0, max_size=14), min_size=1, max_size=200))
def test_amount_parser_matches_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_amount(F.col("t")).alias("v")).collect()]
    assert got == [_reference_amount(t) for t in texts]
