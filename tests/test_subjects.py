"""Access requests, repeated accounts and new pseudonyms. Names and addresses are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerwarden import jobs
from ledgerwarden.plans import subjects
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state


def test_mailboxes_ignore_case_but_not_accents(spark):
    emails = ["  ÉVA@x.test ", "éva@X.test", "eva@x.test", "Eva@x.test ", None, "\tEVA@x.test", "va@x.test"]
    rows = spark.createDataFrame([(i, e) for i, e in enumerate(emails)], "i int, email string")
    found = lambda *wanted: [r.i for r in rows.where(subjects.is_mailbox_of(F.col("email"), list(wanted))).orderBy("i").collect()]
    assert found("éva@x.test") == [0, 1] and found("EVA@x.test") == [2, 3] and found("éva@x.test", "va@x.test") == [0, 1, 6]


def test_merging_again_merges_nothing_and_loses_no_invoice(spark, sf0001, tmp_path):
    merged = jobs.merge_duplicate_clients(spark, sf0001, f"{tmp_path}/m").collect()
    before, after = read_state(spark, sf0001), read_state(spark, f"{tmp_path}/m")
    assert merged and before.live_clients.count() - after.live_clients.count() == len(merged)
    values = ["invoice_id", "amount", "invoice_date"]
    assert sorted(after.live_invoices.select(values).collect(), key=str) == sorted(before.live_invoices.select(values).distinct().collect(), key=str)
    assert jobs.merge_duplicate_clients(spark, f"{tmp_path}/m", f"{tmp_path}/again").count() == 0


def test_new_pseudonyms_keep_rows_together_and_leave_no_list(spark, sf0001, tmp_path):
    rows = jobs.rotate_pseudonyms(spark, sf0001, f"{tmp_path}/r").collect()
    before = read_state(spark, sf0001)
    assert len(rows) == before.archived_clients.count() + before.archived_invoices.count()
    pairs = {(r.old_anon_id, r.anon_id) for r in rows}
    assert len(pairs) == len({old for old, _ in pairs}) == len({new for _, new in pairs})
    assert not {old.lower() for old, _ in pairs} & {new for _, new in pairs}
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", new) for _, new in pairs)
    work = f"{store.work_root(spark)}/ledgerwarden"
    assert not [name for name in store.list_children(spark, work) if name.startswith("new-pseudonyms")]
