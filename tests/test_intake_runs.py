"""Batch and streaming intake: ids above every used one, nothing appended twice."""

from __future__ import annotations

import datetime as _dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from ledgerwarden import jobs, schemas
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, read_table, write_state
from ledgerwarden.streaming import intake as intake_stream
from ledgerwarden.streaming.intake import accepted_so_far, read_feed, stream_ingest

from seed import seed_state

T = _dt.datetime


def test_batch_ingest_then_rerun_appends_nothing(spark, sf0001):
    first_dir = store.new_work_dir(spark, "ingest")
    accepted = jobs.ingest_invoice_intake(spark, sf0001, first_dir)
    rows = accepted.collect()
    highest = spark.read.parquet(f"{sf0001}/live_invoices.parquet").select("invoice_id").unionByName(
        spark.read.parquet(f"{sf0001}/archived_invoices.parquet").select("invoice_id")
    ).agg(F.max("invoice_id")).first()[0]
    assert rows and min(r.invoice_id for r in rows) > highest
    assert len({r.invoice_id for r in rows}) == len(rows) == len({r.intake_id for r in rows})
    assert sorted(r.invoice_id for r in rows) == list(range(highest + 1, highest + 1 + len(rows)))
    live = read_table(spark, first_dir, "live_invoices")
    assert live.count() == spark.read.parquet(f"{sf0001}/live_invoices.parquet").count() + len(rows)
    again = jobs.ingest_invoice_intake(spark, first_dir, store.new_work_dir(spark, "ingest-again"), feed=sf0001)
    assert again.count() == len(rows)
    assert read_table(spark, first_dir, "intake_accepted").count() == len(rows)


def _write_feed(spark, folder, name, rows):
    """Drop one feed file, as the order system would, named ``invoice_intake-*.parquet``."""
    table = pa.Table.from_pylist(
        [dict(zip(schemas.INVOICE_INTAKE.fieldNames(), r)) for r in rows],
        schema=pa.schema(
            [
                ("intake_id", pa.int64()),
                ("received_at", pa.timestamp("us", tz="UTC")),
                ("client_id", pa.int64()),
                ("amount_text", pa.string()),
                ("invoice_date_text", pa.string()),
            ]
        ),
    )
    pq.write_table(table, os.path.join(folder, name))


def test_stream_appends_each_message_once_across_restarts(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    state = seed_state(spark)
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    _write_feed(
        spark,
        feed_dir,
        "invoice_intake-1.parquet",
        [
            (1, T(2026, 7, 1, 1), 1, "10,00", "2026-06-30"),
            (1, T(2026, 7, 1, 1), 1, "10,00", "2026-06-30"),
            (2, T(2026, 7, 1, 2), 99, "5", "2026-06-30"),
        ],
    )
    query = stream_ingest(spark, read_feed(spark, feed_dir), state.live_clients, state.live_invoices, state.archived_invoices, out, checkpoint)
    query.awaitTermination()
    assert [r.intake_id for r in accepted_so_far(spark, out).collect()] == [1]
    _write_feed(
        spark,
        feed_dir,
        "invoice_intake-2.parquet",
        [(1, T(2026, 7, 3), 1, "10,00", "2026-06-30"), (3, T(2026, 7, 3), 2, "7.5", "01/07/2026")],
    )
    query = stream_ingest(spark, read_feed(spark, feed_dir), state.live_clients, state.live_invoices, state.archived_invoices, out, checkpoint)
    query.awaitTermination()
    accepted = accepted_so_far(spark, out).orderBy("intake_id").collect()
    assert [r.intake_id for r in accepted] == [1, 3]
    assert sorted(r.invoice_id for r in accepted) == [22, 23]


def test_stream_batch_replayed_after_a_crash_appends_nothing_twice(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    os.makedirs(feed_dir)
    state = seed_state(spark)
    out = str(tmp_path / "out")
    checkpoint = str(tmp_path / "checkpoint")
    _write_feed(
        spark,
        feed_dir,
        "invoice_intake-1.parquet",
        [(10, T(2026, 7, 1, 1), 1, "3,50", "2026-06-30"), (11, T(2026, 7, 1, 2), 2, "4", "2026-06-29")],
    )

    def run():
        query = stream_ingest(
            spark, read_feed(spark, feed_dir), state.live_clients, state.live_invoices, state.archived_invoices, out, checkpoint
        )
        query.awaitTermination()

    run()
    before = sorted((r.intake_id, r.invoice_id) for r in accepted_so_far(spark, out).collect())
    # Forget that batch 0 finished, as if the job died after its sink wrote.
    for name in ("0", ".0.crc"):
        path = os.path.join(checkpoint, "commits", name)
        if os.path.exists(path):
            os.remove(path)
    run()
    after = sorted((r.intake_id, r.invoice_id) for r in accepted_so_far(spark, out).collect())
    assert before == after and [i for i, _ in after] == [10, 11]


def test_many_batches_are_merged_into_few_folders(spark, tmp_path, monkeypatch):
    # Made-up messages, one file and so one batch each; every third is sent again in the next file.
    monkeypatch.setattr(intake_stream, "MERGED", 3)
    feed_dir, tables, out = (str(tmp_path / name) for name in ("feed", "tables", "out"))
    os.makedirs(feed_dir)
    write_state(spark, tables, {name: seed_state(spark).table(name) for name in schemas.STATE_TABLES})
    rows = [(i, T(2026, 7, 1, i), 1 + i % 5, "1,00" if i % 4 else "junk", "2026-06-30") for i in range(14)]
    opened = []
    folders = intake_stream.committed_folders
    monkeypatch.setattr(intake_stream, "committed_folders", lambda *a: opened.append(len(folders(*a))) or folders(*a))

    def live_rows(batch):
        return read_table(spark, f"{out}/published/batch={batch:012d}", "live_invoices").count()

    state = read_state(spark, tables)
    for part in (range(8), range(8, 14)):  # the stream is stopped and started again in between
        for i in part:
            _write_feed(spark, feed_dir, f"invoice_intake-{i:02d}.parquet", [rows[i], *rows[i - 1 : i] * (i % 3 == 1)])
        stream_ingest(
            spark, read_feed(spark, feed_dir), state.live_clients, state.live_invoices, state.archived_invoices, out, f"{out}/_checkpoint", tables=tables
        ).awaitTermination()
    good = [i for i in range(14) if i % 4]
    assert sorted(r.intake_id for r in accepted_so_far(spark, out).collect()) == good
    assert len({r.invoice_id for r in accepted_so_far(spark, out).collect()}) == len(good)
    assert [live_rows(i) - 21 for i in range(14)] == [len([g for g in good if g <= i]) for i in range(14)]
    assert len(folders(spark, f"{out}/accepted")) == 4 and max(opened) <= 6
    assert intake_stream.streamed_totals(spark, out).first()["invoices"] == len(good)


def test_waiting_files_are_taken_in_one_batch(spark, sf0001, tmp_path):
    for name in (*schemas.STATE_TABLES, "invoice_intake"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = jobs.stream_ingest_intake(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert found.count() == jobs.ingest_invoice_intake(spark, sf0001).count()
    assert len(store.list_children(spark, f"{tmp_path}/out/accepted")) == 1
