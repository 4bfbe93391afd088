"""Jobs that run on one another's results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerwarden import jobs
from ledgerwarden.plans import analytics
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, read_table


def test_handled_messages_stay_handled_after_retention(spark, sf0001, tmp_path):
    first = jobs.ingest_invoice_intake(spark, sf0001, f"{tmp_path}/one").count()
    jobs.run_retention(spark, f"{tmp_path}/one", out_dir=f"{tmp_path}/two").count()
    again = jobs.ingest_invoice_intake(spark, f"{tmp_path}/two", f"{tmp_path}/three", feed=sf0001)
    assert first > 0 and again.count() == first
    assert read_table(spark, f"{tmp_path}/three", "live_invoices").count() == read_table(spark, f"{tmp_path}/two", "live_invoices").count()


def test_expired_invoices_alone_keep_all_live_clients(spark, sf0001, tmp_path):
    jobs.archive_expired_invoices(spark, sf0001, out_dir=f"{tmp_path}/b").count()
    assert read_state(spark, f"{tmp_path}/b").live_clients.count() == read_table(spark, sf0001, "live_clients").count()


def test_stream_reads_a_feed_of_part_files(spark, sf0001, tmp_path):
    for name in ("live_clients", "live_invoices", "archived_clients", "archived_invoices"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    feed = spark.read.parquet(f"{sf0001}/invoice_intake.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/invoice_intake.parquet")
    streamed = jobs.stream_ingest_intake(spark, str(tmp_path), f"{tmp_path}/out")
    batch = jobs.ingest_invoice_intake(spark, sf0001)
    assert {r.intake_id for r in streamed.collect()} == {r.intake_id for r in batch.collect()}
    (result,) = store.list_children(spark, f"{tmp_path}/out/tables")
    live = read_table(spark, f"{tmp_path}/out/tables/{result}", "live_invoices").count()
    assert live == read_table(spark, sf0001, "live_invoices").count() + batch.count()


def test_a_folder_refuses_another_replay(spark, sf0001, tmp_path):
    jobs.retention_replay_daily(spark, sf0001, "2026-04-01", "2026-04-03", f"{tmp_path}/r").count()
    with pytest.raises((ValueError, FileExistsError)):
        jobs.retention_replay_daily(spark, sf0001, "2026-04-01", "2026-04-09", f"{tmp_path}/r").count()


def test_purged_rows_are_in_no_new_file(spark, sf0001, tmp_path):
    purged = jobs.purge_archive(spark, sf0001, "2031-01-01", f"{tmp_path}/p").where("table_name = 'archived_invoices'")
    written = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/p/archived_invoices")
    assert purged.count() > 0
    assert written.join(purged, F.col("invoice_id") == F.col("row_id"), "left_semi").count() == 0
    assert sorted(store.list_children(spark, f"{tmp_path}/p")) == ["_request", "_tables", "archived_clients", "archived_invoices"]


def test_a_second_purge_writes_only_the_year_of_its_cutoff(spark, sf0001, tmp_path):
    jobs.purge_archive(spark, sf0001, "2029-07-01", f"{tmp_path}/first").count()
    jobs.purge_archive(spark, f"{tmp_path}/first", "2031-03-01", f"{tmp_path}/second").count()
    given = read_state(spark, sf0001).archived_invoices
    left = read_state(spark, f"{tmp_path}/second").archived_invoices
    expected = given.where("invoice_date >= '2021-03-01'")
    assert expected.count() > 0
    assert sorted(left.collect()) == sorted(expected.collect())

    folders = store.read_manifest(spark, f"{tmp_path}/second")["archived_invoices"]
    written = [folder for folder in folders if "/second/" in folder]
    assert [folder.rpartition("/")[2] for folder in written] == ["invoice_year=2021"]
    years = {folder.rpartition("=")[2] for folder in folders}
    assert years == {str(row[0]) for row in expected.select(F.year("invoice_date")).distinct().collect()}


def test_a_purge_of_everything_leaves_empty_tables(spark, sf0001, tmp_path):
    jobs.purge_archive(spark, sf0001, "2060-01-01", f"{tmp_path}/all").count()
    assert read_state(spark, f"{tmp_path}/all").archived_invoices.count() == 0
    assert jobs.purge_archive(spark, f"{tmp_path}/all", "2060-01-02", f"{tmp_path}/again").count() == 0


def test_old_months_influence_the_forecast(spark, sf0001):
    state = read_state(spark, sf0001)
    recent = state.replace(
        live_invoices=state.live_invoices.where("invoice_date >= '2021-07-01'"),
        archived_invoices=state.archived_invoices.where("invoice_date >= '2021-07-01'"),
    )
    assert analytics.forecast_revenue(state, "2026-07-01", 3).collect() != analytics.forecast_revenue(recent, "2026-07-01", 3).collect()


def test_sign_ups_join_the_live_clients(spark, sf0001, tmp_path):
    rows = jobs.append_rows(spark, sf0001, out_dir=f"{tmp_path}/s")
    signups = spark.read.parquet(f"{sf0001}/client_signups.parquet").count()
    new = rows.where("is_new")
    assert new.count() == signups == new.select("client_id").distinct().count() == new.where("created_at is not null").count()
    assert read_table(spark, f"{tmp_path}/s", "live_clients").count() == rows.count()


def test_archive_growth_adds_up_alike_by_both_years(spark, sf0001):
    totals = jobs.archive_growth_by_year(spark, sf0001).groupBy("basis").agg(F.sum("invoices"), F.sum("revenue")).collect()
    assert len(totals) == 2 and totals[0][1:] == totals[1][1:]
