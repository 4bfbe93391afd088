"""Plan shape: filters reach the scans, no Python in the hot path, no cartesian joins."""

from __future__ import annotations

from ledgerwarden import jobs
from ledgerwarden.plans import reports, retention
from ledgerwarden.sources.tables import read_state, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_date_filter_reaches_both_scans(spark, sf001):
    text = plan(jobs.revenue_report(spark, sf001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    dated = [line for line in scans if "PushedFilters" in line and "invoice_date" in line.split("PushedFilters")[1]]
    assert len(dated) >= 2
    assert all("client_id" not in line.split("ReadSchema")[1] for line in dated)


def test_retention_plan_is_pure_jvm_and_has_no_cartesian(spark, sf001):
    state = read_state(spark, sf001)
    _, subjects, planned = retention.retention_changes(state, "2026-07-01")
    for df in (subjects, planned, retention.dry_run(state, "2026-07-01")):
        text = plan(df)
        assert "PythonEval" not in text and "ArrowEval" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_reports_and_checks_have_no_cartesian(spark, sf001):
    for name in ("report_requests_batch", "client_tier_status", "check_references", "monthly_revenue_all_time"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_old_invoice_check_reads_an_id_range_of_the_archive(spark, sf001):
    state = read_state(spark, sf001)
    text = plan(retention.subjects(state, "2026-07-01", retention.Policy()))
    archive_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "archived_invoices" in line]
    assert any("GreaterThanOrEqual(invoice_id" in line and "LessThanOrEqual(invoice_id" in line for line in archive_scans)


def test_report_reads_an_id_range_of_the_archive(spark, sf001):
    text = plan(jobs.revenue_report(spark, sf001))
    id_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "ReadSchema: struct<invoice_id:bigint>" in line]
    assert id_scans and all("GreaterThanOrEqual(invoice_id" in line for line in id_scans)


def dates_read(df) -> list[str]:
    """The pushed filters of every scan that reads invoice dates."""
    scans = [line for line in plan(df).splitlines() if "FileScan parquet" in line and "invoice_date" in line.split("ReadSchema")[1]]
    return [line.split("PushedFilters")[1].split("ReadSchema")[0] for line in scans]


def test_forecast_reads_only_the_dates_it_counts(spark, sf001):
    filters = dates_read(jobs.upcoming_archival_by_day(spark, sf001))
    assert len(filters) == 2
    assert {pushed.split("GreaterThanOrEqual(invoice_date,")[1][:7] for pushed in filters} == {"2023-07", "2016-06"}


def test_requested_reports_read_only_the_months_asked_for(spark, sf001):
    state, requests = read_state(spark, sf001), read_table(spark, sf001, "report_requests")
    filters = dates_read(reports.request_lines(requests, state.live_invoices, state.archived_invoices))
    assert filters and all("GreaterThanOrEqual(invoice_date" in pushed for pushed in filters)


def test_recent_invoices_do_not_meet_the_subjects(spark, sf001):
    state = read_state(spark, sf001)
    subjects = state.archived_clients.selectExpr("client_id", "'inactive' AS reason", "anon_id")
    staying = retention.staying_invoices(state, subjects, "2026-07-01", retention.Policy())
    older, newer = dates_read(staying)
    assert "LessThan(invoice_date,2023-07-01)" in older and "GreaterThanOrEqual(invoice_date,2023-07-01)" in newer
    assert plan(staying).count("archived_clients.parquet") == 1


def test_retention_summary_does_not_need_a_broadcast(spark, sf001):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    expected, before = jobs.retention_run_summary(spark, sf001).first(), spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        assert jobs.retention_run_summary(spark, sf001).first() == expected
    finally:
        spark.conf.set(setting, before)


def test_access_request_does_not_group_invoices_by_client(spark, sf001):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        text = plan(jobs.answer_access_request(spark, sf001))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    finally:
        spark.conf.set(setting, before)
