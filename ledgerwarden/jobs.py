"""Ready-to-run jobs over a folder of tables.

Each function takes a session and the location of the tables (a landed
folder or a result set written by these jobs) plus its own parameters, and
returns a DataFrame. Jobs that write (retention runs, report files, intake)
put their output in a fresh folder under the session's
``spark.checkpoint.dir`` unless an output folder is given, and return what
they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions import periods
from ledgerwarden.operators import activity, checks, privacy, pseudonyms, revenue
from ledgerwarden.operators import invoices as inv
from ledgerwarden.plans import analytics, erasure, integrity, intake, reports, retention, schedule, signups, subjects
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import create_tables as create_databases
from ledgerwarden.sources.tables import described_tables, read_state, read_table, table_paths, unchanged_paths, write_state
from ledgerwarden.streaming import intake as intake_stream

AS_OF = "2026-07-01"


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir if out_dir else store.new_work_dir(spark, label)


# Revenue reports


def revenue_report(spark: SparkSession, tables: str, start: str = "2025-01", end: str = "2025-03") -> DataFrame:
    """Monthly revenue over both tiers from month ``start`` to month ``end``."""
    return reports.revenue_report(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), start, end
    )


def annual_report(spark: SparkSession, tables: str, year: int | str = 2025) -> DataFrame:
    """Monthly revenue over both tiers for January to December of ``year``."""
    return reports.annual_report(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), year
    )


# Retention


def run_retention(
    spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None, share_archive: bool = False
) -> DataFrame:
    """The daily retention run at ``as_of``; returns the resulting rows.

    ``share_archive`` makes the result reference the archive folders of
    ``tables`` and write only the rows this run adds (keep those folders).
    """
    state = read_state(spark, tables)
    archive_from = tables if share_archive in (True, "true", "True", "1") else None
    result = retention.retain(spark, state, as_of, _out(spark, out_dir, "retention"), archive_from=archive_from, source=tables)
    return retention.state_rows(result)


def annual_report_after_retention(
    spark: SparkSession, tables: str, as_of: str = AS_OF, year: int | str = 2025, out_dir: str | None = None
) -> DataFrame:
    """Archive at ``as_of``, then report the monthly revenue of ``year`` on the result.

    The retention result is written and read back before the report runs.
    """
    state = read_state(spark, tables)
    result = retention.retain(spark, state, as_of, _out(spark, out_dir, "retention"))
    return reports.annual_report(result.live_invoices, result.archived_invoices, year)


def previous_month_report(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Monthly revenue of the calendar month before ``as_of``, as the monthly schedule runs it."""
    return reports.previous_month_report(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), as_of
    )


def single_month_report(spark: SparkSession, tables: str, period: str = "202502") -> DataFrame:
    """Monthly revenue of one month named 'YYYYMM'."""
    return reports.single_month_report(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), period
    )


def monthly_revenue_all_time(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue and invoice count per calendar month over the whole history of both tiers."""
    return revenue.revenue_totals(
        inv.countable_invoices(read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"))
    )


def monthly_revenue_by_tier(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly revenue split between the live and the archive tier."""
    return revenue.monthly_revenue_by_tier(
        inv.countable_invoices(read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"))
    )


def all_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Every invoice of both tiers once, with its tier; the archived copy wins."""
    return inv.all_invoices(read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"))


def in_month_range(spark: SparkSession, tables: str, start: str = "2024-02", end: str = "2024-02") -> DataFrame:
    """Live invoices from the first day of ``start`` to the last day of ``end``, repeats kept."""
    return inv.in_month_range(read_table(spark, tables, "live_invoices"), start, end)


def in_month(spark: SparkSession, tables: str, period: str = "202402") -> DataFrame:
    """Live invoices of the month 'YYYYMM', repeats kept."""
    return inv.in_month(read_table(spark, tables, "live_invoices"), period)


def in_previous_month(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Live invoices of the calendar month before ``as_of``, repeats kept."""
    return inv.in_previous_month(read_table(spark, tables, "live_invoices"), as_of)


def render_report_text(
    spark: SparkSession, tables: str, start: str = "2025-01", end: str = "2025-03", as_of: str = AS_OF
) -> DataFrame:
    """The report from ``start`` to ``end`` as numbered text lines, dated ``as_of``."""
    period = periods.month_range(start, end)
    revenue = reports.revenue_for_period(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), period
    )
    return reports.render_report(spark, revenue, period, as_of)


def write_report_file(
    spark: SparkSession,
    tables: str,
    start: str = "2025-01",
    end: str = "2025-03",
    as_of: str = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Save the rendered report as ``report-YY-MM-to-YY-MM.txt``; return the file read back."""
    period = periods.month_range(start, end)
    lines = render_report_text(spark, tables, start, end, as_of)
    path = reports.write_report(spark, lines, _out(spark, out_dir, "reports"), period)
    return reports.read_report(spark, path)


def monthly_report_entry(
    spark: SparkSession, tables: str, run_date: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The scheduled monthly run: write last month's report file and return its lines."""
    period = periods.previous_month(run_date)
    revenue = reports.revenue_for_period(
        read_table(spark, tables, "live_invoices"), read_table(spark, tables, "archived_invoices"), period
    )
    lines = reports.render_report(spark, revenue, period, run_date)
    path = reports.write_report(spark, lines, _out(spark, out_dir, "reports"), period)
    return reports.read_report(spark, path)


def report_requests_batch(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Render every valid stored report request in one pass and write one file per request."""
    lines = reports.request_lines(
        read_table(spark, tables, "report_requests"),
        read_table(spark, tables, "live_invoices"),
        read_table(spark, tables, "archived_invoices"),
    )
    # Stored once, the lines returned are those in the files, and revenue is summed once for both.
    stored = spark.read.schema(lines.schema).parquet(store.store_once(spark, lines, store.new_work_dir(spark, "report-lines")))
    reports.write_request_reports(stored, _out(spark, out_dir, "report-requests"))
    return stored


def rejected_report_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Stored report requests that are malformed, with the reason each is refused."""
    return reports.rejected_requests(read_table(spark, tables, "report_requests"))


# Retention parts


def archive_inactive_clients(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Phase A alone: inactive clients and all their invoices move to the archive."""
    result = retention.retain(spark, read_state(spark, tables), as_of, _out(spark, out_dir, "phase-a"), retention.PHASE_A, source=tables)
    return retention.state_rows(result)


def archive_expired_invoices(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Phase B alone: 10-year-old invoices move under their owner's pseudonym."""
    result = retention.retain(spark, read_state(spark, tables), as_of, _out(spark, out_dir, "phase-b"), retention.PHASE_B, source=tables)
    return retention.state_rows(result, include_live_clients=False)


def retention_dry_run(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Every change a retention run at ``as_of`` would make; nothing is written."""
    return retention.dry_run(read_state(spark, tables), as_of)


def retention_run_summary(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """One-line account of a retention run at ``as_of``."""
    return retention.run_summary(read_state(spark, tables), as_of)


def retention_replay_daily(
    spark: SparkSession, tables: str, first: str = "2026-04-01", last: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Run retention on each day from ``first`` to ``last``; return the final rows."""
    result = schedule.replay_daily(spark, read_state(spark, tables), first, last, _out(spark, out_dir, "replay"))
    return retention.state_rows(result)


def catch_up_retention(spark: SparkSession, tables: str, today: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Replay every run day missed since the last recorded run, through ``today``."""
    result = schedule.catch_up(spark, read_state(spark, tables), today, _out(spark, out_dir, "catch-up"))
    return retention.state_rows(result)


def tier_history(
    spark: SparkSession, tables: str, first: str = "2026-04-01", last: str = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The day each row entered and left its table over daily runs from ``first`` to ``last``.

    The four tables of any day ``d`` are at ``out_dir/day=<d>``.
    """
    root = _out(spark, out_dir, "history")
    schedule.run_days(spark, read_state(spark, tables), first, last, root)
    return schedule.tier_history(spark, root)


def run_schedule(
    spark: SparkSession,
    tables: str,
    first: str = AS_OF,
    last: str = "2026-10-01",
    out_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Intake, retention and monthly reports on every day from ``first`` to ``last``; one row per day.

    The tables of a day ``d`` are at ``out_dir/day=<d>``, the reports at ``out_dir/reports``.
    ``feed`` is the folder of the order feed, by default ``tables``.
    """
    root = _out(spark, out_dir, "schedule")
    messages = read_table(spark, feed or tables, "invoice_intake")
    schedule.run_days(spark, read_state(spark, tables), first, last, root, feed=messages, source=tables)
    return schedule.run_summary(spark, root, first, last)


def create_tables(
    spark: SparkSession, tables: str, live_db: str | None = None, archive_db: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Both tiers as databases with their typed tables, loaded from ``tables``; returns their columns and row counts.

    Without names, two new databases are made. With ``buckets``, each table is bucketed by its key.
    """
    fresh = store.attempt_name().replace("-", "_").lower()
    live_db, archive_db = live_db or f"live_{fresh}", archive_db or f"archive_{fresh}"
    create_databases(spark, live_db, archive_db, rows=read_state(spark, tables), buckets=int(buckets) if buckets else None)
    return described_tables(spark, f"{store.DATABASES}{live_db},{archive_db}")


def answer_access_request(spark: SparkSession, tables: str, emails: list[str] | str = "achats@courriel.test") -> DataFrame:
    """Everything both tiers still hold about the clients behind ``emails`` (a list, or one text with commas)."""
    return subjects.access_report(read_state(spark, tables), emails.split(",") if isinstance(emails, str) else emails)


def merge_duplicate_clients(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Live clients that share an email become the first of them; returns those that leave."""
    return subjects.merge_accounts(spark, tables, _out(spark, out_dir, "merged-accounts"))


def rotate_pseudonyms(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every pseudonym of the archive replaced by a new random one; returns old and new per row, for checking."""
    after = subjects.rotate_pseudonyms(spark, tables, _out(spark, out_dir, "rotated-archive"))
    return subjects.rotation(read_state(spark, tables), after)


def purge_archive(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Opt-in purge of archive rows past total retention; returns the purged rows."""
    _, purged = retention.purge_archive(spark, read_state(spark, tables), as_of, _out(spark, out_dir, "purge"), source=tables)
    return purged


def erase_superseded_data(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Retention on a copy of the tables, then deletion of every stored copy the result does not use.

    Returns the archived clients with the invoices removed and the live rows left, always 0.
    """
    _, removed = erasure.retain_and_erase(spark, tables, as_of)
    return removed


def revenue_conservation_audit(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue over both tiers before and after a retention run, month by month."""


    state = read_state(spark, tables)
    after_state = retention.retain(spark, state, as_of, _out(spark, out_dir, "retention"))
    before = revenue.revenue_totals(inv.countable_invoices(state.live_invoices, state.archived_invoices))
    after = revenue.revenue_totals(inv.countable_invoices(after_state.live_invoices, after_state.archived_invoices))
    joined = before.select("year", "month", F.col("revenue").alias("before")).join(
        after.select("year", "month", F.col("revenue").alias("after")), ["year", "month"], "full_outer"
    )
    zero = F.lit(0).cast(schemas.MONEY_SUM)
    return joined.select(
        "year",
        "month",
        F.coalesce("before", zero).alias("before"),
        F.coalesce("after", zero).alias("after"),
        (F.coalesce("after", zero) - F.coalesce("before", zero)).cast(schemas.MONEY_SUM).alias("difference"),
    )


def _activity(spark: SparkSession, tables: str) -> DataFrame:
    """Latest live invoice per live client, from the stored aggregate if ``tables`` has one."""
    clients = read_table(spark, tables, "live_clients")
    if "client_activity" in (store.read_manifest(spark, tables) or {}):
        return clients.select("client_id").join(read_table(spark, tables, "client_activity"), "client_id", "left")
    return activity.last_activity(clients, read_table(spark, tables, "live_invoices"))


def last_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Latest live invoice date of every live client."""
    return _activity(spark, tables)


def inactive_clients(spark: SparkSession, tables: str, as_of: str = AS_OF, years: int = 3) -> DataFrame:
    """Live clients with no live invoice in the last ``years`` years at ``as_of``."""
    return _activity(spark, tables).where(activity.is_inactive("last_invoice_date", as_of, years))


def track_activity(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Store the latest invoice of every client beside the tables at ``out_dir``, once; returns what is stored.

    Intake then updates it from the new invoices alone, and ``last_activity`` and
    ``inactive_clients`` read it instead of all invoices.
    """
    base = _out(spark, out_dir, "activity").rstrip("/")
    stored = activity.last_invoice_dates(read_table(spark, tables, "live_invoices"))
    write_state(spark, base, {"client_activity": stored}, extra_paths=unchanged_paths(spark, tables, {"client_activity"}))
    return read_table(spark, base, "client_activity")


def last_activity_after_intake(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Latest live invoice of every client once the order feed is taken in, without reading older invoices again."""
    base = _out(spark, out_dir, "activity-after-intake").rstrip("/")
    track_activity(spark, tables, f"{base}/before")
    ingest_invoice_intake(spark, f"{base}/before", f"{base}/after", feed=tables)
    return last_activity(spark, f"{base}/after")


def expired_invoices(spark: SparkSession, tables: str, as_of: str = AS_OF, years: int = 10) -> DataFrame:
    """Live invoices dated more than ``years`` years before ``as_of``."""
    return inv.expired_invoices(read_table(spark, tables, "live_invoices"), as_of, years)


def invoices_of_inactive_clients(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Every live invoice of the clients inactive at ``as_of``, whatever its age."""
    clients = read_table(spark, tables, "live_clients")
    invoices = read_table(spark, tables, "live_invoices")
    return inv.invoices_of(invoices, activity.inactive_clients(clients, invoices, as_of)).select(
        "invoice_id", "client_id", "amount", "invoice_date"
    )


def pseudonymise_clients(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """A fresh random pseudonym row for each client inactive at ``as_of``.

    The UUIDs are drawn anew on every evaluation of the result; store it
    before relying on the values twice.
    """
    clients = read_table(spark, tables, "live_clients")
    return pseudonyms.pseudonymise_clients(activity.inactive_clients(clients, read_table(spark, tables, "live_invoices"), as_of), as_of)


def resolve_anon_ids(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The whole pseudonym mapping after get-or-create for the subjects of a run at ``as_of``."""
    state = read_state(spark, tables)
    return pseudonyms.resolve_anon_ids(spark, state, as_of, _out(spark, out_dir, "pseudonyms"))


def pseudonymise_invoices(spark: SparkSession, tables: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The invoices a run at ``as_of`` moves, as archive rows under their owner's pseudonym."""
    state = read_state(spark, tables)
    return pseudonyms.pseudonymise_invoices(spark, state, as_of, _out(spark, out_dir, "pseudonyms"))


def delete_invoices(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """The live invoices left once the complete expired ones are removed by key."""
    invoices = read_table(spark, tables, "live_invoices")
    doomed = inv.expired_invoices(invoices, as_of).where(F.col("client_id").isNotNull() & F.col("amount").isNotNull())
    return inv.delete_invoices(invoices, doomed).select("invoice_id", "amount", "invoice_date", "client_id")


def delete_clients_cascade(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """The live rows left once the clients inactive at ``as_of`` and their invoices are removed."""


    clients = read_table(spark, tables, "live_clients")
    invoices = read_table(spark, tables, "live_invoices")
    kept_clients, kept_invoices = inv.delete_clients(clients, invoices, activity.inactive_clients(clients, invoices, as_of))
    return kept_clients.select(F.lit("live_clients").alias("table_name"), F.col("client_id").alias("row_id")).unionByName(
        kept_invoices.select(F.lit("live_invoices").alias("table_name"), F.col("invoice_id").alias("row_id"))
    )


def clients_lapsing_within(spark: SparkSession, tables: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Active clients who become inactive within ``days`` days unless they buy again."""
    return activity.clients_lapsing_within(read_table(spark, tables, "live_clients"), read_table(spark, tables, "live_invoices"), as_of, days)


def upcoming_archival_by_day(spark: SparkSession, tables: str, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Clients lapsing and invoices turning ten years old on each coming day."""
    return retention.upcoming_archival(
        read_table(spark, tables, "live_clients"), read_table(spark, tables, "live_invoices"), as_of, days
    )


def client_tier_status(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Where each known client stands at ``as_of``."""
    return retention.client_tier_status(read_state(spark, tables), as_of)


def retention_run_history(spark: SparkSession, tables: str) -> DataFrame:
    """Clients, invoices and money archived on each past run day."""
    return retention.run_history(read_table(spark, tables, "archived_clients"), read_table(spark, tables, "archived_invoices"))


def dedupe_landed_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """The landed live invoices with repeated deliveries collapsed."""
    return inv.distinct_invoices(read_table(spark, tables, "live_invoices"))


def highest_used_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Highest client and invoice ids ever used in either tier."""
    state = read_state(spark, tables)
    return intake.highest_used_ids(state.live_clients, state.live_invoices, state.archived_clients, state.archived_invoices)


# Integrity and privacy


def check_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Missing required values and over-long strings in the four tables."""
    return checks.check_all_columns(read_state(spark, tables))


def check_unique_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Repeated primary keys and repeated pseudonyms."""
    return checks.check_unique_keys(read_state(spark, tables))


def check_email_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Live clients whose emails are equal up to case and accents."""
    return checks.check_email_unique(read_table(spark, tables, "live_clients"))


def check_references(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices whose owner is missing, in either tier."""
    return checks.check_references(read_state(spark, tables))


def invoices_in_both_tiers(spark: SparkSession, tables: str) -> DataFrame:
    """Invoices present in both tiers and whether the copies agree."""
    return checks.invoices_in_both_tiers(read_state(spark, tables))


def integrity_report(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Every integrity check in one job; findings written per check, counts returned."""
    return integrity.integrity_report(spark, read_state(spark, tables), _out(spark, out_dir, "integrity"))


def archive_privacy_check(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudonyms in proper form, one per client, and no undeclared archive column."""
    raw_clients = spark.read.option("mergeSchema", "true").parquet(*table_paths(spark, tables, "archived_clients"))
    raw_invoices = spark.read.option("mergeSchema", "true").parquet(*table_paths(spark, tables, "archived_invoices"))
    return checks.archive_privacy_check(raw_clients, raw_invoices)


def load_landed_exports(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Load landed tables into typed tier tables, quarantining rows that break constraints."""
    return integrity.load_landed_exports(spark, read_state(spark, tables), _out(spark, out_dir, "loaded"))


def drop_personal_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The live invoice table with every personal or unclassified column stripped."""
    return privacy.drop_personal_columns(read_table(spark, tables, "live_invoices"), "live_invoices")


def unlinked_export(spark: SparkSession, tables: str) -> DataFrame:
    """Archived invoices as pseudonym, amount and date only (pseudonymous, not anonymous)."""
    return privacy.unlinked_export(read_table(spark, tables, "archived_invoices"))


def export_reidentification_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Per year, how many exported invoices their date and amount still single out."""
    return privacy.reidentification_risk(privacy.unlinked_export(read_table(spark, tables, "archived_invoices")))


def k_anonymous_export(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """Archived invoices in groups that each cover at least ``k`` clients, coarser where needed."""
    return privacy.k_anonymous_export(read_table(spark, tables, "archived_invoices"), k)


def append_rows(spark: SparkSession, tables: str, now: str = "2026-10-01", out_dir: str | None = None) -> DataFrame:
    """Bulk insert of the sign-ups into the live clients; returns the resulting table.

    New rows get ids above every client id ever used and ``now`` where they
    lack a creation time. They are stored once, and the result set at
    ``out_dir`` references them beside the clients that were there.
    """
    state, base = read_state(spark, tables), _out(spark, out_dir, "sign-ups")
    used = intake.highest_used_ids(
        state.live_clients, state.live_invoices, state.archived_clients, state.archived_invoices
    ).first()["max_client_id"]
    forms = read_table(spark, tables, "client_signups")
    created = F.coalesce("created_at", F.lit(now).cast("timestamp"))
    rows = forms.withColumn("client_id", F.lit((used or 0) + 1) + F.monotonically_increasing_id())
    added = store.store_once(spark, rows.withColumn("created_at", created), f"{base}/live_clients")
    manifest = unchanged_paths(spark, tables, set())
    manifest["live_clients"] = [*manifest["live_clients"], added]
    store.write_manifest(spark, base, manifest)
    columns = state.live_clients.columns
    before = state.live_clients.select(F.lit(False).alias("is_new"), F.col("client_id").alias("source_id"), *columns)
    return before.unionByName(spark.read.parquet(added).select(F.lit(True).alias("is_new"), F.col("signup_id").alias("source_id"), *columns))


def ingest_client_signups(
    spark: SparkSession,
    tables: str,
    now: str = "2026-10-01 00:00:00+00:00",
    out_dir: str | None = None,
    feed: str | None = None,
) -> DataFrame:
    """Batch intake of new clients: accepted sign-ups get ids and join the live clients.

    Returns the decision on every sign-up handled so far. ``feed`` is the folder
    of the sign-ups, by default ``tables``; ``now`` fills missing creation times.
    """
    forms = read_table(spark, feed or tables, "client_signups")
    target = signups.ingest(spark, tables, forms, read_state(spark, tables), now, _out(spark, out_dir, "sign-ups"))
    return read_table(spark, target, "signup_ledger")


def archive_growth_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Archived clients, invoices and revenue per invoice year and per run year."""
    return analytics.archive_growth(read_table(spark, tables, "archived_clients"), read_table(spark, tables, "archived_invoices"))


def revenue_by_cohort(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue per year of clients grouped by the year they first bought, over both tiers."""
    return analytics.cohort_revenue(read_state(spark, tables))


# Intake


def _intake_inputs(spark: SparkSession, tables: str):
    feed = read_table(spark, tables, "invoice_intake")
    return feed, intake.earliest_deliveries(feed)


def ingest_invoice_intake(
    spark: SparkSession, tables: str, out_dir: str | None = None, feed: str | None = None
) -> DataFrame:
    """Batch intake: accepted invoices get new ids and join the live tier; returns them.

    ``feed`` is the folder of the order feed, by default ``tables``; messages
    that earlier runs handled are known from the ledgers in ``tables``.
    """
    state = read_state(spark, tables)
    handled = None
    if "intake_accepted" in (store.read_manifest(spark, tables) or {}):
        handled = read_table(spark, tables, "intake_accepted").select("intake_id").unionByName(
            read_table(spark, tables, "intake_quarantine").select("intake_id")
        )
    target = intake.ingest(
        spark,
        tables,
        read_table(spark, feed or tables, "invoice_intake"),
        state.live_clients,
        state.live_invoices,
        state.archived_invoices,
        _out(spark, out_dir, "intake"),
        handled,
    )
    return read_table(spark, target, "intake_accepted").select(
        "intake_id", "invoice_id", "client_id", "amount", "invoice_date"
    )


def intake_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Intake messages refused, with the first rule each breaks."""


    _, first = _intake_inputs(spark, tables)
    return intake.screen(first, read_table(spark, tables, "live_clients")).where(F.col("reason").isNotNull()).select(
        "intake_id", "received_at", "amount_text", "invoice_date_text", "reason"
    )


def assign_invoice_ids(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """New invoice ids for the accepted intake, stored once before use."""
    return ingest_invoice_intake(spark, tables, out_dir).select("intake_id", "invoice_id")


def intake_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Feed messages delivered more than once, and whether all copies are equal."""
    return intake.redeliveries(read_table(spark, tables, "invoice_intake"))


def reports_to_reissue(spark: SparkSession, tables: str) -> DataFrame:
    """Months whose report was already due when accepted invoices for them arrived."""


    _, first = _intake_inputs(spark, tables)
    accepted = intake.screen(first, read_table(spark, tables, "live_clients")).where(F.col("reason").isNull())
    return intake.late_invoices(accepted)


# Streaming intake


def _run_intake_stream(spark: SparkSession, tables: str, out_dir: str | None) -> str:

    base = _out(spark, out_dir, "intake-stream")
    state = read_state(spark, tables)
    query = intake_stream.stream_ingest(
        spark,
        intake_stream.read_feed(spark, tables, bytes_per_batch=intake_stream.BATCH_BYTES),
        state.live_clients,
        state.live_invoices,
        state.archived_invoices,
        base,
        f"{base}/_checkpoint",
        tables=tables,
    )
    query.awaitTermination()
    intake_stream.publish(spark, tables, base, f"{base}/tables/{store.attempt_name()}")
    return base


def stream_ingest_intake(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Read the intake feed in ``tables`` as a stream until it is drained; return what it accepted.

    Each run commits a result set under ``out_dir/tables`` whose live invoices include the accepted ones.
    """
    base = _run_intake_stream(spark, tables, out_dir)
    return intake_stream.accepted_so_far(spark, base).select("intake_id", "invoice_id", "client_id", "amount", "invoice_date")


def stream_monthly_revenue(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Monthly revenue of both tiers kept current with the invoices the intake stream accepts."""
    base = _run_intake_stream(spark, tables, out_dir)
    return intake_stream.revenue_with_stream(
        read_table(spark, tables, "live_invoices"),
        read_table(spark, tables, "archived_invoices"),
        intake_stream.streamed_totals(spark, base),
    )


# Approximate statistics and models


def approx_active_identities_per_month(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct paying clients per month over both tiers."""
    return analytics.active_identities_per_month(read_state(spark, tables))


def approx_amount_quantiles_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice amounts per year."""
    return analytics.amount_quantiles_per_year(read_state(spark, tables))


def approx_inactivity_quantiles(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Approximate spread of days since the last invoice among live clients."""
    return analytics.inactivity_quantiles(read_state(spark, tables), as_of)


def lapse_risk_model(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Each live client's probability of lapsing into the archive within a year."""
    scores, _ = analytics.lapse_risk(read_state(spark, tables), as_of)
    return scores


def monthly_revenue_forecast(spark: SparkSession, tables: str, as_of: str = AS_OF, horizon: int = 6) -> DataFrame:
    """Revenue forecast for the ``horizon`` months starting with the month of ``as_of``."""
    return analytics.forecast_revenue(read_state(spark, tables), as_of, horizon)


def purge_dry_run(spark: SparkSession, tables: str, as_of: str = AS_OF) -> DataFrame:
    """Per year, the archived invoices, money and clients the purge at ``as_of`` would delete."""
    return retention.purge_preview(
        read_table(spark, tables, "archived_clients"), read_table(spark, tables, "archived_invoices"), as_of
    )
