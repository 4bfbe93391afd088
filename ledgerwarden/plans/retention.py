"""The daily retention job and its parts.

What one run at ``as_of`` means, as sets:

* a live client is *inactive* when it has no live invoice dated on or after
  ``as_of`` minus 3 years (undated invoices ignored, future ones counted);
* a live invoice *moves* when its client is inactive, or when it is dated
  before ``as_of`` minus 10 years; rows without client, amount or date never
  move, but those of an inactive client are deleted with it;
* a live invoice whose id is already archived (left by a stopped run) is
  dropped, and its archived copy kept;
* *subjects* are the inactive clients and the owners of moved invoices;
  each subject without an archive row gets one, with a fresh random UUID
  and ``archived_at`` = midnight UTC of ``as_of``; existing rows never change;
* moved invoices go to the archive under their owner's UUID; the inactive
  clients leave the live tier.

The job is a handful of Spark jobs whatever the number of clients. The
latest invoice per client is a partial aggregate; the invoice table is
collapsed on ``invoice_id`` and flagged against the archive's ids on that
same partitioning; one join of the invoices old enough to move with the
subjects on ``client_id`` (split by AQE when one account is very large)
decides their fate. The rows that
move are found again from a scan filtered to old invoices and owners among
the stored inactive subjects, instead of caching the whole table. New
pseudonyms are written and read back before any invoice uses them, so both
archive tables agree even when tasks are recomputed.

Erasure is not complete when the job returns: the input location still
holds the personal data of the archived clients. Switch readers to the new
location, then remove the old one.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions.dates import as_date, first_day_older_than, utc_date, utc_midnight, years_before
from ledgerwarden.functions.text import random_uuid
from ledgerwarden.operators.activity import is_inactive, lapse_dates, last_activity, last_invoice_dates
from ledgerwarden.operators.invoices import distinct_invoices, ids_in_range_of, live_not_archived
from ledgerwarden.schemas import State
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import conform, read_state, table_paths, unchanged_paths, write_state

MOVING = ("inactive", "expired")
#: Folders of archived invoices laid out by year are named after this column.
INVOICE_YEAR = "invoice_year"

# The rows of a run at 2026-07-01 without the pseudonym column, whose new
# values are random: DuckDB SQL over the four tables, used by the tests.
RUN_ROWS_WITHOUT_PSEUDONYMS_SQL = """WITH live_once AS (SELECT DISTINCT invoice_id, amount, invoice_date, client_id FROM live_invoices),
last AS (SELECT c.client_id, max(i.invoice_date) AS last_invoice_date
         FROM live_clients c LEFT JOIN live_invoices i ON i.client_id = c.client_id GROUP BY c.client_id),
inactive AS (SELECT * FROM last WHERE last_invoice_date IS NULL OR last_invoice_date < DATE '2023-07-01'),
fate AS (
  SELECT l.*, CASE
    WHEN EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id) THEN 'leftover'
    WHEN l.client_id IN (SELECT client_id FROM inactive) AND l.amount IS NOT NULL AND l.invoice_date IS NOT NULL THEN 'inactive'
    WHEN l.client_id IN (SELECT client_id FROM inactive) THEN 'deleted'
    WHEN l.client_id IS NOT NULL AND l.amount IS NOT NULL AND l.invoice_date < DATE '2016-07-01' THEN 'expired'
    ELSE 'live' END AS fate
  FROM live_once l),
subjects AS (
  SELECT client_id, 'inactive' AS reason FROM inactive
  UNION ALL
  SELECT DISTINCT client_id, 'expired' FROM fate WHERE fate = 'expired'),
new_subjects AS (SELECT * FROM subjects s WHERE NOT EXISTS (SELECT 1 FROM archived_clients a WHERE a.client_id = s.client_id))
SELECT 'live_clients' AS table_name, client_id AS row_id, client_id, CAST(NULL AS DECIMAL(10,2)) AS amount,
       CAST(NULL AS DATE) AS invoice_date, CAST(NULL AS TIMESTAMP) AS archived_at
FROM live_clients WHERE client_id NOT IN (SELECT client_id FROM inactive)
UNION ALL SELECT 'live_invoices', invoice_id, client_id, amount, invoice_date, NULL FROM fate WHERE fate = 'live'
UNION ALL SELECT 'archived_clients', client_id, client_id, NULL, NULL, archived_at AT TIME ZONE 'UTC' FROM archived_clients
UNION ALL SELECT 'archived_clients', client_id, client_id, NULL, NULL, TIMESTAMP '2026-07-01 00:00:00' FROM new_subjects
UNION ALL SELECT 'archived_invoices', a.invoice_id, c.client_id, a.amount, a.invoice_date, a.archived_at AT TIME ZONE 'UTC'
FROM archived_invoices a LEFT JOIN (SELECT anon_id, min(client_id) AS client_id FROM archived_clients GROUP BY anon_id) c ON c.anon_id = a.anon_id
UNION ALL SELECT 'archived_invoices', invoice_id, client_id, amount, invoice_date, TIMESTAMP '2026-07-01 00:00:00'
FROM fate WHERE fate IN ('inactive', 'expired')
"""


@dataclass(frozen=True)
class Policy:
    """Retention ages in years; None switches a rule off.

    ``inactive_years`` drives phase A (inactive clients and all their
    invoices), ``invoice_years`` phase B (old invoices of any client).
    """

    inactive_years: int | None = schemas.INACTIVE_YEARS
    invoice_years: int | None = schemas.INVOICE_YEARS

    def __post_init__(self) -> None:
        if self.inactive_years is not None and self.invoice_years is not None:
            if self.invoice_years < self.inactive_years:
                raise ValueError("invoice_years must not be below inactive_years")


PHASE_A = Policy(invoice_years=None)
PHASE_B = Policy(inactive_years=None)


def as_of_timestamp(as_of: str | _dt.date):
    return utc_midnight(F.lit(as_date(as_of)))


def client_activity(state: State, as_of: str | _dt.date, policy: Policy) -> DataFrame:
    """``client_id, last_invoice_date, inactive`` for every live client."""
    activity = last_activity(state.live_clients, state.live_invoices)
    if policy.inactive_years is None:
        return activity.withColumn("inactive", F.lit(False))
    return activity.withColumn("inactive", is_inactive("last_invoice_date", as_of, policy.inactive_years))


def _complete():
    return F.col("amount").isNotNull() & F.col("invoice_date").isNotNull()


def _expired(as_of, policy: Policy):
    if policy.invoice_years is None:
        return F.lit(False)
    cutoff = years_before(F.lit(as_date(as_of)), policy.invoice_years)
    return F.col("invoice_date") < cutoff


def _moving_before(as_of, policy: Policy):
    """An inactive client has no invoice on or after this day, so nothing later can move."""
    years = policy.invoice_years if policy.inactive_years is None else policy.inactive_years
    return years_before(F.lit(as_date(as_of)), years)


def subjects(state: State, as_of: str | _dt.date, policy: Policy, activity: DataFrame | None = None) -> DataFrame:
    """``client_id, reason``: who needs a pseudonym in this run.

    ``reason`` is 'inactive' for inactive clients and 'expired' for the
    other owners of moving old invoices (active clients, or owners unknown to
    the live client table). The old invoices are a date-filtered slice, so
    only archived ids within that slice's id range are read to drop those
    already archived.
    """
    activity = activity if activity is not None else client_activity(state, as_of, policy)
    inactive = activity.where("inactive").select("client_id", F.lit("inactive").alias("reason"))
    if policy.invoice_years is None:
        return inactive
    expiring = state.live_invoices.where(
        F.col("client_id").isNotNull() & _complete() & _expired(as_of, policy)
    ).select("invoice_id", "client_id")
    expired_owners = (
        expiring.join(ids_in_range_of(state.archived_invoices, expiring), "invoice_id", "left_anti")
        .select("client_id")
        .distinct()
    )
    # Not a union: Spark can join one to a table with another number of partitions, which fails.
    both = inactive.join(expired_owners, "client_id", "full_outer")
    return both.select("client_id", F.coalesce("reason", F.lit("expired")).alias("reason"))


def resolve_subjects(state: State, subject_rows: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Get-or-create: attach each subject's pseudonym.

    ``client_id, reason, anon_id, archived_at, is_new``. A subject with an
    archive row keeps its UUID and date; the others get a fresh random UUID
    stamped with ``as_of``. The UUIDs are random on every evaluation, so the
    result must be stored before it is used twice.
    """
    existing = state.archived_clients.select(
        "client_id", F.col("anon_id").alias("_old_anon"), F.col("archived_at").alias("_old_at")
    )
    joined = subject_rows.join(existing, "client_id", "left")
    is_new = F.col("_old_anon").isNull()
    return joined.select(
        "client_id",
        "reason",
        F.when(is_new, random_uuid()).otherwise(F.col("_old_anon")).alias("anon_id"),
        F.when(is_new, as_of_timestamp(as_of)).otherwise(F.col("_old_at")).alias("archived_at"),
        is_new.alias("is_new"),
    )


def classify_invoices(
    state: State, subject_map: DataFrame, as_of: str | _dt.date, policy: Policy, require_pseudonyms: bool = True
) -> DataFrame:
    """Every distinct live invoice with its ``fate`` and its owner's ``anon_id``.

    fate: 'leftover' (already archived: dropped; with phase A alone, only if its
    client is inactive), 'inactive' (moves with its
    inactive client), 'deleted' (an undated or unpriced invoice of an
    inactive client, deleted with it), 'expired' (an old invoice that moves
    on its own) or 'live'. With ``require_pseudonyms`` a moving invoice
    whose owner has no pseudonym in ``subject_map`` fails the job, so no
    invoice can reach the archive unlinked.
    """
    archived_ids = state.archived_invoices.select("invoice_id", F.lit(True).alias("_leftover"))
    owners = subject_map.select(
        "client_id", (F.col("reason") == "inactive").alias("_owner_inactive"), "anon_id"
    )
    invoices = (
        distinct_invoices(state.live_invoices)
        .join(archived_ids, "invoice_id", "left")
        .join(owners, "client_id", "left")
    )
    leftover = F.coalesce(F.col("_leftover"), F.lit(False))
    owner_inactive = F.coalesce(F.col("_owner_inactive"), F.lit(False))
    if policy.invoice_years is None:  # phase A touches nothing but the invoices of inactive clients
        leftover = leftover & owner_inactive
    fate = (
        F.when(leftover, "leftover")
        .when(owner_inactive & _complete(), "inactive")
        .when(owner_inactive, "deleted")
        .when(F.col("client_id").isNotNull() & _complete() & _expired(as_of, policy), "expired")
        .otherwise("live")
    )
    invoices = invoices.withColumn("fate", fate)
    moving = F.col("fate").isin(*MOVING)
    checked_anon = F.col("anon_id")
    if require_pseudonyms:
        checked_anon = F.when(
            moving & F.col("anon_id").isNull(),
            F.raise_error(F.lit("a moving invoice has no pseudonym")).cast("string"),
        ).otherwise(F.col("anon_id"))
    return invoices.select(
        "invoice_id", "amount", "invoice_date", "client_id", checked_anon.alias("anon_id"), "fate"
    )


def moving_candidates(state: State, subject_map: DataFrame, as_of: str | _dt.date, policy: Policy) -> DataFrame:
    """The live invoice rows that can move in this run, found without a full shuffle.

    An invoice moves only if it is old enough to expire or its owner is an
    inactive subject. The date test is pushed to the scan; the owner test
    joins the stored inactive subjects, which AQE broadcasts when they are
    few, as on a normal day. ``classify_invoices`` on these rows gives the
    same fate as on the whole table, since a row's fate depends only on the
    row, its owner and the archive.
    """
    inactive = subject_map.where(F.col("reason") == "inactive").select("client_id", F.lit(True).alias("_lapsed"))
    old = state.live_invoices.where(F.col("invoice_date") < _moving_before(as_of, policy))
    flagged = old.join(inactive, "client_id", "left")
    return flagged.where(F.coalesce("_lapsed", F.lit(False)) | _expired(as_of, policy)).drop("_lapsed")


def staying_invoices(state: State, subject_map: DataFrame, as_of: str | _dt.date, policy: Policy) -> DataFrame:
    """The distinct live invoices that a run leaves in place.

    An owner with an invoice on or after the cutoff is active, so those invoices
    cannot move: they never meet the subjects, only the ids already archived.
    """
    cutoff, dated = _moving_before(as_of, policy), F.col("invoice_date")
    older = state.replace(live_invoices=state.live_invoices.where(dated.isNull() | (dated < cutoff)))
    kept = classify_invoices(older, subject_map, as_of, policy).where(F.col("fate") == "live")
    newer = state.live_invoices.where(dated >= cutoff)
    # Phase A alone drops leftovers of inactive clients only.
    newer = distinct_invoices(newer) if policy.invoice_years is None else live_not_archived(newer, state.archived_invoices)
    columns = ["invoice_id", "amount", "invoice_date", "client_id"]
    return kept.select(columns).unionByName(newer.select(columns))


def retention_changes(state: State, as_of: str | _dt.date, policy: Policy = Policy()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """What a run would change, without drawing pseudonyms or writing.

    Returns the client activity, the subjects with ``is_new`` and
    ``reason``, and the classified invoices (``anon_id`` holds only
    existing pseudonyms).
    """
    activity = client_activity(state, as_of, policy)
    subject_rows = subjects(state, as_of, policy, activity)
    existing = state.archived_clients.select("client_id", "anon_id")
    subject_map = subject_rows.join(existing, "client_id", "left").withColumn(
        "is_new", F.col("anon_id").isNull()
    )
    planned = classify_invoices(state, subject_map, as_of, policy, require_pseudonyms=False)
    return activity, subject_map, planned


def retain(
    spark: SparkSession,
    state: State,
    as_of: str | _dt.date,
    out_dir: str,
    policy: Policy = Policy(),
    archive_from: str | None = None,
    source: str | None = None,
) -> State:
    """Run retention at ``as_of`` and commit the resulting tables to ``out_dir``.

    The pseudonyms of new subjects are stored under ``out_dir`` first; a run
    restarted on the same ``out_dir`` after a stop reuses them and the
    tables already committed, so it ends with the same tables. A committed
    ``out_dir`` is refused. ``source``, the location ``state`` was read from,
    lets the result reference what the run does not change: the ledgers of
    handled intake and, with phase B alone, the live client table.

    Archive rows never change in a run, only grow. By default both archive
    tables are copied into ``out_dir``, so the result stands alone. With
    ``archive_from`` (the location ``state`` was read from, a result set
    whose archive folders are kept), the new result references those
    folders and writes only the rows this run adds: a daily run then
    rewrites the live tier but not the archive.
    """
    base = out_dir.rstrip("/")
    if store.read_manifest(spark, base) is not None:
        raise FileExistsError(f"{base} already holds a committed result set")
    store.claim(spark, base, f"retention at {as_date(as_of)} with {policy}")
    activity = client_activity(state, as_of, policy)
    subject_rows = subjects(state, as_of, policy, activity)
    stored = store.store_once(spark, resolve_subjects(state, subject_rows, as_of), f"{base}/_work/subjects")
    subject_map = spark.read.parquet(stored)

    stamp = as_of_timestamp(as_of)
    live_invoices = staying_invoices(state, subject_map, as_of, policy)
    moved = (
        classify_invoices(state.replace(live_invoices=moving_candidates(state, subject_map, as_of, policy)), subject_map, as_of, policy)
        .where(F.col("fate").isin(*MOVING))
        .select("invoice_id", "anon_id", "amount", "invoice_date", stamp.alias("archived_at"))
    )
    new_clients = subject_map.where("is_new").select("client_id", "anon_id", "archived_at")
    shared: dict[str, list[str]] = {}
    if archive_from is None:
        tables = {
            "live_invoices": live_invoices,
            "archived_clients": state.archived_clients.unionByName(new_clients),
            "archived_invoices": state.archived_invoices.unionByName(moved),
        }
    else:
        tables = {"live_invoices": live_invoices, "archived_clients": new_clients, "archived_invoices": moved}
        shared = {name: table_paths(spark, archive_from, name) for name in ("archived_clients", "archived_invoices")}
    if policy.inactive_years is not None:
        inactive_ids = subject_map.where(F.col("reason") == "inactive").select("client_id")
        tables["live_clients"] = state.live_clients.join(inactive_ids, "client_id", "left_anti")
    elif source is None:
        tables["live_clients"] = state.live_clients
    if source is not None:
        shared |= unchanged_paths(spark, source, {*tables, *shared})
        if "client_activity" in (store.read_manifest(spark, source) or {}):
            left = store.store_once(spark, conform(live_invoices, "live_invoices"), f"{base}/live_invoices")
            tables["client_activity"] = last_invoice_dates(spark.read.parquet(left))
    write_state(spark, base, tables, extra_paths=shared)
    return read_state(spark, base)


def state_rows(state: State, include_live_clients: bool = True) -> DataFrame:
    """The tables of a state as one row-level union, tagged with the table.

    An archived invoice's ``client_id`` is the client of its pseudonym
    (matched exactly; the first if several hold it), else NULL; live rows have no pseudonym.
    """
    null = F.lit(None)
    owners = state.archived_clients.groupBy(F.col("anon_id").alias("_anon")).agg(F.min("client_id").alias("_owner"))
    parts = []
    if include_live_clients:
        parts.append(
            state.live_clients.select(
                F.lit("live_clients").alias("table_name"),
                F.col("client_id").alias("row_id"),
                "client_id",
                null.cast("string").alias("anon_id"),
                null.cast(schemas.MONEY).alias("amount"),
                null.cast("date").alias("invoice_date"),
                null.cast("timestamp").alias("archived_at"),
            )
        )
    parts.append(
        state.live_invoices.select(
            F.lit("live_invoices").alias("table_name"),
            F.col("invoice_id").alias("row_id"),
            "client_id",
            null.cast("string").alias("anon_id"),
            "amount",
            "invoice_date",
            null.cast("timestamp").alias("archived_at"),
        )
    )
    parts.append(
        state.archived_clients.select(
            F.lit("archived_clients").alias("table_name"),
            F.col("client_id").alias("row_id"),
            "client_id",
            "anon_id",
            null.cast(schemas.MONEY).alias("amount"),
            null.cast("date").alias("invoice_date"),
            "archived_at",
        )
    )
    parts.append(
        state.archived_invoices.join(owners, F.col("anon_id") == F.col("_anon"), "left").select(
            F.lit("archived_invoices").alias("table_name"),
            F.col("invoice_id").alias("row_id"),
            F.col("_owner").alias("client_id"),
            "anon_id",
            "amount",
            "invoice_date",
            "archived_at",
        )
    )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def dry_run(state: State, as_of: str | _dt.date, policy: Policy = Policy()) -> DataFrame:
    """``table_name, row_id, action, reason``: every change a run would make."""
    activity, subject_map, planned = retention_changes(state, as_of, policy)
    clients = activity.where("inactive").select(
        F.lit("live_clients").alias("table_name"),
        F.col("client_id").alias("row_id"),
        F.lit("archive").alias("action"),
        F.lit("inactive").alias("reason"),
    )
    invoices = planned.where(F.col("fate").isin("inactive", "expired", "leftover")).select(
        F.lit("live_invoices").alias("table_name"),
        F.col("invoice_id").alias("row_id"),
        F.when(F.col("fate") == "leftover", "drop").otherwise("archive").alias("action"),
        F.col("fate").alias("reason"),
    )
    pseudonyms = subject_map.where("is_new").select(
        F.lit("archived_clients").alias("table_name"),
        F.col("client_id").alias("row_id"),
        F.lit("new_pseudonym").alias("action"),
        "reason",
    )
    return clients.unionByName(invoices).unionByName(pseudonyms)


def run_summary(state: State, as_of: str | _dt.date, policy: Policy = Policy()) -> DataFrame:
    """One row counting what a run at ``as_of`` archives, creates and drops."""
    activity, subject_map, planned = retention_changes(state, as_of, policy)
    moving = F.col("fate").isin(*MOVING)
    clients = activity.agg(F.count(F.when(F.col("inactive"), 1)).alias("clients_archived"))
    pseudonyms = subject_map.agg(F.count(F.when(F.col("is_new"), 1)).alias("new_pseudonyms"))
    invoices = planned.agg(
        F.count(F.when(F.col("fate") == "inactive", 1)).alias("invoices_inactive"),
        F.count(F.when(F.col("fate") == "expired", 1)).alias("invoices_expired"),
        F.count(F.when(F.col("fate") == "leftover", 1)).alias("leftovers_dropped"),
        F.coalesce(F.sum(F.when(moving, F.col("amount"))), F.lit(0)).cast(schemas.MONEY_SUM).alias("amount_moved"),
    )
    combined = clients.unionByName(pseudonyms, allowMissingColumns=True).unionByName(
        invoices, allowMissingColumns=True
    )
    columns = [
        "clients_archived",
        "new_pseudonyms",
        "invoices_inactive",
        "invoices_expired",
        "leftovers_dropped",
        "amount_moved",
    ]
    return combined.agg(*[F.max(c).alias(c) for c in columns])


def purge_plan(archived_clients: DataFrame, archived_invoices: DataFrame, as_of: str | _dt.date, years: int = schemas.TOTAL_YEARS) -> tuple[DataFrame, DataFrame]:
    """The archived invoices and clients whose total retention has ended.

    Invoices dated before ``as_of`` minus ``years`` go. A client goes when
    the latest of its archived invoices (matched by exact pseudonym) is
    before the cutoff, or, having none, when the UTC date of its
    ``archived_at`` is; a client with neither stays. A purged client's
    invoices are all older than the cutoff, so none is left without it.
    """
    cutoff = years_before(F.lit(as_date(as_of)), years)
    invoices = archived_invoices.where(F.col("invoice_date") < cutoff)
    latest = archived_invoices.groupBy("anon_id").agg(F.max("invoice_date").alias("_latest"))
    clients = archived_clients.join(latest, "anon_id", "left").where(
        F.when(F.col("_latest").isNotNull(), F.col("_latest") < cutoff).otherwise(
            F.coalesce(utc_date(F.col("archived_at")) < cutoff, F.lit(False))
        )
    ).select("client_id", "anon_id", "archived_at")
    return clients, invoices


def purge_invoices(
    spark: SparkSession, archived_invoices: DataFrame, folders: list[str], as_of: str | _dt.date, base: str, years: int
) -> list[str]:
    """The folders of the archived invoices a purge leaves, one or more per invoice year.

    Of ``folders``, those of later years stay as they are and those of earlier years are
    left out unread. Only the cutoff's year, and rows not yet laid out by year, are
    written to ``base``; without ``folders`` that is all of ``archived_invoices``.
    """
    last_year = as_date(as_of).year - years
    kept, mixed = [], []
    for folder in folders:
        name, _, year = folder.rstrip("/").rpartition("/")[2].partition("=")
        if name != INVOICE_YEAR or year == str(last_year):
            mixed.append(folder)
        elif not year.isdigit() or int(year) > last_year:  # undated rows never end
            kept.append(folder)
    if folders and not mixed:
        return kept
    if folders:
        archived_invoices = spark.read.schema(schemas.ARCHIVED_INVOICES).parquet(*mixed)
    ended = F.coalesce(F.col("invoice_date") < years_before(F.lit(as_date(as_of)), years), F.lit(False))
    # Rebalancing keeps files few and splits the years that are too large for one task.
    left = archived_invoices.where(~ended).withColumn(INVOICE_YEAR, F.year("invoice_date")).hint("rebalance", INVOICE_YEAR)
    stored = store.store_once(spark, left, f"{base}/archived_invoices", (INVOICE_YEAR,))
    written = [f"{stored}/{name}" for name in store.list_children(spark, stored) if name.startswith(INVOICE_YEAR)]
    return kept + written or [stored]


def purge_archive(
    spark: SparkSession, state: State, as_of: str | _dt.date, out_dir: str, years: int = schemas.TOTAL_YEARS,
    source: str | None = None,
) -> tuple[State, DataFrame]:
    """Opt-in end of total retention; never part of the daily run.

    Commits both remaining archive tables at ``out_dir`` and returns the new
    state and the purged rows, ``table_name, row_id, anon_id``, read from the
    given state: no purged row is in ``out_dir``. With ``source``, the location
    ``state`` was read from, the live tables are referenced, not copied, and so are
    the archived invoices of later years once a purge has laid them out by year.
    """
    clients, invoices = purge_plan(state.archived_clients, state.archived_invoices, as_of, years)
    base = out_dir.rstrip("/")
    store.claim(spark, base, f"purge at {as_date(as_of)} after {years} years")
    tables = {
        "archived_clients": state.archived_clients.join(clients.select("client_id"), "client_id", "left_anti"),
    }
    shared = unchanged_paths(spark, source, {*tables, "archived_invoices"}) if source else {}
    if source is None:
        tables |= {"live_clients": state.live_clients, "live_invoices": state.live_invoices}
    folders = table_paths(spark, source, "archived_invoices") if source else []
    shared["archived_invoices"] = purge_invoices(spark, state.archived_invoices, folders, as_of, base, years)
    write_state(spark, base, tables, extra_paths=shared)
    purged = clients.select(
        F.lit("archived_clients").alias("table_name"), F.col("client_id").alias("row_id"), "anon_id"
    ).unionByName(
        invoices.select(F.lit("archived_invoices").alias("table_name"), F.col("invoice_id").alias("row_id"), "anon_id")
    )
    return read_state(spark, base), purged


def _days(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=n) for n in range((last - first).days + 1)]


def replay_daily_stepwise(
    spark: SparkSession,
    state: State,
    first: str | _dt.date,
    last: str | _dt.date,
    root: str,
    policy: Policy = Policy(),
) -> State:
    """Run the daily job on every day from ``first`` to ``last``, each on the last one's output.

    Every day rewrites all four tables to ``root/day=<d>``; a stopped replay
    started again on the same ``root`` skips committed days. Simple, but its
    cost grows with days times table size: ``schedule.replay_daily`` gives the
    same tables from one pass.
    """
    base = root.rstrip("/")
    current = state
    committed = None
    for day in _days(as_date(first), as_date(last)):
        day_dir = f"{base}/day={day.isoformat()}"
        if store.read_manifest(spark, day_dir) is not None:
            committed = day_dir
            continue
        if committed is not None:
            current = read_state(spark, committed)
            committed = None
        current = retain(spark, current, day, day_dir, policy)
    if committed is not None:
        current = read_state(spark, committed)
    return current


def client_tier_status(state: State, as_of: str | _dt.date, years: int = schemas.INACTIVE_YEARS) -> DataFrame:
    """Where each known client stands at ``as_of``: active, inactive or archived."""
    live = last_activity(state.live_clients, state.live_invoices).select(
        "client_id",
        F.col("last_invoice_date").alias("last_live_invoice"),
        is_inactive("last_invoice_date", as_of, years).alias("_inactive"),
        F.lit(True).alias("_live"),
    )
    latest = state.archived_invoices.groupBy("anon_id").agg(F.max("invoice_date").alias("last_archived_invoice"))
    archived = (
        state.archived_clients.select("client_id", "anon_id")
        .join(latest, "anon_id", "left")
        .withColumn("_archived", F.lit(True))
    )
    both = live.join(archived, "client_id", "full_outer")
    in_live = F.coalesce(F.col("_live"), F.lit(False))
    return both.select(
        "client_id",
        in_live.alias("in_live"),
        F.coalesce(F.col("_archived"), F.lit(False)).alias("in_archive"),
        "anon_id",
        "last_live_invoice",
        "last_archived_invoice",
        F.when(in_live & F.col("_inactive"), "inactive").when(in_live, "active").otherwise("archived").alias("status"),
    )


def run_history(archived_clients: DataFrame, archived_invoices: DataFrame) -> DataFrame:
    """Per UTC run day of ``archived_at``: clients, invoices and money archived."""
    clients = archived_clients.groupBy(utc_date(F.col("archived_at")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("clients")
    )
    invoices = archived_invoices.groupBy(utc_date(F.col("archived_at")).alias("run_date")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").cast(schemas.MONEY_SUM).alias("amount")
    )
    return clients.join(invoices, clients.run_date.eqNullSafe(invoices.run_date), "full_outer").select(
        F.coalesce(clients.run_date, invoices.run_date).alias("run_date"),
        F.coalesce("clients", F.lit(0)).cast("long").alias("clients"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
        F.coalesce("amount", F.lit(0)).cast(schemas.MONEY_SUM).alias("amount"),
    )


def upcoming_archival(
    clients: DataFrame, invoices: DataFrame, as_of: str | _dt.date, days: int = 30, policy: Policy = Policy()
) -> DataFrame:
    """Per coming day: clients lapsing and invoices turning old, assuming no new invoice.

    One row for each day from ``as_of`` + 1 to ``as_of`` + ``days``, zeros
    included. The calendar is generated from the two bounds, and the counts
    are grouped by their computed day and joined to it. Of the old invoices only
    those dated around the same days ``invoice_years`` earlier are read.
    """
    start = as_date(as_of)
    spark = clients.sparkSession
    calendar = spark.range(1, days + 1).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date"))
    lapsing = (
        lapse_dates(clients, invoices, as_of, policy.inactive_years)
        .groupBy(F.col("lapse_date").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("clients_lapsing"))
    )
    # Short months move the day an invoice turns old by up to four days.
    first, last = (years_before(F.date_add(F.lit(start), n), policy.invoice_years) for n in (-4, days))
    expiring = (
        distinct_invoices(invoices.where(F.col("invoice_date").between(first, last)))
        .groupBy(first_day_older_than(F.col("invoice_date"), 12 * policy.invoice_years).alias("run_date"))
        .agg(F.count(F.lit(1)).alias("invoices_expiring"))
    )
    return (
        calendar.join(lapsing, "run_date", "left")
        .join(expiring, "run_date", "left")
        .select(
            "run_date",
            F.coalesce("clients_lapsing", F.lit(0)).cast("long").alias("clients_lapsing"),
            F.coalesce("invoices_expiring", F.lit(0)).cast("long").alias("invoices_expiring"),
        )
    )


def rule_counts(state: State, as_of: str | _dt.date, policy: Policy = Policy()) -> DataFrame:
    """One row counting what the retention rules at ``as_of`` would do to ``state``.

    ``clients, invoices`` (distinct live rows), ``lapsed_clients`` (inactive
    with a dated invoice), ``never_invoiced`` (inactive without one),
    ``invoices_inactive``, ``invoices_expired``, ``expired_owners``,
    ``invoices_live_after`` and ``total_revenue`` (exact sum of the live
    amounts). Nothing is written.
    """
    activity, _, planned = retention_changes(state, as_of, policy)
    client_counts = activity.agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("inactive") & F.col("last_invoice_date").isNotNull(), 1)).alias("lapsed_clients"),
        F.count(F.when(F.col("inactive") & F.col("last_invoice_date").isNull(), 1)).alias("never_invoiced"),
    )
    invoice_counts = planned.agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("fate") == "inactive", 1)).alias("invoices_inactive"),
        F.count(F.when(F.col("fate") == "expired", 1)).alias("invoices_expired"),
        F.count_distinct(F.when(F.col("fate") == "expired", F.col("client_id"))).alias("expired_owners"),
        F.count(F.when(F.col("fate") == "live", 1)).alias("invoices_live_after"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.MONEY_SUM).alias("total_revenue"),
    )
    columns = [
        "clients",
        "invoices",
        "lapsed_clients",
        "never_invoiced",
        "invoices_inactive",
        "invoices_expired",
        "expired_owners",
        "invoices_live_after",
        "total_revenue",
    ]
    combined = client_counts.unionByName(invoice_counts, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in columns])


def purge_preview(archived_clients: DataFrame, archived_invoices: DataFrame, as_of: str | _dt.date, years: int = schemas.TOTAL_YEARS) -> DataFrame:
    """What the purge at ``as_of`` would delete, per year, without writing.

    ``year, invoices, amount, clients``: the archived invoices dated that
    year and their money, and the archived clients whose latest archived
    invoice (or, without one, whose archive day) falls in that year.
    """
    clients, invoices = purge_plan(archived_clients, archived_invoices, as_of, years)
    latest = archived_invoices.groupBy("anon_id").agg(F.max("invoice_date").alias("_latest"))
    client_years = clients.join(latest, "anon_id", "left").select(
        F.date_format(F.coalesce("_latest", utc_date(F.col("archived_at"))), "yyyy").alias("year"),
        F.lit(1).alias("_client"),
    )
    invoice_years = invoices.select(F.date_format("invoice_date", "yyyy").alias("year"), "amount")
    both = invoice_years.select("year", "amount", F.lit(None).cast("int").alias("_client")).unionByName(
        client_years.select("year", F.lit(None).cast(schemas.MONEY).alias("amount"), "_client")
    )
    return both.groupBy("year").agg(
        F.count("amount").alias("invoices"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(schemas.MONEY_SUM).alias("amount"),
        F.count("_client").alias("clients"),
    )
