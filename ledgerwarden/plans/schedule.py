"""The daily schedule over a span of days, planned in one pass.

A day takes in the order messages that have arrived, runs retention, and on
the first of a month writes the report of the month before; each day works on
the tables the day before left. Running the days one by one would rewrite
every table each day. But a row's whole fate follows from a few dates:

* a client leaves on the first day without an invoice in the last three
  years. Its orders are a timeline: each accepted one moves that day, and the first
  that arrives after it is refused, with all later ones;
* an invoice enters on the day its message is judged, and leaves with its
  client or when it is ten years old, whichever comes first.

So every row is stored once, in a folder named after the day it enters and the
day it leaves, and the tables of a day are a manifest that lists the folders
holding its rows. Manifests are committed in the order of the days; a stopped
schedule started again on the same folder reuses what is stored and goes on at the
first day without one. Only old invoices are looked up by their client, as
newer ones cannot leave; orders are reduced to one row per client and day first.

Of a client that leaves within the span only the id is stored, also for the
days before: the history of a tier must not keep the personal data it removed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions import periods
from ledgerwarden.functions.dates import as_date, first_day_older_than, utc_date, utc_midnight, years_before
from ledgerwarden.functions.text import random_uuid
from ledgerwarden.operators.activity import last_activity, last_invoice_dates
from ledgerwarden.operators.invoices import distinct_invoices, ids_in_range_of, in_period
from ledgerwarden.plans import intake, reports
from ledgerwarden.plans.retention import Policy
from ledgerwarden.schemas import State
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, read_table, table_paths

SPAN = ("entered_on", "left_on")
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def days_of(first: _dt.date, last: _dt.date) -> list[_dt.date]:
    return [first + _dt.timedelta(days=n) for n in range((last - first).days + 1)]


def judged_messages(feed: DataFrame, live_clients: DataFrame, first: _dt.date, last: _dt.date, handled: DataFrame | None) -> DataFrame:
    """The messages judged from ``first`` to ``last``, screened, with the day ``judged_on``.

    A message is judged on the first run day that starts after its earliest delivery.
    """
    messages = intake.earliest_deliveries(feed)
    if handled is not None:
        messages = messages.join(handled.select("intake_id"), "intake_id", "left_anti")
    day = F.greatest(F.lit(first), F.date_add(utc_date(F.col("received_at")), 1))
    return intake.screen(messages.where(day <= F.lit(last)), live_clients).withColumn("judged_on", day)


def departures(state: State, leftovers: DataFrame, first: _dt.date, last: _dt.date, policy: Policy, orders: DataFrame | None = None) -> DataFrame:
    """``client_id, left_on``: the live clients that leave by ``last``, and when.

    ``leftovers`` are the live invoices already archived: the first run still
    counts them, then drops them. ``orders`` (``client_id, judged_on, invoice_date``)
    are the valid orders of live clients.
    """
    if policy.inactive_years is None:
        return state.live_clients.select("client_id", F.lit(None).cast("date").alias("left_on")).where(F.lit(False))
    months = 12 * policy.inactive_years
    touched = leftovers.where("client_id is not null").select("client_id").distinct()
    others = state.live_invoices.join(touched, "client_id", "left_semi").join(leftovers.select("invoice_id"), "invoice_id", "left_anti")
    kept = touched.join(last_invoice_dates(others), "client_id", "left").select("client_id", F.lit(True).alias("_touched"), F.col("last_invoice_date").alias("_kept"))
    second = F.date_add(F.lit(first), 1)
    later = F.when(F.col("_touched"), F.col("_kept")).otherwise(F.col("last_invoice_date"))
    own = (
        F.when(F.col("last_invoice_date").isNull() | (F.col("last_invoice_date") < F.add_months(F.lit(first), -months)), F.lit(first))
        .when(later.isNull(), second)
        .otherwise(F.greatest(first_day_older_than(later, months), second))
    )
    clients = last_activity(state.live_clients, state.live_invoices).join(kept, "client_id", "left").select("client_id", own.alias("own"))
    if orders is None:
        return clients.select("client_id", F.col("own").alias("left_on")).where(F.col("left_on") <= F.lit(last))
    arrivals = orders.groupBy("client_id", "judged_on").agg(first_day_older_than(F.max("invoice_date"), months).alias("until"))
    earlier = Window.partitionBy("client_id").orderBy("judged_on").rowsBetween(Window.unboundedPreceding, -1)
    timeline = clients.join(arrivals, "client_id").withColumn("before", F.greatest("own", F.max("until").over(earlier)))
    gone = F.min(F.when(F.col("judged_on") > F.col("before"), F.col("before")))
    moved = timeline.groupBy("client_id").agg(F.coalesce(gone, F.greatest(F.max("own"), F.max("until"))).alias("moved"))
    day = F.coalesce("moved", "own")
    return clients.join(moved, "client_id", "left").select("client_id", day.alias("left_on")).where(F.col("left_on") <= F.lit(last))


def changing_invoices(
    state: State, leftovers: DataFrame, gone: DataFrame, first: _dt.date, last: _dt.date, policy: Policy, accepted: DataFrame | None = None
) -> DataFrame:
    """The live invoices that enter or leave by ``last``, with both days and whether they move to the archive."""
    years = policy.invoice_years if policy.inactive_years is None else policy.inactive_years
    old = F.col("invoice_date").isNull() | (F.col("invoice_date") < years_before(F.lit(last), years))
    columns = state.live_invoices.columns
    rows = distinct_invoices(state.live_invoices.where(old)).join(leftovers.select("invoice_id"), "invoice_id", "left_anti")
    rows = rows.select(*columns, F.lit(None).cast("date").alias("entered_on"))
    if accepted is not None:
        rows = rows.unionByName(accepted.select(*columns, F.col("judged_on").alias("entered_on")))
    rows = rows.join(gone.withColumnRenamed("left_on", "_gone"), "client_id", "left")
    complete = F.col("client_id").isNotNull() & F.col("amount").isNotNull() & F.col("invoice_date").isNotNull()
    left = F.col("_gone")
    if policy.invoice_years is not None:
        ripe = F.greatest(first_day_older_than(F.col("invoice_date"), 12 * policy.invoice_years), F.coalesce("entered_on", F.lit(first)))
        left = F.least(left, F.when(complete & (ripe <= F.lit(last)), ripe))
    rows = rows.withColumn("left_on", left).withColumn("archived", complete & F.col("left_on").isNotNull()).drop("_gone")
    dropped = leftovers.select(*columns, F.lit(None).cast("date").alias("entered_on"), F.lit(first).alias("left_on"), F.lit(False).alias("archived"))
    return rows.where("entered_on is not null or left_on is not null").unionByName(dropped)


def _store_by_day(spark: SparkSession, rows: DataFrame, base: str) -> str:
    """Store rows in one folder per pair of days; a day with very many rows gets several files."""
    for name in SPAN:
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast("date"))
    return store.store_once(spark, rows.hint("rebalance", *map(F.col, SPAN)), base, SPAN)


def _folders(spark: SparkSession, path: str) -> Iterator[tuple[str, str, str]]:
    """``entered_on``, ``left_on`` and location of each folder written by :func:`_store_by_day`."""
    for entered in store.list_children(spark, path):
        if entered.startswith("entered_on="):
            for left in store.list_children(spark, f"{path}/{entered}"):
                yield entered.split("=")[1], left.split("=")[1], f"{path}/{entered}/{left}"


def run_days(
    spark: SparkSession,
    state: State,
    first: str | _dt.date,
    last: str | _dt.date,
    root: str,
    policy: Policy = Policy(),
    feed: DataFrame | None = None,
    source: str | None = None,
) -> None:
    """Run the schedule from ``first`` to ``last`` and commit the tables of each day to ``root/day=<d>``.

    Without a ``feed`` of order messages this is daily retention alone. With one, each day's tables
    hold the intake ledgers too, and the reports are written to ``root/reports``. ``source`` is the location of
    ``state``, whose ledgers tell the messages that earlier jobs handled.
    """
    base, first, last = root.rstrip("/"), as_date(first), as_date(last)
    what = "the schedule" if feed is not None else "daily retention"
    store.claim(spark, base, f"{what} from {first} to {last} with {policy}")
    days = [day for day in days_of(first, last) if store.read_manifest(spark, f"{base}/day={day}") is None]
    if days:
        tables = _store_tables(spark, state, first, last, base, policy, feed, source)
    for day in days:
        manifest = {
            name: [*always, *(path for entered, left, path in spans if (entered == NO_DAY or entered <= str(day)) and left > str(day))]
            for name, (always, spans) in tables.items()
        }
        store.write_manifest(spark, f"{base}/day={day}", manifest)
    if feed is not None:
        _write_reports(spark, base, [day for day in days_of(first, last) if day.day == 1])


def _store_tables(spark, state, first, last, base, policy, feed, source) -> dict[str, tuple[list[str], list[tuple[str, str, str]]]]:
    """Store every row once; per table, the folders that hold rows of all days, and those of some."""
    read = spark.read.parquet

    def once(name: str, rows: DataFrame) -> DataFrame:
        return read(store.store_once(spark, rows, f"{base}/_work/{name}"))

    ids = ids_in_range_of(state.archived_invoices, state.live_invoices)
    leftovers = once("leftovers", distinct_invoices(state.live_invoices).join(ids, "invoice_id", "left_semi").select(*state.live_invoices.columns))
    changing, orders, accepted = {}, None, None
    ledgers = {name: table_paths(spark, source, name) for name in ("intake_accepted", "intake_quarantine")} if source and store.read_manifest(spark, source) else {}
    if feed is not None:
        paths = [path for folders in ledgers.values() for path in folders]
        handled = spark.read.schema("intake_id bigint").parquet(*paths) if paths else None
        screened = once("screened", judged_messages(feed, state.live_clients, first, last, handled))
        orders = screened.where("reason is null")
    gone = once("departures", departures(state, leftovers, first, last, policy, orders))
    if feed is not None:
        # The owner is the first thing checked, so a client that has left by then decides the reason.
        late = F.col("left_on") < F.col("judged_on")
        judged = screened.join(gone, "client_id", "left").withColumn("reason", F.when(late, "client").otherwise(F.col("reason"))).drop("left_on")
        staged = store.store_once(spark, intake.numbered_places(judged.where("reason is null").drop("reason")), f"{base}/_work/staged")
        after = intake.highest_invoice_id(spark, state.live_invoices, state.archived_invoices)
        accepted = once("accepted", intake.with_new_ids(spark, staged, after))
        changing["intake_accepted"] = accepted.withColumn("entered_on", F.col("judged_on"))
        changing["intake_quarantine"] = judged.where("reason is not null").withColumn("entered_on", F.col("judged_on"))
    changing["live_invoices"] = changing_invoices(state, leftovers, gone, first, last, policy, accepted)
    invoices = read(_store_by_day(spark, changing.pop("live_invoices"), f"{base}/live_invoices/changing"))
    moved = invoices.where("archived")
    existing = state.archived_clients.select("client_id", F.col("anon_id").alias("_anon"), F.col("archived_at").alias("_at"))
    days = gone.unionByName(moved.select("client_id", "left_on")).groupBy("client_id").agg(F.min("left_on").alias("entered_on"))
    is_new = F.col("_anon").isNull()
    subjects = once(
        "subjects",
        days.join(existing, "client_id", "left").select(
            "client_id",
            "entered_on",
            F.when(is_new, random_uuid()).otherwise(F.col("_anon")).alias("anon_id"),
            F.when(is_new, utc_midnight(F.col("entered_on"))).otherwise(F.col("_at")).alias("archived_at"),
            is_new.alias("is_new"),
        ),
    )
    changing["archived_clients"] = subjects.where("is_new").drop("is_new")
    changing["archived_invoices"] = moved.join(subjects.select("client_id", "anon_id"), "client_id").select(
        "invoice_id", "anon_id", "amount", "invoice_date", utc_midnight(F.col("left_on")).alias("archived_at"), F.col("left_on").alias("entered_on")
    )
    changing["live_clients"] = gone
    found = {name: _store_by_day(spark, rows, f"{base}/{name}/changing") for name, rows in changing.items()}
    found["live_invoices"] = store.committed_attempt(spark, f"{base}/live_invoices/changing")
    same = {
        "live_clients": state.live_clients.join(gone, "client_id", "left_anti"),
        "live_invoices": distinct_invoices(state.live_invoices).join(invoices.where("entered_on is null").select("invoice_id"), "invoice_id", "left_anti"),
        "archived_clients": state.archived_clients,
        "archived_invoices": state.archived_invoices,
    }
    always = ledgers | {name: [store.store_once(spark, rows, f"{base}/{name}/same")] for name, rows in same.items()}
    return {name: (always.get(name, []), list(_folders(spark, found[name])) if name in found else []) for name in {**always, **found}}


def _write_reports(spark: SparkSession, base: str, due: list[_dt.date]) -> None:
    """The reports that are due on the given days, unless they are there.

    Most live invoices are the same on every day. Those dated in a reported month are
    stored once, so that a long span does not read the whole tier again for each report.
    """
    if all(store.exists(spark, f"{base}/reports/{periods.previous_month(day).file_name()}") for day in due):
        return
    same = store.committed_attempt(spark, f"{base}/live_invoices/same")
    reported = periods.Period(periods.previous_month(due[0]).first, periods.previous_month(due[-1]).last)
    rows = in_period(read_table(spark, base, "live_invoices", {"live_invoices": [same]}), reported)
    dated = store.store_once(spark, rows, f"{base}/_work/reported")
    for day in due:
        tables = store.read_manifest(spark, f"{base}/day={day}")
        tables["live_invoices"] = [dated if path == same else path for path in tables["live_invoices"]]
        _write_month(spark, base, day, *(read_table(spark, base, name, tables) for name in ("live_invoices", "archived_invoices")))


def _write_month(spark: SparkSession, base: str, day: _dt.date, live_invoices: DataFrame, archived_invoices: DataFrame) -> None:
    """The report that is due on ``day``, from that day's invoices, unless it is there."""
    period = periods.previous_month(day)
    if store.exists(spark, f"{base}/reports/{period.file_name()}"):
        return
    revenue = reports.revenue_for_period(live_invoices, archived_invoices, period)
    stored = spark.read.parquet(store.store_once(spark, revenue, f"{base}/_work/revenue/day={day}"))
    reports.write_report(spark, reports.render_report(spark, stored, period, day), f"{base}/reports", period)


def replay_daily(
    spark: SparkSession, state: State, first: str | _dt.date, last: str | _dt.date, root: str, policy: Policy = Policy()
) -> State:
    """The tables after daily retention on every day from ``first`` to ``last``; each day stays readable."""
    if as_date(first) > as_date(last):
        return state
    run_days(spark, state, first, last, root, policy)
    return read_state(spark, f"{root.rstrip('/')}/day={as_date(last)}")


def last_run_day(state: State) -> _dt.date | None:
    """The latest UTC day of a recorded ``archived_at`` in the archive."""
    days = [table.select(utc_date(F.col("archived_at")).alias("day")) for table in (state.archived_clients, state.archived_invoices)]
    return days[0].unionByName(days[1]).agg(F.max("day")).first()[0]


def catch_up(spark: SparkSession, state: State, today: str | _dt.date, root: str, policy: Policy = Policy()) -> State:
    """Run every day missed since the last recorded run, through ``today``; without any, nothing changes."""
    recorded = last_run_day(state)
    first = recorded + _dt.timedelta(days=1) if recorded is not None else as_date(today)
    return replay_daily(spark, state, first, today, root, policy)


def tier_history(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, row_id, entered_on, left_on`` of every row held before, during or after the days run at ``root``."""
    parts = []
    for name in schemas.STATE_TABLES:
        same, changing = (store.committed_attempt(spark, f"{root.rstrip('/')}/{name}/{part}") for part in ("same", "changing"))
        key = F.col(schemas.PRIMARY_KEYS[name]).alias("row_id")
        no_day = F.lit(None).cast("date")
        schema = f"{schemas.PRIMARY_KEYS[name]} bigint, entered_on date, left_on date"
        parts.append(spark.read.parquet(same).select(F.lit(name).alias("table_name"), key, *(no_day.alias(day) for day in SPAN)))
        parts.append(spark.read.schema(schema).parquet(changing).select(F.lit(name).alias("table_name"), key, *SPAN))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def run_summary(spark: SparkSession, root: str, first: str | _dt.date, last: str | _dt.date) -> DataFrame:
    """One row per day of the schedule run at ``root``: what it took in, archived and reported."""
    base, first, last = root.rstrip("/"), as_date(first), as_date(last)

    def changes(name: str, day: str, count: str) -> DataFrame:
        path = store.committed_attempt(spark, f"{base}/{name}/changing")
        rows = spark.read.schema("entered_on date, left_on date").parquet(path)
        return rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("run_date")).agg(F.count("*").alias(count))

    days = spark.range((last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))
    counts = {
        "accepted": changes("intake_accepted", "entered_on", "accepted"),
        "refused": changes("intake_quarantine", "entered_on", "refused"),
        "clients_archived": changes("live_clients", "left_on", "clients_archived"),
        "invoices_archived": changes("archived_invoices", "entered_on", "invoices_archived"),
    }
    for counted in counts.values():
        days = days.join(counted, "run_date", "left")
    revenue = F.lit(None).cast(schemas.MONEY_SUM)
    for day in days_of(first, last):
        if day.day == 1:
            row = spark.read.parquet(store.committed_attempt(spark, f"{base}/_work/revenue/day={day}")).first()
            revenue = F.when(F.col("run_date") == F.lit(day), F.lit(row["revenue"] if row else 0).cast(schemas.MONEY_SUM)).otherwise(revenue)
    return days.select("run_date", *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts), revenue.alias("reported_revenue"))
