"""Intake of new invoices from the order feed.

The feed delivers typed text: amounts such as ``1 234,56`` and dates in ISO
or day/month/year form. A message may be delivered again, later or at the
same time; each ``intake_id`` counts once, as its earliest delivery. Each
message is screened in rule order - a live owner, then a valid amount, then
a real date - and either accepted, given a new invoice id above every id
ever used, and appended to the live tier, or quarantined with the first
rule it breaks. Handled ids are recorded so a rerun appends nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.functions.dates import month_start, month_text, utc_midnight, year_text
from ledgerwarden.functions.text import parse_amount, parse_invoice_date
from ledgerwarden.operators.activity import with_new_invoices
from ledgerwarden.schemas import MONEY_SUM
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_table, table_paths, write_state

CONTENT = ("client_id", "amount_text", "invoice_date_text")


def earliest_deliveries(intake: DataFrame) -> DataFrame:
    """One row per ``intake_id``: its earliest delivery.

    ``min`` over a struct led by ``received_at`` picks the earliest copy in
    a partial aggregate, so a message delivered many times costs one row
    per map task in the shuffle.
    """
    first = F.min(F.struct("received_at", *CONTENT)).alias("first")
    return intake.groupBy("intake_id").agg(first).select("intake_id", "first.*")


def screen(messages: DataFrame, live_clients: DataFrame) -> DataFrame:
    """Parse and check each message: ``amount``, ``invoice_date`` and ``reason``.

    reason is NULL for an accepted message, else 'client' (no owner, or one
    that is not a live client), 'amount' (not a valid amount below 100
    million) or 'date' (not a real date in either accepted form). The
    owners named in the messages are looked up in the client table as a
    set of distinct ids; a day's feed names few clients, so AQE broadcasts
    that set and the client table is scanned without a shuffle.
    """
    owners = messages.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    known = live_clients.select("client_id").join(owners, "client_id", "left_semi").select(
        "client_id", F.lit(True).alias("_known")
    )
    checked = messages.join(known, "client_id", "left")
    amount = parse_amount(F.col("amount_text"))
    day = parse_invoice_date(F.col("invoice_date_text"))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("client"))
        .when(amount.isNull(), F.lit("amount"))
        .when(day.isNull(), F.lit("date"))
    )
    return checked.select(
        "intake_id",
        "received_at",
        "client_id",
        "amount_text",
        "invoice_date_text",
        amount.alias("amount"),
        day.alias("invoice_date"),
        reason.alias("reason"),
    )


def highest_invoice_id(spark: SparkSession, live_invoices: DataFrame, archived_invoices: DataFrame) -> int:
    """The greatest invoice id used in either tier (0 when both are empty)."""
    ids = live_invoices.select("invoice_id").unionByName(archived_invoices.select("invoice_id"))
    value = ids.agg(F.max("invoice_id")).first()[0]
    return int(value) if value is not None else 0


def highest_used_ids(
    live_clients: DataFrame, live_invoices: DataFrame, archived_clients: DataFrame, archived_invoices: DataFrame
) -> DataFrame:
    """One row: ``max_client_id`` and ``max_invoice_id`` over both tiers."""
    clients = (
        live_clients.select("client_id")
        .unionByName(archived_clients.select("client_id"))
        .unionByName(live_invoices.select("client_id"))
        .agg(F.max("client_id").alias("max_client_id"))
    )
    invoices = (
        live_invoices.select("invoice_id")
        .unionByName(archived_invoices.select("invoice_id"))
        .agg(F.max("invoice_id").alias("max_invoice_id"))
    )
    return (
        clients.unionByName(invoices, allowMissingColumns=True)
        .agg(F.max("max_client_id").alias("max_client_id"), F.max("max_invoice_id").alias("max_invoice_id"))
    )


def numbered_places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_part`` and ``_pos``, their task and place in it, to be stored with them."""
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return rows.withColumn("_part", part).withColumn("_pos", position)


def with_new_ids(spark: SparkSession, stored_path: str, after: int) -> DataFrame:
    """Number stored rows ``after + 1``, ``after + 2``, ... with no gaps and no shuffle.

    The rows carry the place they were written at (``numbered_places``), so
    however later scans split the files, a row keeps its number. The
    offsets are broadcast: they hold one row per writing task.
    """
    rows = spark.read.parquet(stored_path)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).collect()
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((row["_part"], total))
        total += row["_rows"]
    offset_rows = spark.createDataFrame(offsets, "_part int, _offset long")
    return (
        rows.join(F.broadcast(offset_rows), "_part")
        .withColumn("invoice_id", F.lit(after + 1) + F.col("_offset") + F.col("_pos"))
        .drop("_part", "_pos", "_offset")
    )


def ingest(
    spark: SparkSession,
    tables: str,
    intake: DataFrame,
    live_clients: DataFrame,
    live_invoices: DataFrame,
    archived_invoices: DataFrame,
    out_dir: str,
    handled: DataFrame | None = None,
) -> str:
    """Accept, number and append the new invoices of ``intake``; return ``out_dir``.

    ``out_dir`` becomes a result set whose ``live_invoices`` are the tables'
    live invoices plus the accepted ones, with the ``intake_accepted`` and
    ``intake_quarantine`` ledgers extended. Stored client activity is updated from
    the accepted invoices alone. Ids already in a ledger
    (``handled``) are skipped - the ledger is read only within the range of
    the intake's message ids - and the numbered rows are stored once before
    anything else reads them, so restarting gives the same ids.
    """
    base = out_dir.rstrip("/")
    messages = earliest_deliveries(intake)
    if handled is not None:
        low, high = intake.agg(F.min("intake_id"), F.max("intake_id")).first()
        if low is not None:
            earlier = handled.select("intake_id").where(F.col("intake_id").between(F.lit(low), F.lit(high)))
            messages = messages.join(earlier, "intake_id", "left_anti")
    screened = screen(messages, live_clients)
    after = highest_invoice_id(spark, live_invoices, archived_invoices)
    staged = store.store_once(
        spark,
        numbered_places(
            screened.where(F.col("reason").isNull()).select(
                "intake_id", "client_id", "amount", "invoice_date", "received_at"
            )
        ),
        f"{base}/_work/staged",
    )
    accepted_path = store.store_once(spark, with_new_ids(spark, staged, after), f"{base}/_work/accepted")
    accepted = spark.read.parquet(accepted_path)
    refused = screened.where(F.col("reason").isNotNull()).select(
        "intake_id", "received_at", "client_id", "amount_text", "invoice_date_text", "reason"
    )
    changed = {
        "live_invoices": accepted.select("invoice_id", "amount", "invoice_date", "client_id"),
        "intake_accepted": accepted,
        "intake_quarantine": refused,
    }
    if "client_activity" in (store.read_manifest(spark, tables) or {}):
        changed["client_activity"] = with_new_invoices(read_table(spark, tables, "client_activity"), accepted)
    write_state(
        spark,
        base,
        changed,
        extra_paths={
            "live_clients": table_paths(spark, tables, "live_clients"),
            "live_invoices": table_paths(spark, tables, "live_invoices"),
            "archived_clients": table_paths(spark, tables, "archived_clients"),
            "archived_invoices": table_paths(spark, tables, "archived_invoices"),
            "intake_accepted": _ledger_paths(spark, tables, "intake_accepted"),
            "intake_quarantine": _ledger_paths(spark, tables, "intake_quarantine"),
        },
    )
    return base


def _ledger_paths(spark: SparkSession, tables: str, name: str) -> list[str]:
    manifest = store.read_manifest(spark, tables)
    return list(manifest.get(name, [])) if manifest else []


def redeliveries(intake: DataFrame) -> DataFrame:
    """Messages delivered more than once, and whether all copies are equal.

    Copies are equal when the smallest and largest content agree (nulls
    equal to nulls), so the check is one partial aggregate per id.
    """
    content = F.struct(*CONTENT)
    return (
        intake.groupBy("intake_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "intake_id", "deliveries", "first_at", "last_at", F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")
        )
    )


def late_invoices(accepted: DataFrame) -> DataFrame:
    """Per invoice month: accepted invoices received once its report was due.

    A message is late when it arrived on or after midnight UTC of the first
    day of the month after its invoice month.
    """
    due = utc_midnight(F.add_months(month_start(F.col("invoice_date")), 1))
    return (
        accepted.where(F.col("received_at") >= due)
        .groupBy(month_start(F.col("invoice_date")).alias("_month"))
        .agg(
            F.count(F.lit(1)).alias("late_invoices"),
            F.sum("amount").cast(MONEY_SUM).alias("late_amount"),
            F.min("received_at").alias("first_late_at"),
        )
        .select(
            year_text(F.col("_month")).alias("year"),
            month_text(F.col("_month")).alias("month"),
            "late_invoices",
            "late_amount",
            "first_late_at",
        )
    )
