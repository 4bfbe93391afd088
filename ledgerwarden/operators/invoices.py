"""Invoice sets: collapsing landed repeats, month filters and the union of tiers.

A landed live invoice table may hold the same row more than once (repeated
deliveries); rows with equal ``invoice_id`` are copies. A stopped retention
run may also have left an invoice in both tiers; the archived copy is the
one that counts. Collapsing by ``invoice_id`` first hash-partitions the live
rows on that key, and the anti-join with the archive reuses that
partitioning, so only the archive's id column is shuffled for it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwarden.functions import periods
from ledgerwarden.functions.dates import as_date, years_before

def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """One row per landed invoice: repeated deliveries collapse to one."""
    return invoices.dropDuplicates(["invoice_id"])


def in_period(invoices: DataFrame, period: periods.Period) -> DataFrame:
    """Rows dated from the period's first to its last day, both included."""
    return invoices.where(F.col("invoice_date").between(F.lit(period.first), F.lit(period.last)))


def in_month_range(invoices: DataFrame, start: str, end: str) -> DataFrame:
    """Rows from the first day of ``start`` to the last day of ``end`` ('YYYY-MM').

    A reversed range keeps nothing; a wrong shape or month raises ValueError.
    """
    return in_period(invoices, periods.month_range(start, end))


def in_month(invoices: DataFrame, period: str) -> DataFrame:
    """Rows of one month given as 'YYYYMM'."""
    return in_period(invoices, periods.single_month(period))


def in_previous_month(invoices: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Rows of the calendar month before the month of ``as_of``."""
    return in_period(invoices, periods.previous_month(as_of))


def live_not_archived(live_invoices: DataFrame, archived_invoices: DataFrame) -> DataFrame:
    """Distinct live invoices whose id is not already in the archive."""
    return distinct_invoices(live_invoices).join(
        archived_invoices.select("invoice_id"), "invoice_id", "left_anti"
    )


def ids_in_range_of(archived_invoices: DataFrame, live: DataFrame) -> DataFrame:
    """Archived ids within the smallest and largest id of ``live``.

    Only those can cancel a live invoice of ``live``. The bounds are two
    numbers from a filtered scan; as literals they reach the archive's scan,
    whose Parquet statistics then skip the row groups outside them.
    """
    low, high = live.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    ids = archived_invoices.select("invoice_id")
    if low is None:
        return ids.where(F.lit(False))
    return ids.where(F.col("invoice_id").between(F.lit(low), F.lit(high)))


def all_invoices(
    live_invoices: DataFrame,
    archived_invoices: DataFrame,
    period: periods.Period | None = None,
) -> DataFrame:
    """Every invoice of both tiers once, tagged with its tier.

    Columns: invoice_id, tier ('live' or 'archived'), invoice_date, amount.
    Distinct invoices with equal date and amount stay separate rows. With a
    period, both tiers are filtered at their scans; the anti-join uses every
    archived id in the id range of the period's live invoices, whatever the
    archived copy's date, so a live copy whose archived twin is dated outside
    the period does not come back.
    """
    live = live_invoices.select("invoice_id", "invoice_date", "amount")
    archived = archived_invoices.select("invoice_id", "invoice_date", "amount")
    archived_ids = archived_invoices
    if period is not None:
        live = in_period(live, period)
        archived = in_period(archived, period)
        archived_ids = ids_in_range_of(archived_invoices, live)
    live = live_not_archived(live, archived_ids).select(
        "invoice_id", F.lit("live").alias("tier"), "invoice_date", "amount"
    )
    archived = archived.select("invoice_id", F.lit("archived").alias("tier"), "invoice_date", "amount")
    return live.unionByName(archived)


def countable_invoices(
    live_invoices: DataFrame,
    archived_invoices: DataFrame,
    period: periods.Period | None = None,
) -> DataFrame:
    """The invoices revenue is summed over: both tiers, each once, dated and priced."""
    return all_invoices(live_invoices, archived_invoices, period).where(
        F.col("amount").isNotNull() & F.col("invoice_date").isNotNull()
    )


def expired_invoices(invoices: DataFrame, as_of: str | _dt.date, years: int = 10) -> DataFrame:
    """Distinct live invoices dated strictly before ``as_of`` minus ``years``.

    The owner's activity does not matter; undated rows never qualify.
    """
    cutoff = years_before(F.lit(as_date(as_of)), years)
    return (
        distinct_invoices(invoices.where(F.col("invoice_date") < cutoff))
        .select("invoice_id", "client_id", "amount", "invoice_date")
    )


def invoices_of(invoices: DataFrame, client_ids: DataFrame) -> DataFrame:
    """Every distinct invoice of the given clients, whatever its age."""
    return distinct_invoices(invoices).join(client_ids.select("client_id"), "client_id", "left_semi")


def delete_invoices(invoices: DataFrame, invoice_ids: DataFrame) -> DataFrame:
    """The distinct invoices left once ``invoice_ids`` are removed; owners stay."""
    return distinct_invoices(invoices).join(invoice_ids.select("invoice_id"), "invoice_id", "left_anti")


def delete_clients(clients: DataFrame, invoices: DataFrame, client_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove clients and, as the live tier's foreign key cascades, all their invoices."""
    ids = client_ids.select("client_id")
    return (
        clients.join(ids, "client_id", "left_anti"),
        distinct_invoices(invoices).join(ids, "client_id", "left_anti"),
    )
