"""Client activity: last invoice, inactivity and coming lapses.

The latest invoice date per client is aggregated before it is joined to
the clients (one partial aggregate per map task, so a very large account
costs no more shuffle than a small one), and only then compared with the
cutoff.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwarden.functions.dates import as_date, first_day_older_than, years_before


def last_invoice_dates(invoices: DataFrame) -> DataFrame:
    """``client_id, last_invoice_date`` over dated invoices with an owner."""
    return (
        invoices.where(F.col("client_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("client_id")
        .agg(F.max("invoice_date").alias("last_invoice_date"))
    )


def with_new_invoices(activity: DataFrame, added: DataFrame) -> DataFrame:
    """Stored ``client_id, last_invoice_date`` rows brought up to date with ``added`` invoices alone."""
    return last_invoice_dates(activity.select("client_id", F.col("last_invoice_date").alias("invoice_date")).unionByName(
        added.select("client_id", "invoice_date")
    ))


def last_activity(clients: DataFrame, invoices: DataFrame) -> DataFrame:
    """Latest live invoice date of every live client; NULL when it has none.

    Future-dated invoices count. Invoices of unknown clients give no row.
    """
    return clients.select("client_id").join(last_invoice_dates(invoices), "client_id", "left")


def is_inactive(last_invoice_date, as_of: str | _dt.date, years: int = 3):
    """No invoice on or after ``as_of`` minus ``years``, or none at all."""
    cutoff = years_before(F.lit(as_date(as_of)), years)
    return F.col(last_invoice_date).isNull() | (F.col(last_invoice_date) < cutoff)


def inactive_clients(clients: DataFrame, invoices: DataFrame, as_of: str | _dt.date, years: int = 3) -> DataFrame:
    """Live clients with no live invoice in the last ``years`` years, or none.

    A client whose latest invoice falls exactly on the cutoff stays active.
    Clients without invoices are listed however recently they signed up:
    the sign-up time is deliberately not read.
    """
    return last_activity(clients, invoices).where(is_inactive("last_invoice_date", as_of, years))


def lapse_dates(clients: DataFrame, invoices: DataFrame, as_of: str | _dt.date, years: int = 3) -> DataFrame:
    """For clients active at ``as_of``: the first day they would be inactive.

    ``lapse_date`` is the earliest day ``d`` after ``as_of`` with the last
    invoice strictly before ``d`` minus ``years``, assuming no new invoice.
    Older invoices keep nobody active, so they are not read.
    """
    recent = invoices.where(F.col("invoice_date") >= years_before(F.lit(as_date(as_of)), years))
    return (
        last_activity(clients, recent)
        .where(~is_inactive("last_invoice_date", as_of, years))
        .withColumn("lapse_date", first_day_older_than(F.col("last_invoice_date"), 12 * years))
    )


def clients_lapsing_within(
    clients: DataFrame, invoices: DataFrame, as_of: str | _dt.date, days: int = 30, years: int = 3
) -> DataFrame:
    """Active clients who become inactive within ``days`` days unless they buy."""
    horizon = F.date_add(F.lit(as_date(as_of)), days)
    return (
        lapse_dates(clients, invoices, as_of, years)
        .where(F.col("lapse_date") <= horizon)
        .select("client_id", "last_invoice_date", "lapse_date")
    )
