"""Pseudonyms: random UUIDs that replace a client's identity in the archive.

A pseudonym is a random version-4 UUID, never derived from the client id or
any personal value: a hash of the id could be recomputed by anyone holding
the ids. Random values differ on every evaluation, so every job that uses
them stores them first and reads the stored copy back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.functions.text import random_uuid
from ledgerwarden.plans import retention
from ledgerwarden.schemas import State
from ledgerwarden.sources import store


def pseudonymise_clients(clients: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """``client_id, anon_id, archived_at``: one fresh pseudonym per client.

    Every personal column is dropped; ``archived_at`` is midnight UTC of
    ``as_of``.
    """
    return clients.select("client_id", random_uuid().alias("anon_id"), retention.as_of_timestamp(as_of).alias("archived_at"))


def stored_subjects(spark: SparkSession, state: State, as_of: str | _dt.date, out_dir: str, policy=retention.Policy()) -> DataFrame:
    """The subjects of a run at ``as_of`` with their pseudonyms, stored once under ``out_dir``."""
    activity = retention.client_activity(state, as_of, policy)
    subject_rows = retention.subjects(state, as_of, policy, activity)
    path = store.store_once(spark, retention.resolve_subjects(state, subject_rows, as_of), f"{out_dir.rstrip('/')}/subjects")
    return spark.read.parquet(path)


def resolve_anon_ids(spark: SparkSession, state: State, as_of: str | _dt.date, out_dir: str) -> DataFrame:
    """Get-or-create: the whole mapping, ``client_id, anon_id, archived_at, is_new``.

    Every existing archive row appears unchanged; each new subject appears
    once with a fresh UUID. The new rows are stored before they are returned.
    """
    subjects = stored_subjects(spark, state, as_of, out_dir)
    existing = state.archived_clients.select("client_id", "anon_id", "archived_at", F.lit(False).alias("is_new"))
    created = subjects.where("is_new").select("client_id", "anon_id", "archived_at", "is_new")
    return existing.unionByName(created)


def pseudonymise_invoices(spark: SparkSession, state: State, as_of: str | _dt.date, out_dir: str) -> DataFrame:
    """The invoices a run at ``as_of`` moves, as archive rows under their owner's UUID.

    ``invoice_id, client_id, anon_id, amount, invoice_date, archived_at``;
    ``client_id`` is kept for checking only. Ids already archived are left
    out; a moving invoice without a pseudonym raises an error.
    """
    policy = retention.Policy()
    subjects = stored_subjects(spark, state, as_of, out_dir, policy)
    classified = retention.classify_invoices(state, subjects, as_of, policy)
    return classified.where(F.col("fate").isin(*retention.MOVING)).select(
        "invoice_id",
        "client_id",
        "anon_id",
        "amount",
        "invoice_date",
        retention.as_of_timestamp(as_of).alias("archived_at"),
    )
