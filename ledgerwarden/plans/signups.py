"""Intake of new clients from the sign-up form.

A sign-up is accepted when it meets the client table's declared constraints
and its email, up to case and accents, belongs to no live client and to no
earlier sign-up in proper form. Accepted clients get an id above every client
id ever used; refused forms go to a quarantine with the reason. Every decision
is kept in a ledger without personal data, so no form is handled twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions.text import with_email_key
from ledgerwarden.plans.intake import highest_used_ids
from ledgerwarden.schemas import State
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_table, unchanged_paths, write_state

# ``signup_id, status`` of every sign-up: DuckDB SQL over the tables, used by the tests.
SIGNUP_STATUS_SQL = """WITH checked AS (
  SELECT *, strip_accents(lower(email)) AS email_key,
    CASE WHEN last_name IS NULL OR first_name IS NULL OR email IS NULL OR password_hash IS NULL THEN 'missing'
         WHEN length(last_name) > 100 OR length(first_name) > 100 OR length(email) > 255 OR length(password_hash) > 255
         THEN 'too_long' END AS broken
  FROM client_signups),
judged AS (
  SELECT signup_id, created_at, CASE
    WHEN broken IS NOT NULL THEN broken
    WHEN email_key IN (SELECT strip_accents(lower(email)) FROM live_clients WHERE email IS NOT NULL) THEN 'email_taken'
    WHEN signup_id > min(signup_id) FILTER (broken IS NULL) OVER (PARTITION BY email_key) THEN 'email_taken'
    ELSE 'accepted' END AS status
  FROM checked)
SELECT signup_id, status FROM judged
"""


def judge(signups: DataFrame, live_clients: DataFrame) -> DataFrame:
    """``signup_id, status, created_at``: the first rule a sign-up breaks, or 'accepted'.

    The first form of each email is found with a partial aggregate and joined
    back on its id, so an email sent very often never fills one task.
    """
    required = [F.col(c).isNull() for c in schemas.REQUIRED["live_clients"] if c != "client_id"]
    limits = [F.char_length(c) > limit for c, limit in schemas.MAX_LENGTH["live_clients"].items()]
    any_of = lambda tests: reduce(lambda a, b: a | b, tests)
    checked = signups.dropDuplicates(["signup_id"]).withColumn(
        "status", F.when(any_of(required), "missing").when(any_of(limits), "too_long")
    )
    proper = with_email_key(checked.where("status is null").select("signup_id", "email"))
    taken = with_email_key(live_clients.where("email is not null").select("email")).select("email_key")
    free = (
        proper.groupBy("email_key")
        .agg(F.min("signup_id").alias("signup_id"))
        .join(taken, "email_key", "left_anti")
        .select("signup_id", F.lit("accepted").alias("free"))
    )
    return checked.join(free, "signup_id", "left").select(
        "signup_id", F.coalesce("status", "free", F.lit("email_taken")).alias("status"), "created_at"
    )


def ingest(spark: SparkSession, tables: str, signups: DataFrame, state: State, now: str, out_dir: str) -> str:
    """Append the accepted sign-ups to the live clients; return ``out_dir``, now a result set.

    The decisions with their new ids are stored first, and the new clients and
    the quarantine are built from them, so a restart gives the same ids. All
    that was at ``tables`` is referenced, not copied.
    """
    base = out_dir.rstrip("/")
    store.claim(spark, base, f"sign-ups on {tables} at {now}")
    judged = judge(signups, state.live_clients)
    if "signup_ledger" in (store.read_manifest(spark, tables) or {}):
        judged = judged.join(read_table(spark, tables, "signup_ledger").select("signup_id"), "signup_id", "left_anti")
    used = highest_used_ids(
        state.live_clients, state.live_invoices, state.archived_clients, state.archived_invoices
    ).first()["max_client_id"]
    accepted = F.col("status") == "accepted"
    decisions = judged.select(
        "signup_id",
        "status",
        F.when(accepted, F.lit((used or 0) + 1) + F.monotonically_increasing_id()).alias("client_id"),
        F.when(accepted, F.coalesce("created_at", F.lit(now).cast("timestamp"))).alias("created_at"),
    )
    ledger = spark.read.schema(schemas.SIGNUP_LEDGER).parquet(store.store_once(spark, decisions, f"{base}/_work/decisions"))
    forms = signups.dropDuplicates(["signup_id"])
    new = {
        "live_clients": forms.drop("created_at").join(ledger.where(accepted), "signup_id"),
        "signup_quarantine": forms.join(ledger.where(~accepted).select("signup_id", "status"), "signup_id"),
        "signup_ledger": ledger,
    }
    write_state(spark, base, new, extra_paths=unchanged_paths(spark, tables, set()))
    return base
