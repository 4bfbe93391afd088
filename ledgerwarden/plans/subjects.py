"""Jobs about single persons and their pseudonyms: access requests, repeated accounts, leaked exports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden.functions.text import random_uuid, with_email_key
from ledgerwarden.operators.invoices import distinct_invoices
from ledgerwarden.schemas import MONEY_SUM, State
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, unchanged_paths, write_state


def mailbox(address: str) -> str:
    """An address without outer blanks and differences of case; accents stay, as they make another mailbox."""
    return unicodedata.normalize("NFD", address.strip(" ").casefold())


def is_mailbox_of(email: Column, addresses: list[str]) -> Column:
    """Whether ``email`` is one of ``addresses``; only those with other than ASCII characters leave the JVM."""
    wanted = sorted({mailbox(address) for address in addresses})

    @F.pandas_udf("boolean")
    def is_wanted(emails: pd.Series) -> pd.Series:
        return emails.map(lambda email: email is not None and mailbox(email) in wanted)

    return F.when(email.rlike(r"^[\x00-\x7F]*\z"), F.lower(F.trim(email)).isin(wanted)).otherwise(is_wanted(email))


def access_report(state: State, emails: list[str]) -> DataFrame:
    """Everything both tiers hold about the live clients behind ``emails``, but for the password hash.

    Archived invoices are given only if no other archived client holds the same pseudonym.
    One mailbox has few clients, so these are broadcast and the tables are only scanned.
    """
    meant = state.live_clients.where(is_mailbox_of(F.col("email"), emails)).drop("password_hash").distinct()
    ids = F.broadcast(meant.select("client_id").distinct())
    people = state.archived_clients.join(ids, "client_id", "left_semi").distinct()
    holders = state.archived_clients.join(F.broadcast(people.select("anon_id").distinct()), "anon_id", "left_semi").groupBy("anon_id")
    own = holders.agg(F.count_distinct("client_id").alias("n"), F.min("client_id").alias("client_id")).where("n = 1").drop("n")
    parts = {
        ("live_clients", "client_id"): meant,
        ("live_invoices", "invoice_id"): state.live_invoices.join(ids, "client_id", "left_semi").distinct(),
        ("archived_clients", "client_id"): people,
        ("archived_invoices", "invoice_id"): state.archived_invoices.join(F.broadcast(own), "anon_id").distinct(),
    }
    columns = {
        "last_name": "string", "first_name": "string", "email": "string", "address": "string", "created_at": "timestamp",
        "anon_id": "string", "amount": "decimal(10,2)", "invoice_date": "date", "archived_at": "timestamp",
    }
    report = None
    for (table, key), rows in parts.items():
        held = [F.col(name) if name in rows.columns else F.lit(None).cast(kind).alias(name) for name, kind in columns.items()]
        part = rows.select("client_id", F.lit(table).alias("table_name"), F.col(key).alias("row_id"), *held)
        report = part if report is None else report.unionByName(part)
    return report


def repeated_accounts(live_clients: DataFrame) -> DataFrame:
    """``client_id, kept_client_id`` of every client whose email an earlier client already has."""
    keyed = with_email_key(live_clients.where(F.col("email").contains("@")).select("client_id", "email"))
    first = keyed.groupBy("email_key").agg(F.min("client_id").alias("kept_client_id"))
    return keyed.join(first, "email_key").where("client_id != kept_client_id").groupBy("client_id").agg(F.min("kept_client_id").alias("kept_client_id"))


def merge_accounts(spark: SparkSession, tables: str, out_dir: str) -> DataFrame:
    """Give the invoices of repeated accounts to the first one and remove the others.

    The result set at ``out_dir`` references the archive, which does not change. Returns
    one row per removed client with the invoices and the money that passed on.
    """
    base, state = out_dir.rstrip("/"), read_state(spark, tables)
    store.claim(spark, base, f"merge of repeated accounts in {tables}")
    merged = spark.read.parquet(store.store_once(spark, repeated_accounts(state.live_clients), f"{base}/_work/merged"))
    invoices = distinct_invoices(state.live_invoices)
    if store.read_manifest(spark, base) is None:
        owner = F.coalesce("kept_client_id", "client_id")
        changed = {
            "live_clients": state.live_clients.join(merged, "client_id", "left_anti"),
            "live_invoices": invoices.join(merged, "client_id", "left").withColumn("client_id", owner),
        }
        write_state(spark, base, changed, extra_paths=unchanged_paths(spark, tables, set(changed)))
    moved = invoices.join(merged.select("client_id"), "client_id", "left_semi").groupBy("client_id")
    totals = moved.agg(F.count("*").alias("invoices_moved"), F.sum("amount").alias("amount_moved"))
    return merged.join(totals, "client_id", "left").select(
        "client_id",
        "kept_client_id",
        F.coalesce("invoices_moved", F.lit(0)).cast("bigint").alias("invoices_moved"),
        F.coalesce("amount_moved", F.lit(0)).cast(MONEY_SUM).alias("amount_moved"),
    )


def rotate_pseudonyms(spark: SparkSession, tables: str, out_dir: str) -> State:
    """Replace every pseudonym of the archive by a new random one, the same wherever it occurs.

    The new values are stored while both tables are written, as a task that runs twice must not
    draw others, and deleted right after: nothing then links old and new pseudonyms.
    """
    base, state = out_dir.rstrip("/"), read_state(spark, tables)
    names = ("archived_clients", "archived_invoices")
    known = state.archived_clients.select("anon_id").unionByName(state.archived_invoices.select("anon_id")).where("anon_id is not null").distinct()
    drawn = store.new_work_dir(spark, "new-pseudonyms")
    try:
        store.write_parquet_once(known.withColumn("new_anon_id", random_uuid()), drawn)
        new = spark.read.parquet(drawn)
        changed = {name: state.table(name).join(new, "anon_id", "left").drop("anon_id").withColumnRenamed("new_anon_id", "anon_id") for name in names}
        write_state(spark, base, changed, extra_paths=unchanged_paths(spark, tables, set(names)))
    finally:
        store.remove(spark, drawn)
    return read_state(spark, base)


def rotation(before: State, after: State) -> DataFrame:
    """``table_name, row_id, old_anon_id, anon_id`` of every archive row, to check a rotation."""
    parts = []
    for name, key in (("archived_clients", "client_id"), ("archived_invoices", "invoice_id")):
        old = before.table(name).select(key, F.col("anon_id").alias("old_anon_id"))
        parts.append(old.join(after.table(name), key).select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "old_anon_id", "anon_id"))
    return parts[0].unionByName(parts[1])
