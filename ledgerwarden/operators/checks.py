"""Integrity checks: the constraints a database would enforce on insert.

Parquet tables accept any row, so each declared constraint becomes a query
that returns its violations: missing required values and over-long
strings, repeated keys, emails equal up to case and accents, invoices
whose owner is missing, and invoices left in both tiers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions.text import UUID_PATTERN, with_email_key
from ledgerwarden.schemas import State
from ledgerwarden.sources import store

def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_columns(df: DataFrame, table: str) -> DataFrame:
    """``table_name, row_id, column_name, problem`` for forbidden values.

    problem 'null' for a missing required value (an empty string is not
    missing) and 'too_long' for a string above its declared length, counted
    in code points as stored. One pass over the table; repeated rows give
    one finding.
    """
    key = schemas.PRIMARY_KEYS[table]
    findings = [
        F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("problem")))
        for c in schemas.REQUIRED[table]
    ]
    findings += [
        F.when(
            F.char_length(F.col(c)) > F.lit(limit),
            F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("problem")),
        )
        for c, limit in schemas.MAX_LENGTH[table].items()
    ]
    exploded = df.select(
        F.col(key).alias("row_id"), F.explode(F.filter(F.array(*findings), lambda v: v.isNotNull())).alias("v")
    )
    return exploded.select(
        F.lit(table).alias("table_name"), "row_id", F.col("v.column_name"), F.col("v.problem")
    ).distinct()


def check_all_columns(state: State) -> DataFrame:
    return _union([check_columns(state.table(t), t) for t in schemas.STATE_TABLES])


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """``table_name, column_name, value, occurrences`` for values held by several rows."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
            "occurrences",
        )
    )


def check_unique_keys(state: State) -> DataFrame:
    """Repeated primary keys in the four tables and repeated pseudonyms."""
    checks = [check_unique(state.table(t), t, schemas.PRIMARY_KEYS[t]) for t in schemas.STATE_TABLES]
    checks.append(check_unique(state.archived_clients, "archived_clients", "anon_id"))
    return _union(checks)


def check_email_unique(clients: DataFrame) -> DataFrame:
    """``email_key, clients, client_ids``: emails shared up to case and accents.

    The group of one key is collected whole, since the result lists its
    clients; keys are nearly all unique, so groups are small.
    """
    keyed = with_email_key(clients.where(F.col("email").isNotNull()).select("client_id", "email"))
    return (
        keyed.groupBy("email_key")
        .agg(F.array_sort(F.collect_set("client_id")).alias("client_ids"))
        .withColumn("clients", F.size("client_ids").cast("long"))
        .where(F.col("clients") >= 2)
        .select("email_key", "clients", "client_ids")
    )


def check_references(state: State) -> DataFrame:
    """``table_name, row_id, missing_key``: invoices whose owner is missing.

    Live invoices whose non-null client is not a live client; archived
    invoices whose pseudonym, compared exactly, is no archived client's.
    The owners referenced are first reduced to distinct keys (a partial
    aggregate, however many invoices one owner has) and checked against
    the owner table; only the missing keys are joined back to the
    invoices. Stored, they have a known size: while they are few, Spark
    broadcasts them and does not shuffle the invoice table by owner.
    """
    live_owners = state.live_invoices.where(F.col("client_id").isNotNull()).select("client_id").distinct()
    missing_clients = store.stored(
        live_owners.join(state.live_clients.select("client_id"), "client_id", "left_anti"), "missing-clients"
    )
    live = (
        state.live_invoices.select("invoice_id", "client_id")
        .join(missing_clients, "client_id", "left_semi")
        .select(
            F.lit("live_invoices").alias("table_name"),
            F.col("invoice_id").alias("row_id"),
            F.col("client_id").cast("string").alias("missing_key"),
        )
    )
    archive_owners = state.archived_invoices.where(F.col("anon_id").isNotNull()).select("anon_id").distinct()
    missing_anons = store.stored(
        archive_owners.join(state.archived_clients.select("anon_id"), "anon_id", "left_anti"), "missing-pseudonyms"
    )
    archived = (
        state.archived_invoices.select("invoice_id", "anon_id")
        .join(missing_anons, "anon_id", "left_semi")
        .select(
            F.lit("archived_invoices").alias("table_name"),
            F.col("invoice_id").alias("row_id"),
            F.col("anon_id").alias("missing_key"),
        )
    )
    return live.unionByName(archived).distinct()


def invoices_in_both_tiers(state: State) -> DataFrame:
    """Invoices present in both tiers and whether the two copies agree."""
    live = state.live_invoices.dropDuplicates(["invoice_id"]).select(
        "invoice_id",
        F.col("amount").alias("live_amount"),
        F.col("invoice_date").alias("live_date"),
        F.col("client_id").alias("live_client_id"),
    )
    owners = state.archived_clients.select(F.col("anon_id").alias("_anon"), F.col("client_id").alias("archived_client_id"))
    archived = (
        state.archived_invoices.select(
            "invoice_id",
            F.col("amount").alias("archived_amount"),
            F.col("invoice_date").alias("archived_date"),
            "anon_id",
        )
        .join(live.select("invoice_id"), "invoice_id", "left_semi")
        .join(owners, F.col("anon_id") == F.col("_anon"), "left")
    )
    both = live.join(archived, "invoice_id")
    same = (
        (F.col("live_amount") == F.col("archived_amount"))
        & (F.col("live_date") == F.col("archived_date"))
        & (F.col("live_client_id") == F.col("archived_client_id"))
    )
    return both.select(
        "invoice_id",
        "live_amount",
        "archived_amount",
        "live_date",
        "archived_date",
        "live_client_id",
        "archived_client_id",
        F.coalesce(same, F.lit(False)).alias("same_values"),
    )


def archive_privacy_check(archived_clients: DataFrame, archived_invoices: DataFrame) -> DataFrame:
    """``table_name, row_id, column_name, problem`` for archive privacy faults.

    'anon_id_format': a pseudonym that is not a canonical UUID;
    'anon_id_reused': an archived client whose pseudonym another one holds;
    'extra_column': a column beyond the archive table's declared set.
    """
    def bad_format(df: DataFrame, table: str, key: str) -> DataFrame:
        ok = F.coalesce(F.col("anon_id").rlike(UUID_PATTERN), F.lit(False))
        return df.where(~ok).select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("row_id"),
            F.lit("anon_id").alias("column_name"),
            F.lit("anon_id_format").alias("problem"),
        )

    shared = (
        archived_clients.where(F.col("anon_id").isNotNull())
        .groupBy("anon_id")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .select("anon_id")
    )
    reused = archived_clients.join(shared, "anon_id", "left_semi").select(
        F.lit("archived_clients").alias("table_name"),
        F.col("client_id").alias("row_id"),
        F.lit("anon_id").alias("column_name"),
        F.lit("anon_id_reused").alias("problem"),
    )
    spark = archived_clients.sparkSession
    extra_rows = [
        (table, None, column, "extra_column")
        for table, df in (("archived_clients", archived_clients), ("archived_invoices", archived_invoices))
        for column in df.columns
        if column not in schemas.TABLES[table].fieldNames()
    ]
    extra = spark.createDataFrame(
        extra_rows, "table_name string, row_id bigint, column_name string, problem string"
    )
    return _union(
        [
            bad_format(archived_clients, "archived_clients", "client_id"),
            bad_format(archived_invoices, "archived_invoices", "invoice_id"),
            reused,
            extra,
        ]
    ).distinct()
