"""Retention on two databases whose tables are known by name only.

A run computes the new tables in the work folder first, then notes that folder as a
property of the live client table, and only then overwrites the four tables from it.
Stopped before the note, nothing has changed. Stopped after it, some tables may be
new and others old or half written; the next run finds the note and overwrites all four again
from the same folder, so no invoice is lost and no pseudonym drawn twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwarden import schemas
from ledgerwarden.plans.retention import retain, state_rows
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import named_table, read_state, replace_rows

PENDING = "retention.pending"


def pending_result(spark: SparkSession, location: str) -> str | None:
    """The folder of a result that a stopped run had not finished copying."""
    properties = spark.sql(f"SHOW TBLPROPERTIES {named_table(location, 'live_clients')}").where(f"key = '{PENDING}'").first()
    return properties["value"] if properties else None


def _overwrite(spark: SparkSession, location: str, result: str) -> None:
    state = read_state(spark, result)
    for table in schemas.STATE_TABLES:
        replace_rows(spark, location, table, state.table(table))
    spark.sql(f"ALTER TABLE {named_table(location, 'live_clients')} UNSET TBLPROPERTIES ('{PENDING}')")


def retain_databases(spark: SparkSession, live_db: str, archive_db: str, as_of: str | _dt.date) -> str:
    """Run retention at ``as_of`` on both databases in place; returns their location for :func:`read_state`."""
    location = f"{store.DATABASES}{live_db},{archive_db}"
    unfinished = pending_result(spark, location)
    if unfinished is not None:
        _overwrite(spark, location, unfinished)
    result = store.new_work_dir(spark, "databases")
    retain(spark, read_state(spark, location), as_of, result)
    spark.sql(f"ALTER TABLE {named_table(location, 'live_clients')} SET TBLPROPERTIES ('{PENDING}' = '{result}')")
    _overwrite(spark, location, result)
    store.remove(spark, result)
    return location


def retention_on_databases(spark: SparkSession, live_db: str, archive_db: str, as_of: str | _dt.date = "2026-07-01") -> DataFrame:
    """The daily retention run on two databases, whose tables then hold the result; returns their rows."""
    return state_rows(read_state(spark, retain_databases(spark, live_db, archive_db, as_of)))
