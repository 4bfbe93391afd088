"""Retention that ends with erasure: no stored copy keeps an archived client's live data.

A retention run leaves its input as it was, names and emails included. This
job works on a copy of its own and, once all four new tables are complete,
deletes every folder it wrote that the new tables do not use. Archive folders
still in use stay, whether the copy or the run wrote them. It is started on
request only. It never deletes what it did not write itself: the given tables
remain, and so does the folder of a run that was stopped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.plans.retention import retain
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import read_state, write_state

LIVE_TABLES = ("live_clients", "live_invoices")


def retain_and_erase(spark: SparkSession, tables: str, as_of: str | _dt.date) -> tuple[str, DataFrame]:
    """The location of the new tables, and per archived client what was removed and what is left.

    The rows are ``client_id, invoices_removed, rows_left``; ``rows_left`` counts
    the client's live rows in every folder that still exists.
    """
    base = store.new_work_dir(spark, "erasure")
    copy, current = f"{base}/copy", f"{base}/current"
    given = read_state(spark, tables)
    write_state(spark, copy, {name: given.table(name) for name in schemas.STATE_TABLES})
    before = read_state(spark, copy)
    after = retain(spark, before, as_of, current, archive_from=copy)

    gone = before.live_clients.select("client_id").distinct().join(after.live_clients, "client_id", "left_anti")
    invoices = before.live_invoices.groupBy("client_id").agg(F.countDistinct("invoice_id").alias("n"))
    removed = gone.join(invoices, "client_id", "left").select("client_id", F.coalesce("n", F.lit(0)).alias("invoices_removed"))
    removed = spark.read.schema(removed.schema).parquet(store.store_once(spark, removed, f"{base}/removed"))

    _erase_unused(spark, copy, current)
    folders = [f"{place}/{name}" for place in (copy, current) for name in LIVE_TABLES]
    kept = [f"{folder}/{attempt}" for folder in folders for attempt in store.list_children(spark, folder)]
    left = spark.read.schema("client_id bigint").parquet(*kept).join(removed, "client_id", "left_semi")
    left = left.groupBy("client_id").agg(F.count("*").alias("rows_left"))
    return current, removed.join(left, "client_id", "left").withColumn("rows_left", F.coalesce("rows_left", F.lit(0)))


def _erase_unused(spark: SparkSession, copy: str, current: str) -> None:
    """Delete the table folders of this run that ``current`` does not use, and its work folder."""
    manifest = store.read_manifest(spark, current) or {}
    used = {path for name in schemas.STATE_TABLES for path in manifest.get(name, [])}
    complete = all(manifest.get(name) for name in schemas.STATE_TABLES)
    if not complete or not all(store.is_committed(spark, path) for path in used):
        raise RuntimeError(f"{current} is not complete, so nothing was deleted")
    for place in (copy, current):
        for name in schemas.STATE_TABLES:
            for attempt in store.list_children(spark, f"{place}/{name}"):
                if f"{place}/{name}/{attempt}" not in used:
                    store.remove(spark, f"{place}/{name}/{attempt}")
    store.remove(spark, f"{current}/_work")
    store.remove(spark, f"{copy}/{store.MANIFEST}")
