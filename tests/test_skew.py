"""A client owning a third of all invoices: the client join is split, not one task."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.plans import retention
from ledgerwarden.schemas import State
from ledgerwarden.sources import store

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def hot_state(spark, rows=30_000, clients=2_000):
    ids = spark.range(1, rows + 1)
    owner = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % clients + 2)
    day = F.date_add(F.lit(_dt.date(2012, 1, 1)), (F.col("id") % 4000).cast("int"))
    invoices = ids.select(
        F.col("id").alias("invoice_id"),
        (F.col("id") % 1000 / 10).cast(schemas.MONEY).alias("amount"),
        day.alias("invoice_date"),
        owner.cast("long").alias("client_id"),
    )
    live_clients = spark.range(1, clients + 2).select(
        F.col("id").alias("client_id"),
        *[F.lit("x").alias(c) for c in ("last_name", "first_name", "email", "address", "password_hash")],
        F.lit(None).cast("timestamp").alias("created_at"),
    )
    return State(
        live_clients,
        invoices,
        spark.createDataFrame([], schemas.ARCHIVED_CLIENTS),
        spark.createDataFrame([], schemas.ARCHIVED_INVOICES),
    )


def test_hot_client_partition_is_split(spark):
    previous = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for key, value in SKEW_CONF.items():
        spark.conf.set(key, value)
    try:
        state = hot_state(spark)
        subjects = retention.subjects(state, "2026-07-01", retention.Policy())
        stored = store.store_once(spark, retention.resolve_subjects(state, subjects, "2026-07-01"), store.new_work_dir(spark, "skew"))
        subject_map = spark.read.parquet(stored)
        classified = retention.classify_invoices(state, subject_map, "2026-07-01", retention.Policy())
        totals = classified.groupBy("fate").agg(F.count(F.lit(1)).alias("n")).collect()
        assert sum(r.n for r in totals) == 30_000
        executed = classified.select("fate")
        executed.collect()
        plan = executed._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "SortMergeJoin(skew=true)" in plan and "AQEShuffleRead skewed" in plan
        moved = {r.fate: r.n for r in totals}
        assert moved.get("inactive", 0) + moved.get("expired", 0) > 0
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_revenue_exact_with_hot_client(spark):
    from ledgerwarden.operators.invoices import countable_invoices
    from ledgerwarden.operators.revenue import revenue_totals

    state = hot_state(spark)
    total = revenue_totals(countable_invoices(state.live_invoices, state.archived_invoices)).agg(F.sum("revenue")).first()[0]
    expected = sum(Decimal(i % 1000) / 10 for i in range(1, 30_001)).quantize(Decimal("0.01"))
    assert total == expected
