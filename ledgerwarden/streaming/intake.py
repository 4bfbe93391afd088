"""Continuous intake of the order feed with Structured Streaming.

The feed is a landing folder where the order system drops intake messages as
``invoice_intake*.parquet``, each a file or a folder of part files; the stream
reads new files in arrival order. Two queries are provided:

* ``stream_ingest``: each micro-batch collapses redeliveries to their
  earliest copy, skips ids an earlier batch already handled, screens the
  messages against the live clients, numbers the accepted ones above every
  id used so far and appends them to the live tier; refused messages go to
  a quarantine. Every batch's output is committed under its batch id, so a
  batch replayed after a failure finds its output and writes nothing twice.
  Earlier batches are looked up only within the batch's own range of
  message ids (ids grow with time, so Parquet statistics skip the other
  batches' files), and the highest id assigned so far is kept in a one-line
  marker per batch.
  Ten batches are merged into one folder sorted by message id, ten such folders
  into a larger one, and so on: however long the stream has run, a batch opens
  at most nine folders of each size.
* with the location of the tables given, every batch also commits a result set
  in which the live invoices include all accepted so far, before the next batch starts.
* running monthly revenue: every batch also commits the monthly totals of
  the invoices it accepted, so the current revenue is the totals of both
  tiers plus the sum of the committed batch totals, and a restart resumes
  from the checkpoint without counting a batch twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.operators.invoices import countable_invoices
from ledgerwarden.operators.revenue import revenue_totals
from ledgerwarden.plans.intake import earliest_deliveries, highest_invoice_id, screen, numbered_places, with_new_ids
from ledgerwarden.schemas import MONEY_SUM
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import table_paths

FEED_FILES = "invoice_intake*.parquet"
TOTALS = "month_day date, revenue decimal(20,2), invoices bigint"
MERGED = 10
#: Size of the waiting files that one batch takes when a feed is drained.
BATCH_BYTES = 256 << 20


def read_feed(
    spark: SparkSession, feed_dir: str, pattern: str = FEED_FILES, files_per_batch: int = 1, bytes_per_batch: int | None = None
) -> DataFrame:
    """The intake feed as a stream, with its declared schema, oldest files first.

    Every batch looks its messages up in the client table. With ``bytes_per_batch`` a batch takes
    all waiting files up to that size, so a backlog of many files does not read that table once for each.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return (
        spark.readStream.schema(schemas.INVOICE_INTAKE)
        .option(*limit)
        .option("latestFirst", "false")
        .parquet(f"{feed_dir.rstrip('/')}/{pattern}")
    )


def _span(name: str) -> tuple[int, int]:
    """First and last batch of a folder named ``batch=<id>`` or, if merged, ``batch=<first>-<last>``."""
    first, _, last = name.removeprefix("batch=").partition("-")
    return int(first), int(last or first)


def committed_folders(spark: SparkSession, base: str) -> list[str]:
    """The folders that hold every committed batch under ``base`` once: merged ones in place of their parts."""
    spans = sorted((_span(name) + (name,) for name in store.list_children(spark, base) if name.startswith("batch=")), key=lambda s: (s[0], -s[1]))
    found, covered = [], -1
    for first, last, name in spans:
        path = store.committed_attempt(spark, f"{base}/{name}") if first > covered else None
        if path is not None:
            found.append(path)
            covered = last
    return found


def _committed(spark: SparkSession, base: str, schema) -> DataFrame:
    """Union of the committed batch outputs under ``base``."""
    paths = committed_folders(spark, base)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, base: str, schema, order: str, batch_id: int) -> None:
    """Merge the batches before ``batch_id`` that fill a folder of the next size.

    Runs before a batch is handled, so a merge cut short by a failure is made up for; what was merged stays where it is.
    """
    size = MERGED
    while batch_id and batch_id % size == 0:
        first = batch_id - size
        parts = [path for path in committed_folders(spark, base) if _span(path.split("/")[-2])[0] >= first]
        if len(parts) > 1:
            rows = spark.read.schema(schema).parquet(*parts)
            store.store_once(spark, rows.repartitionByRange(order).sortWithinPartitions(order), f"{base}/batch={first:012d}-{batch_id - 1:012d}")
        size *= MERGED


def accepted_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All invoices the stream has accepted and committed."""
    return _committed(spark, f"{out_dir.rstrip('/')}/accepted", schemas.INTAKE_ACCEPTED)


def quarantined_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """All messages the stream has refused and committed."""
    return _committed(spark, f"{out_dir.rstrip('/')}/quarantine", schemas.INTAKE_QUARANTINE)


def stream_ingest(
    spark: SparkSession,
    feed: DataFrame,
    live_clients: DataFrame,
    live_invoices: DataFrame,
    archived_invoices: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    tables: str | None = None,
):
    """Start the intake stream; returns the running query.

    Accepted invoices land in ``out_dir/accepted/batch=<id>`` (live invoice
    columns plus ``intake_id`` and ``received_at``), refused messages in
    ``out_dir/quarantine/batch=<id>`` with their reason. Progress is kept in
    ``checkpoint``. With ``tables``, the location of the given tables, each batch commits
    the result set ``out_dir/published/batch=<id>`` as its last step.
    """
    base = out_dir.rstrip("/")
    table_max = highest_invoice_id(spark, live_invoices, archived_invoices)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted_dir = f"{base}/accepted/batch={batch_id:012d}"
        refused_dir = f"{base}/quarantine/batch={batch_id:012d}"
        totals_dir = f"{base}/totals/batch={batch_id:012d}"
        high_water = f"{base}/ids/batch={batch_id:012d}"
        published = f"{base}/published/batch={batch_id:012d}"
        for folder, schema, order in (
            ("accepted", schemas.INTAKE_ACCEPTED, "intake_id"),
            ("quarantine", schemas.INTAKE_QUARANTINE, "intake_id"),
            ("totals", TOTALS, "month_day"),
        ):
            merge_batches(spark, f"{base}/{folder}", schema, order, batch_id)
        if all(store.committed_attempt(spark, d) for d in (accepted_dir, refused_dir, totals_dir)) and store.exists(
            spark, high_water
        ):
            if tables is not None and store.read_manifest(spark, published) is None:
                publish(spark, tables, base, published)
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        low, high = batch.agg(F.min("intake_id"), F.max("intake_id")).first()
        if low is None:
            low = high = 0
        in_range = F.col("intake_id").between(F.lit(low), F.lit(high))
        handled = (
            accepted_so_far(spark, base).where(in_range).select("intake_id")
            .unionByName(quarantined_so_far(spark, base).where(in_range).select("intake_id"))
        )
        messages = earliest_deliveries(batch).join(handled, "intake_id", "left_anti")
        screened = screen(messages, live_clients)
        after = max(table_max, _highest_assigned(spark, base, batch_id))
        staged = store.store_once(
            spark,
            numbered_places(
                screened.where(F.col("reason").isNull()).select(
                    "intake_id", "client_id", "amount", "invoice_date", "received_at"
                )
            ),
            f"{base}/_staging/batch={batch_id:012d}",
        )
        numbered = with_new_ids(spark, staged, after).select(*schemas.INTAKE_ACCEPTED.fieldNames())
        stored = spark.read.parquet(store.store_once(spark, numbered, accepted_dir))
        store.store_once(spark, month_totals(stored), totals_dir)
        refused = screened.where(F.col("reason").isNotNull()).select(*schemas.INTAKE_QUARANTINE.fieldNames())
        store.store_once(spark, refused, refused_dir)
        top = stored.agg(F.max("invoice_id")).first()[0]
        if not store.exists(spark, high_water):
            store.write_text(spark, high_water, f"{max(after, int(top) if top is not None else 0)}\n")
        batch.unpersist()
        if tables is not None and store.read_manifest(spark, published) is None:
            publish(spark, tables, base, published)

    writer = feed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def publish(spark: SparkSession, tables: str, out_dir: str, location: str) -> None:
    """Commit a result set at ``location``: the given tables plus all the stream has accepted."""
    base = out_dir.rstrip("/")
    manifest = {name: table_paths(spark, tables, name) for name in schemas.STATE_TABLES}
    for name, folder in (("live_invoices", "accepted"), ("intake_accepted", "accepted"), ("intake_quarantine", "quarantine")):
        manifest.setdefault(name, []).extend(committed_folders(spark, f"{base}/{folder}"))
    store.write_manifest(spark, location, manifest)


def _highest_assigned(spark: SparkSession, base: str, batch_id: int) -> int:
    """The highest invoice id the batches before ``batch_id`` assigned (0 if none).

    Each batch leaves it in a one-line marker, so this reads one small file
    instead of every accepted invoice.
    """
    earlier = [n for n in store.list_children(spark, f"{base}/ids") if n.startswith("batch=") and n < f"batch={batch_id:012d}"]
    if not earlier:
        return 0
    return int(store.read_text(spark, f"{base}/ids/{earlier[-1]}").strip())


def month_totals(accepted: DataFrame) -> DataFrame:
    """``month_day, revenue, invoices`` of accepted invoices: one row per month."""
    return accepted.groupBy(F.trunc("invoice_date", "MM").alias("month_day")).agg(
        F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("invoices")
    )


def streamed_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Running monthly totals: the sum of every committed batch's totals."""
    committed = _committed(spark, f"{out_dir.rstrip('/')}/totals", TOTALS)
    return committed.groupBy("month_day").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("invoices").cast("long").alias("invoices")
    )


def revenue_with_stream(live_invoices: DataFrame, archived_invoices: DataFrame, streamed: DataFrame) -> DataFrame:
    """Monthly totals of both tiers plus the streamed totals of accepted intake."""
    stored = revenue_totals(countable_invoices(live_invoices, archived_invoices))
    added = streamed.select(
        F.date_format("month_day", "yyyy").alias("year"),
        F.date_format("month_day", "MM").alias("month"),
        "revenue",
        "invoices",
    )
    return (
        stored.unionByName(added)
        .groupBy("year", "month")
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("invoices").cast("long").alias("invoices"))
    )
