"""Reading and writing the tables of both tiers.

Three kinds of location are understood:

* a *landed* folder, as exported from the production database: one Parquet
  dataset per table, named ``<table>.parquet``;
* a *result set* written by a job of this package: a ``_tables`` manifest
  naming the committed folders of each table;
* two *databases* of the session catalog, ``databases:<live>,<archive>``, whose
  tables are addressed by name.

Every read applies the declared schema of the table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.schemas import State
from ledgerwarden.sources import store


def read_table(
    spark: SparkSession, location: str, table: str, manifest: dict[str, list[str]] | None = None
) -> DataFrame:
    """Scan one table of a landed folder or of a result set."""
    schema = schemas.TABLES[table]
    if location.startswith(store.DATABASES):
        return conform(spark.table(named_table(location, table)), table)
    manifest = manifest if manifest is not None else store.read_manifest(spark, location)
    if manifest is not None:
        paths = manifest.get(table)
        if not paths:
            raise KeyError(f"{location} holds no table {table}")
        return spark.read.schema(schema).parquet(*paths)
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}.parquet")


def read_state(spark: SparkSession, location: str) -> State:
    """The four tables of both tiers at ``location``."""
    manifest = store.read_manifest(spark, location)
    return State(**{name: read_table(spark, location, name, manifest) for name in schemas.STATE_TABLES})


def named_table(location: str, table: str) -> str:
    """The quoted name of a table in the databases of ``location``."""
    live, archive = location.removeprefix(store.DATABASES).split(",")
    return f"`{archive if table.startswith('archived_') else live}`.`{table}`"


def replace_rows(spark: SparkSession, location: str, table: str, rows: DataFrame) -> None:
    """Overwrite a table of the databases of ``location``; a bucketed one gets one file per bucket."""
    name = named_table(location, table)
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Num Buckets'").first()
    rows = conform(rows, table)
    if described:
        rows = rows.repartition(int(described["data_type"]), schemas.PRIMARY_KEYS[table])
    rows.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)


def table_paths(spark: SparkSession, location: str, table: str) -> list[str]:
    """The storage folders holding ``table`` at ``location``."""
    if location.startswith(store.DATABASES):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {named_table(location, table)}")
        return [described.where("col_name = 'Location'").first()["data_type"]]
    manifest = store.read_manifest(spark, location)
    if manifest is not None:
        return list(manifest.get(table, []))
    return [f"{location.rstrip('/')}/{table}.parquet"]


def unchanged_paths(spark: SparkSession, location: str, replaced: set[str]) -> dict[str, list[str]]:
    """Folders of every table at ``location`` that a job does not replace, ledgers included.

    The stored client activity holds only for the live invoices it was taken from.
    """
    if "live_invoices" in replaced:
        replaced = {*replaced, "client_activity"}
    names = {*schemas.STATE_TABLES, *(store.read_manifest(spark, location) or {})}
    return {name: table_paths(spark, location, name) for name in sorted(names - replaced)}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the declared columns of ``table``, in declared order."""
    schema = schemas.TABLES[table]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_rows(existing: DataFrame, rows: DataFrame, table: str, now: _dt.datetime | None = None) -> DataFrame:
    """Bulk insert: new rows cast to the table schema, then appended.

    A column missing from ``rows`` becomes NULL, except the creation and
    archive timestamps, which default to ``now`` as the database would.
    """
    schema = schemas.TABLES[table]
    columns = []
    for field in schema.fields:
        if field.name in rows.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in ("created_at", "archived_at") and now is not None:
            columns.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return conform(existing, table).unionByName(rows.select(columns))


def create_tables(
    spark: SparkSession,
    live_db: str,
    archive_db: str,
    location: str | None = None,
    rows: State | None = None,
    buckets: int | None = None,
) -> None:
    """Create both tiers and their four typed tables where they are absent, each filled with its ``rows``.

    The tables are Parquet tables of the session catalog, stored under ``location`` or else in the
    warehouse. What exists is left as it is, so running it again changes nothing. A table appears
    in the catalog once its rows are written, in a folder of its own.

    With ``buckets``, every table is bucketed and sorted by its primary key. Invoices are then
    collapsed, compared between the tiers and deleted by key without a shuffle. Choose a number
    that keeps a bucket of the largest table within a task's memory.
    """
    for database in dict.fromkeys((live_db, archive_db)):
        at = f" LOCATION '{location.rstrip('/')}/{database}.db'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{at}")
    for table in schemas.STATE_TABLES:
        name = named_table(f"{store.DATABASES}{live_db},{archive_db}", table)
        if spark.catalog.tableExists(name):
            continue
        given = rows.table(table) if rows is not None else spark.createDataFrame([], schemas.TABLES[table])
        database = spark.sql(f"DESCRIBE DATABASE {name.split('.')[0]}").where("info_name = 'Location'").first()["info_value"]
        folder = f"{database.rstrip('/')}/{table}-{store.attempt_name()}"
        given = conform(given, table)
        if buckets is None:
            given.write.format("parquet").option("path", folder).saveAsTable(name)
            continue
        key = schemas.PRIMARY_KEYS[table]
        by_bucket = given.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        by_bucket.format("parquet").option("path", folder).saveAsTable(name)


def described_tables(spark: SparkSession, location: str) -> DataFrame:
    """One row per column of the four tables in the databases of ``location``, with the rows its table holds."""
    parts = []
    for table in schemas.STATE_TABLES:
        held = spark.table(named_table(location, table))
        tier = "archived" if table.startswith("archived_") else "live"
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(n).alias("position"), F.lit(f.dataType.simpleString()).alias("column_type"))
            for n, f in enumerate(held.schema.fields, 1)
        ]
        counted = held.agg(F.count("*").alias("row_count")).select(F.explode(F.array(*columns)).alias("column"), "row_count")
        parts.append(counted.select(F.lit(tier).alias("tier"), F.lit(table).alias("table_name"), "column.*", "row_count"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def write_state(
    spark: SparkSession,
    location: str,
    tables: dict[str, DataFrame],
    extra_paths: dict[str, list[str]] | None = None,
) -> None:
    """Write a result set to ``location`` and commit it with a manifest.

    Each table goes to its own attempt folder; a table already committed by
    a stopped earlier attempt of the same job is reused, so restarting a job
    on the same ``location`` finishes it. A location whose manifest is
    already committed is refused.
    """
    base = location.rstrip("/")
    if store.read_manifest(spark, base) is not None:
        raise FileExistsError(f"{base} already holds a committed result set")
    manifest: dict[str, list[str]] = {}
    for name, df in tables.items():
        manifest[name] = [store.store_once(spark, conform(df, name), f"{base}/{name}")]
    for name, paths in (extra_paths or {}).items():
        manifest.setdefault(name, []).extend(paths)
    store.write_manifest(spark, base, manifest)
