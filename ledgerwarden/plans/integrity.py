"""Integrity jobs: every check in one run, and loading landed exports.

Landed copies of the production tables arrive without the database's
constraints. ``load_landed_exports`` collapses exact repeats, then splits
each table into rows that satisfy the declared constraints (written to the
tier tables) and rows that do not (quarantined with their violations).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.operators import checks
from ledgerwarden.schemas import State
from ledgerwarden.sources import store
from ledgerwarden.sources.tables import write_state

CHECK_NAMES = ("columns", "unique_keys", "email_unique", "references", "both_tiers")


def integrity_report(spark: SparkSession, state: State, out_dir: str) -> DataFrame:
    """``check_name, findings`` for the five checks, always five rows.

    All findings are written in one job to ``out_dir``, partitioned by
    ``check_name`` (one folder per check, each finding a JSON text of its
    row); the counts are then read back from what was written.
    """
    found = {
        "columns": checks.check_all_columns(state),
        "unique_keys": checks.check_unique_keys(state),
        "email_unique": checks.check_email_unique(state.live_clients),
        "references": checks.check_references(state),
        "both_tiers": checks.invoices_in_both_tiers(state),
    }
    findings = reduce(
        lambda a, b: a.unionByName(b),
        [
            df.select(F.lit(name).alias("check_name"), F.to_json(F.struct(*df.columns)).alias("finding"))
            for name, df in found.items()
        ],
    )
    base = out_dir.rstrip("/")
    path = f"{base}/{store.attempt_name()}"
    findings.write.mode("errorifexists").partitionBy("check_name").parquet(path)
    names = spark.createDataFrame([(n,) for n in CHECK_NAMES], "check_name string")
    tally = spark.read.parquet(path).groupBy("check_name").agg(F.count(F.lit(1)).alias("findings"))
    return names.join(tally, "check_name", "left").select(
        "check_name", F.coalesce("findings", F.lit(0)).cast("long").alias("findings")
    )


def _violations(state: State) -> DataFrame:
    """``table_name, row_id, violation`` from the column and reference checks."""
    columns = checks.check_all_columns(state).select(
        "table_name", "row_id", F.concat_ws(":", "problem", "column_name").alias("violation")
    )
    references = checks.check_references(state).select(
        "table_name", "row_id", F.concat(F.lit("reference:"), F.col("missing_key")).alias("violation")
    )
    return columns.unionByName(references)


def split_landed(df: DataFrame, table: str, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows of one landed table, as (loaded, quarantined with violations).

    Only rows whose key has violations or occurs more than once need to be
    compared. Their keys are found from the key column alone and stored, so
    their size is known: while they are few, Spark broadcasts them, and all
    other rows are loaded straight from the scan, without a shuffle.
    """
    key = schemas.PRIMARY_KEYS[table]
    listed = (
        violations.where(F.col("table_name") == table)
        .groupBy(F.col("row_id").alias("_rid"))
        .agg(F.array_sort(F.collect_set("violation")).alias("violations"))
    )
    repeated = df.groupBy(F.col(key).alias("_rid")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    doubtful = store.stored(
        repeated.select("_rid").unionByName(listed.select("_rid")).distinct(), f"doubtful-keys-{table}"
    )
    same_key = F.col(key).eqNullSafe(F.col("_rid"))
    rows = df.join(doubtful, same_key, "left_semi").distinct()
    shared = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    none = F.array().cast("array<string>")
    is_shared = F.col("_rows").isNotNull() & F.col(key).isNotNull()
    problems = F.concat(F.coalesce("violations", none), F.when(is_shared, F.array(F.lit("duplicate_key"))).otherwise(none))
    tagged = (
        rows.join(shared, F.col(key).eqNullSafe(F.col("_key")), "left")
        .join(listed, same_key, "left")
        .select(*df.columns, problems.alias("violations"))
    )
    undoubted = df.join(doubtful, same_key, "left_anti")
    loaded = undoubted.unionByName(tagged.where(F.size("violations") == 0).drop("violations"))
    quarantined = tagged.where(F.size("violations") > 0)
    return loaded, quarantined


def load_landed_exports(spark: SparkSession, state: State, out_dir: str) -> DataFrame:
    """Load the four landed tables into ``out_dir``; return per-table counts.

    ``table_name, rows_read, rows_loaded, rows_quarantined``. Quarantined
    rows are written with their violations under ``out_dir/_quarantine``. The
    violations are found once and stored, as every table is split by them twice.
    """
    base = out_dir.rstrip("/")
    violations = spark.read.parquet(store.store_once(spark, _violations(state), f"{base}/_work/violations"))
    loaded_tables = {}
    counts = []
    for table in schemas.STATE_TABLES:
        loaded, quarantined = split_landed(state.table(table), table, violations)
        q_path = store.store_once(spark, quarantined, f"{base}/_quarantine/{table}")
        loaded_tables[table] = loaded
        counts.append((table, state.table(table), q_path))
    write_state(spark, base, loaded_tables)
    from ledgerwarden.sources.tables import read_table

    rows = []
    for table, landed, q_path in counts:
        read = landed.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(table).alias("table_name"), F.col("n").alias("rows_read")
        )
        loaded = read_table(spark, base, table).agg(F.count(F.lit(1)).alias("rows_loaded"))
        quarantined = spark.read.parquet(q_path).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        combined = read.unionByName(loaded, allowMissingColumns=True).unionByName(
            quarantined, allowMissingColumns=True
        )
        rows.append(
            combined.agg(
                F.lit(table).alias("table_name"),
                F.max("rows_read").alias("rows_read"),
                F.max("rows_loaded").alias("rows_loaded"),
                F.max("rows_quarantined").alias("rows_quarantined"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)
