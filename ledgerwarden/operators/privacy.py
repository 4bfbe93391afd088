"""Privacy views of the tables.

The archive is pseudonymous, not anonymous: it keeps original ids so that a
returning subject keeps one UUID, and date and amount together can still
single out an invoice. These operators strip columns by class, build the
id-free export, and measure how identifying that export still is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwarden import schemas
from ledgerwarden.functions.dates import year_text
from ledgerwarden.schemas import MONEY_SUM


def kept_columns(table: str) -> list[str]:
    """Columns of ``table`` whose class may leave the live tier."""
    classes = schemas.COLUMN_CLASSES[table]
    return [c for c in schemas.TABLES[table].fieldNames() if classes.get(c) in schemas.KEPT_CLASSES]


def drop_personal_columns(df: DataFrame, table: str) -> DataFrame:
    """Keep only key, pseudonym and non-personal columns of ``table``.

    Personal columns of every kind and unclassified ones are dropped; rows
    are kept as they are, repeats included.
    """
    return df.select(*kept_columns(table))


def unlinked_export(archived_invoices: DataFrame) -> DataFrame:
    """``anon_id, amount, invoice_date`` of every archived invoice.

    No invoice id, client id or archive time is left. The export is
    pseudonymous, not anonymous: the pseudonym links a subject's invoices.
    """
    return archived_invoices.select("anon_id", "amount", "invoice_date")


def reidentification_risk(export: DataFrame) -> DataFrame:
    """Per year: rows, rows whose (date, amount) pair is unique, and their share."""
    pairs = export.groupBy("invoice_date", "amount").agg(F.count(F.lit(1)).alias("_n"))
    return (
        pairs.groupBy(year_text(F.col("invoice_date")).alias("year"))
        .agg(
            F.sum("_n").cast("long").alias("invoices"),
            F.count(F.when(F.col("_n") == 1, 1)).cast("long").alias("unique_pairs"),
        )
        .withColumn("unique_share", (F.col("unique_pairs") / F.col("invoices")).cast("double"))
    )


def k_anonymous_export(archived_invoices: DataFrame, k: int = 5) -> DataFrame:
    """Groups of invoices that each cover at least ``k`` pseudonyms, as fine as that allows.

    Level 1 groups by day and exact amount, level 2 by month and tens, level 3
    by year and hundreds. A level takes what the finer ones did not release;
    invoices in no group of ``k`` are withheld. Invoices are first counted per
    pseudonym, so neither a common amount nor a large account weighs on the joins.
    """

    def tens(step: int) -> Column:
        return (F.floor(F.col("amount") / step) * step).cast("decimal(12,2)")

    levels = [
        (F.col("invoice_date"), F.col("amount").cast("decimal(12,2)")),
        (F.trunc("invoice_date", "month"), tens(10)),
        (F.trunc("invoice_date", "year"), tens(100)),
    ]
    rest = archived_invoices.groupBy("invoice_date", "amount", "anon_id").agg(F.count(F.lit(1)).alias("n"))
    released = []
    for level, (period, amount) in enumerate(levels, 1):
        keyed = rest.withColumns({"period_start": period, "amount_from": amount})
        keys = ["period_start", "amount_from"]
        owners = keyed.groupBy(*keys, "anon_id").agg(
            F.sum("n").alias("n"), F.sum(F.col("n").cast("decimal(10,0)") * F.col("amount")).alias("revenue")
        )
        groups = (
            owners.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("owners"), F.sum("n").alias("invoices"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
            .where(F.col("owners") >= k)
        )
        released.append(groups.select(F.lit(level).alias("level"), *keys, "invoices", "revenue"))
        rest = keyed.join(groups.select(*keys), keys, "left_anti").select("invoice_date", "amount", "anon_id", "n")
    return reduce(DataFrame.unionByName, released)
