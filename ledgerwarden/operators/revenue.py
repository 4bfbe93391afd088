"""Revenue aggregates: exact tax-inclusive sums per calendar month.

Sums are exact decimals (``decimal(20,2)``). Grouping is by the first day
of the month, a date, and the zero-padded ``MM`` and ``YYYY`` labels are
formatted once per month afterwards, on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwarden.functions.dates import month_start, month_text, year_text
from ledgerwarden.schemas import MONEY_SUM


def monthly_revenue(invoices: DataFrame, with_count: bool = False) -> DataFrame:
    """``month, year, revenue`` per calendar month with at least one invoice.

    Ordered by year, then month. ``with_count`` adds ``invoices``, the
    number of rows summed.
    """
    aggregates = [F.sum("amount").cast(MONEY_SUM).alias("revenue")]
    if with_count:
        aggregates.append(F.count(F.lit(1)).alias("invoices"))
    grouped = invoices.groupBy(month_start(F.col("invoice_date")).alias("_month")).agg(*aggregates)
    columns = [month_text(F.col("_month")).alias("month"), year_text(F.col("_month")).alias("year"), "revenue"]
    if with_count:
        columns.append("invoices")
    return grouped.orderBy("_month").select(*columns)


def monthly_revenue_by_tier(invoices: DataFrame) -> DataFrame:
    """``year, month, tier, revenue, invoices`` per month and tier."""
    return (
        invoices.groupBy(month_start(F.col("invoice_date")).alias("_month"), "tier")
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("invoices"))
        .select(
            year_text(F.col("_month")).alias("year"),
            month_text(F.col("_month")).alias("month"),
            "tier",
            "revenue",
            "invoices",
        )
    )


def revenue_totals(invoices: DataFrame) -> DataFrame:
    """``year, month, revenue, invoices`` per month, unordered."""
    return (
        invoices.groupBy(month_start(F.col("invoice_date")).alias("_month"))
        .agg(F.sum("amount").cast(MONEY_SUM).alias("revenue"), F.count(F.lit(1)).alias("invoices"))
        .select(
            year_text(F.col("_month")).alias("year"),
            month_text(F.col("_month")).alias("month"),
            "revenue",
            "invoices",
        )
    )
