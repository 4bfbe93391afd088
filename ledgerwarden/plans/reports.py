"""Revenue reports: monthly tax-inclusive revenue over both tiers, as rows,
as rendered text lines and as saved text files.

A report is two filtered scans (the date filter reaches both Parquet
scans), an anti-join that keeps each invoice once, a partial and a final
aggregate by month and a sort of one row per month.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwarden.functions import periods
from ledgerwarden.functions.dates import as_date, month_start, utc_date
from ledgerwarden.operators.invoices import countable_invoices
from ledgerwarden.operators.revenue import monthly_revenue
from ledgerwarden.sources import store

# Fixed French wording of the report header, as printed by the monthly job.
HEADER_GENERATED = "Rapport généré le "
HEADER_PERIOD = "Période : "
HEADER_COLUMNS = "Mois, année, CA TTC"

LINES = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def revenue_for_period(live_invoices: DataFrame, archived_invoices: DataFrame, period: periods.Period) -> DataFrame:
    """``month, year, revenue`` for each month of the period with invoices."""
    return monthly_revenue(countable_invoices(live_invoices, archived_invoices, period))


def revenue_report(
    live_invoices: DataFrame, archived_invoices: DataFrame, start: str, end: str
) -> DataFrame:
    """Monthly revenue from month ``start`` to month ``end`` ('YYYY-MM')."""
    return revenue_for_period(live_invoices, archived_invoices, periods.month_range(start, end))


def single_month_report(live_invoices: DataFrame, archived_invoices: DataFrame, period: str) -> DataFrame:
    """The report of one month named 'YYYYMM': at most one row."""
    return revenue_for_period(live_invoices, archived_invoices, periods.single_month(period))


def previous_month_report(
    live_invoices: DataFrame, archived_invoices: DataFrame, as_of: str | _dt.date
) -> DataFrame:
    """The report of the calendar month before the month of ``as_of``."""
    return revenue_for_period(live_invoices, archived_invoices, periods.previous_month(as_of))


def annual_report(live_invoices: DataFrame, archived_invoices: DataFrame, year: int | str) -> DataFrame:
    """January to December of ``year``: one row per month with invoices."""
    return revenue_for_period(live_invoices, archived_invoices, periods.whole_year(year))


def header_lines(spark: SparkSession, period: periods.Period, as_of: str | _dt.date) -> DataFrame:
    """The three header lines of a report."""
    day = as_date(as_of)
    rows = [
        (1, f"{HEADER_GENERATED}{day:%d/%m/%y}"),
        (2, f"{HEADER_PERIOD}{period.label()}"),
        (3, HEADER_COLUMNS),
    ]
    return spark.createDataFrame(rows, LINES)


def month_line(month: str = "month", year: str = "year", revenue: str = "revenue"):
    """'MM YYYY R': R with two decimals, a point, no grouping, '-' if negative."""
    return F.concat_ws(" ", F.col(month), F.col(year), F.col(revenue).cast("string"))


def render_report(
    spark: SparkSession, revenue: DataFrame, period: periods.Period, as_of: str | _dt.date
) -> DataFrame:
    """``line_no, line``: three header lines, then one line per month row.

    The revenue rows number at most one per month of the period, so the
    line numbering window runs over a small, bounded set.
    """
    order = Window.orderBy("year", "month")
    body = revenue.select(
        (F.row_number().over(order) + F.lit(3)).cast("int").alias("line_no"),
        month_line().alias("line"),
    )
    return header_lines(spark, period, as_of).unionByName(body)


def _rename_over(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target`` in one step, replacing an earlier file."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = overwrite
    context.rename(src, dst, rename_options)


def write_report(spark: SparkSession, lines: DataFrame, out_dir: str, period: periods.Period) -> str:
    """Save the lines as ``report-YY-MM-to-YY-MM.txt`` in ``out_dir``; return its path.

    The text is written by Spark to a fresh staging folder as one UTF-8 part
    file, each line ended by a newline, then moved over any earlier file of
    the same name in a single rename.
    """
    base = out_dir.rstrip("/")
    staging = f"{base}/_staging-{store.attempt_name()}"
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(staging)
    )
    parts = [name for name in store.list_children(spark, staging) if name.startswith("part-")]
    target = f"{base}/{period.file_name()}"
    _rename_over(spark, f"{staging}/{parts[0]}", target)
    fs, path = store._path(spark, staging)
    fs.delete(path, True)
    return target


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, line`` of a saved report file."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "line"))
    return lines.select(
        F.lit(name).alias("file_name"), (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def request_periods(requests: DataFrame) -> DataFrame:
    """Valid stored requests with their period and run date.

    ``request_id, run_date, first_day, last_day``; invalid requests are left
    out (see ``rejected_requests``).
    """
    run_date = utc_date(F.col("requested_at"))
    return (
        requests.where(periods.request_rejection(F.col("args")).isNull())
        .select("request_id", "args", run_date.alias("run_date"))
        .select(
            "request_id",
            "run_date",
            periods.request_first_day(F.col("args"), F.col("run_date")).alias("first_day"),
            periods.request_last_day(F.col("args"), F.col("run_date")).alias("last_day"),
        )
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """``request_id, reason`` of every malformed stored request."""
    reason = periods.request_rejection(F.col("args"))
    return requests.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def request_lines(requests: DataFrame, live_invoices: DataFrame, archived_invoices: DataFrame) -> DataFrame:
    """``request_id, line_no, line`` for every valid request, in one pass.

    Revenue is aggregated once per month, from the first to the last month
    that any request asks for; each request is expanded to the months of its
    period (empty when reversed) and equi-joined to those totals, which hold
    one row per month and are therefore small. Line numbers are counted within
    each request.
    """
    valid = request_periods(requests)
    first, last = valid.where("first_day <= last_day").agg(F.min("first_day"), F.max("last_day")).first()
    asked = periods.Period(first or _dt.date.max, last or _dt.date.min)
    months = (
        countable_invoices(live_invoices, archived_invoices, asked)
        .groupBy(month_start(F.col("invoice_date")).alias("month_day"))
        .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    )
    wanted = valid.select(
        "request_id",
        F.explode(
            F.when(
                F.col("first_day") <= F.col("last_day"),
                F.sequence(F.col("first_day"), F.trunc("last_day", "MM"), F.expr("interval 1 month")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("month_day"),
    )
    body = wanted.join(months, "month_day").select(
        "request_id",
        "month_day",
        F.concat_ws(
            " ", F.date_format("month_day", "MM"), F.date_format("month_day", "yyyy"), F.col("revenue").cast("string")
        ).alias("line"),
    )
    numbered = body.select(
        "request_id",
        (F.row_number().over(Window.partitionBy("request_id").orderBy("month_day")) + F.lit(3))
        .cast("int")
        .alias("line_no"),
        "line",
    )
    header = valid.select(
        "request_id",
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.concat(F.lit(HEADER_GENERATED), F.date_format("run_date", "dd/MM/yy")).alias("line")),
                F.struct(
                    F.lit(2).alias("line_no"),
                    F.concat(
                        F.lit(HEADER_PERIOD),
                        F.date_format("first_day", "MM/yy"),
                        F.lit(" au "),
                        F.date_format("last_day", "MM/yy"),
                    ).alias("line"),
                ),
                F.struct(F.lit(3).alias("line_no"), F.lit(HEADER_COLUMNS).alias("line")),
            )
        ).alias("h"),
    ).select("request_id", F.col("h.line_no").cast("int").alias("line_no"), F.col("h.line").alias("line"))
    return header.unionByName(numbered)


def write_request_reports(lines: DataFrame, out_dir: str) -> None:
    """Write one text file per request, ``request_id=<id>/part-*.txt``, lines in order."""
    (
        lines.repartition("request_id")
        .sortWithinPartitions("request_id", "line_no")
        .select("request_id", "line")
        .write.mode("errorifexists")
        .partitionBy("request_id")
        .option("lineSep", "\n")
        .text(out_dir)
    )
