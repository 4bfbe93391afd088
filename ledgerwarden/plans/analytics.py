"""Approximate statistics, lapse risk and revenue forecasting.

The sketches are Spark's built-in ones: HyperLogLog++ for distinct counts
(``approx_count_distinct``) and Greenwald-Khanna summaries for quantiles
(``percentile_approx``). Both merge partial results from every task, so
the shuffle carries one small sketch per group and task, never the rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwarden.functions.dates import as_date, month_start, month_text, year_text
from ledgerwarden.operators.activity import last_activity
from ledgerwarden.operators.invoices import countable_invoices, live_not_archived
from ledgerwarden.operators.revenue import revenue_totals
from ledgerwarden.schemas import MONEY_SUM, State
from ledgerwarden.sources import store

QUANTILES = [0.5, 0.9, 0.99]
QUANTILE_ACCURACY = 10_000


def monthly_identities(state: State, months: list[_dt.date] | None = None) -> DataFrame:
    """``month_day, identity``: who paid in each month, once per tier.

    A live invoice's identity is its client; an archived invoice's is the
    client of its pseudonym, else the pseudonym itself. Pairs may repeat;
    the archive's pairs are made distinct before its pseudonyms are
    resolved, so a very large account weighs one row per month in that join.
    With ``months``, only invoices of those months are read; live copies are
    still checked against every archived id.
    """
    live_rows = state.live_invoices
    archived_rows = state.archived_invoices
    if months is not None:
        wanted = month_start(F.col("invoice_date")).isin([F.lit(m) for m in months])
        live_rows = live_rows.where(wanted)
        archived_rows = archived_rows.where(wanted)
    live = (
        live_not_archived(live_rows, state.archived_invoices)
        .where(F.col("invoice_date").isNotNull() & F.col("client_id").isNotNull())
        .select(month_start(F.col("invoice_date")).alias("month_day"), F.col("client_id").cast("string").alias("identity"))
    )
    owners = state.archived_clients.select(F.col("anon_id").alias("_anon"), F.col("client_id").alias("_owner"))
    archived = (
        archived_rows.where(F.col("invoice_date").isNotNull())
        .select(month_start(F.col("invoice_date")).alias("month_day"), "anon_id")
        .distinct()
        .join(owners, F.col("anon_id") == F.col("_anon"), "left")
        .select("month_day", F.coalesce(F.col("_owner").cast("string"), F.col("anon_id")).alias("identity"))
    )
    return live.unionByName(archived)


def active_identities_per_month(state: State) -> DataFrame:
    """``year, month, owners``: distinct paying clients per month.

    Pairs of month and identity are made distinct before they are counted,
    so a very large client costs one row per month and task, and every month
    is counted the same way.
    """
    pairs = monthly_identities(state).distinct()
    return (
        pairs.groupBy("month_day")
        .agg(F.count(F.lit(1)).alias("owners"))
        .select(year_text(F.col("month_day")).alias("year"), month_text(F.col("month_day")).alias("month"), "owners")
    )


def archive_growth(archived_clients: DataFrame, archived_invoices: DataFrame) -> DataFrame:
    """``basis, year, clients, invoices, revenue`` of the archive, by run year and by invoice year.

    By invoice year, a client counts in every year that one of its invoices has.
    """
    run_year, invoice_year = F.date_format("archived_at", "yyyy"), F.date_format("invoice_date", "yyyy")
    none = F.lit(0).cast("long")
    own = archived_clients.select("anon_id").join(
        archived_invoices.select("anon_id", invoice_year.alias("year")).distinct(), "anon_id"
    )
    parts = [
        archived_clients.select(F.lit("run_year").alias("basis"), run_year.alias("year"), F.lit(1).alias("c"), none.alias("i"), F.lit(None).cast("decimal(10,2)").alias("amount")),
        archived_invoices.select(F.lit("run_year"), run_year, none, F.lit(1), "amount"),
        archived_invoices.select(F.lit("invoice_year"), invoice_year, none, F.lit(1), "amount"),
        own.select(F.lit("invoice_year"), "year", F.lit(1), none, F.lit(None).cast("decimal(10,2)")),
    ]
    return (
        reduce(DataFrame.union, parts)
        .groupBy("basis", "year")
        .agg(
            F.sum("c").alias("clients"),
            F.sum("i").alias("invoices"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        )
    )


def cohort_revenue(state: State) -> DataFrame:
    """``cohort, year, clients, invoices, revenue``: clients by the year of their first invoice.

    A client is followed across both tiers through its pseudonym; a pseudonym
    without a client stands for itself. Invoices are summed per owner and year
    before pseudonyms are resolved, so a large account weighs a row per year.
    """
    counted = F.col("amount").isNotNull() & F.col("invoice_date").isNotNull()
    sums = [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("sum")]
    year = year_text(F.col("invoice_date")).alias("year")
    live = live_not_archived(state.live_invoices, state.archived_invoices).where(counted & F.col("client_id").isNotNull())
    owners = state.archived_clients.groupBy("anon_id").agg(F.min("client_id").alias("client_id"))
    archived = state.archived_invoices.where(counted).groupBy("anon_id", year).agg(*sums).join(owners, "anon_id", "left")
    unmatched = F.when(F.col("client_id").isNull(), F.col("anon_id"))
    both = live.groupBy("client_id", year).agg(*sums).withColumn("anon", F.lit(None).cast("string")).unionByName(
        archived.select("client_id", "year", "n", "sum", unmatched.alias("anon"))
    )
    yearly = both.groupBy("client_id", "anon", "year").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    first = F.min("year").over(Window.partitionBy("client_id", "anon"))
    return (
        yearly.withColumn("cohort", first)
        .groupBy("cohort", "year")
        .agg(F.count(F.lit(1)).alias("clients"), F.sum("n").alias("invoices"), F.sum("sum").cast(MONEY_SUM).alias("revenue"))
    )


def amount_quantiles_per_year(state: State) -> DataFrame:
    """``year, invoices, p50, p90, p99`` of invoice amounts per calendar year."""
    invoices = countable_invoices(state.live_invoices, state.archived_invoices)
    quantiles = F.percentile_approx("amount", QUANTILES, QUANTILE_ACCURACY)
    return (
        invoices.groupBy(year_text(F.col("invoice_date")).alias("year"))
        .agg(F.count(F.lit(1)).alias("invoices"), quantiles.alias("_q"))
        .select(
            "year",
            "invoices",
            F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,2)").alias("p99"),
        )
    )


def inactivity_quantiles(state: State, as_of: str | _dt.date) -> DataFrame:
    """``clients, p50, p90, p99`` of days since the last invoice of live clients."""
    day = F.lit(as_date(as_of))
    days = (
        last_activity(state.live_clients, state.live_invoices)
        .where(F.col("last_invoice_date").isNotNull() & (F.col("last_invoice_date") <= day))
        .select(F.datediff(day, F.col("last_invoice_date")).alias("days"))
    )
    quantiles = F.percentile_approx("days", QUANTILES, QUANTILE_ACCURACY)
    return days.agg(F.count(F.lit(1)).alias("clients"), quantiles.alias("_q")).select(
        "clients",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


# Lapse risk

FEATURES = ["days_since_last", "invoices_1y", "invoices_3y", "amount_3y", "tenure_days", "mean_amount"]


def identity_invoices(state: State) -> DataFrame:
    """``identity, invoice_date, amount``: the invoices of both tiers by client.

    Archived invoices are attributed to the client of their pseudonym.
    """
    live = live_not_archived(state.live_invoices, state.archived_invoices).where(
        F.col("client_id").isNotNull() & F.col("invoice_date").isNotNull()
    ).select(F.col("client_id").alias("identity"), "invoice_date", "amount")
    owners = state.archived_clients.select(F.col("anon_id").alias("_anon"), F.col("client_id").alias("identity"))
    archived = (
        state.archived_invoices.where(F.col("invoice_date").isNotNull())
        .join(owners, F.col("anon_id") == F.col("_anon"))
        .select("identity", "invoice_date", "amount")
    )
    return live.unionByName(archived)


def client_features(invoices: DataFrame, at: _dt.date) -> DataFrame:
    """Per client active at ``at`` (an invoice in the 3 years before): history features."""
    day = F.lit(at)
    past = invoices.where(F.col("invoice_date") <= day)
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    in_1y = F.col("invoice_date") >= F.add_months(day, -12)
    in_3y = F.col("invoice_date") >= F.add_months(day, -36)
    return (
        past.groupBy("identity")
        .agg(
            F.max("invoice_date").alias("_last"),
            F.min("invoice_date").alias("_first"),
            F.count(F.when(in_1y, 1)).alias("invoices_1y"),
            F.count(F.when(in_3y, 1)).alias("invoices_3y"),
            F.sum(F.when(in_3y, amount)).alias("amount_3y"),
            F.avg(amount).alias("mean_amount"),
        )
        .where(F.col("_last") >= F.add_months(day, -36))
        .select(
            "identity",
            F.datediff(day, F.col("_last")).cast("double").alias("days_since_last"),
            F.col("invoices_1y").cast("double").alias("invoices_1y"),
            F.col("invoices_3y").cast("double").alias("invoices_3y"),
            F.coalesce("amount_3y", F.lit(0.0)).alias("amount_3y"),
            F.datediff(day, F.col("_first")).cast("double").alias("tenure_days"),
            F.coalesce("mean_amount", F.lit(0.0)).alias("mean_amount"),
        )
    )


def lapse_labels(invoices: DataFrame, at: _dt.date) -> DataFrame:
    """1 for clients with no invoice from ``at`` - 2 years to ``at`` + 1 year.

    A client active at ``at`` with none in that window has, one year
    later, no invoice in its last three years: it lapsed within the year.
    """
    window = (F.col("invoice_date") >= F.add_months(F.lit(at), -24)) & (F.col("invoice_date") <= F.add_months(F.lit(at), 12))
    return invoices.groupBy("identity").agg(
        F.when(F.count(F.when(window, 1)) == 0, 1.0).otherwise(0.0).alias("label")
    )


def lapse_training_set(invoices: DataFrame, as_of: str | _dt.date) -> DataFrame:
    """Clients active one year before ``as_of``, with features then and the lapse label since."""
    train_at = _dt.date(as_date(as_of).year - 1, as_date(as_of).month, min(as_date(as_of).day, 28))
    return client_features(invoices, train_at).join(lapse_labels(invoices, train_at), "identity")


def lapse_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model])


def lapse_risk(state: State, as_of: str | _dt.date, seed: int = 7) -> tuple[DataFrame, float]:
    """Score every live client's risk of lapsing into the archive within a year.

    A logistic regression is trained on clients' situation one year before
    ``as_of`` and whether they lapsed since, with a fifth of them held out
    to measure the area under the ROC curve. Returns the scores -
    ``client_id, active, days_since_last, invoices_3y, lapse_probability`` -
    and that held-out AUC. Clients already inactive score 1.

    The invoices by client and the training set are stored: fitting passes over the
    training set many times, and each pass would join and aggregate both tiers again.
    """
    invoices = store.stored(identity_invoices(state), "client-invoices")
    training = store.stored(lapse_training_set(invoices, as_of), "lapse-training")
    train, test = training.randomSplit([0.8, 0.2], seed=seed)
    model = lapse_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = float(evaluator.evaluate(model.transform(test)))
    current = client_features(invoices, as_date(as_of))
    scored = model.transform(current).select(
        F.col("identity").alias("client_id"),
        "days_since_last",
        "invoices_3y",
        vector_to_array("probability")[1].alias("lapse_probability"),
    )
    clients = state.live_clients.select("client_id")
    result = clients.join(scored, "client_id", "left").select(
        "client_id",
        F.col("lapse_probability").isNotNull().alias("active"),
        "days_since_last",
        "invoices_3y",
        F.coalesce("lapse_probability", F.lit(1.0)).alias("lapse_probability"),
    )
    return result, auc


# Revenue forecast


def revenue_history(state: State, before: _dt.date) -> DataFrame:
    """``month_day, revenue`` of every month of both tiers before month ``before``."""
    totals = revenue_totals(countable_invoices(state.live_invoices, state.archived_invoices))
    return totals.select(
        F.to_date(F.concat_ws("-", "year", "month", F.lit("01"))).alias("month_day"),
        F.col("revenue").cast("double").alias("revenue"),
    ).where(F.col("month_day") < F.lit(before.replace(day=1)))


def _month_features(df: DataFrame, origin: _dt.date) -> DataFrame:
    return df.withColumn("t", F.months_between("month_day", F.lit(origin)).cast("double")).withColumn(
        "month_of_year", (F.month("month_day") - 1).cast("double")
    )


def forecast_revenue(
    state: State, as_of: str | _dt.date, horizon: int = 6, half_life_months: int = 36
) -> DataFrame:
    """``year, month, forecast``: revenue expected in the ``horizon`` months from ``as_of``.

    A linear trend with one level per calendar month, fitted on every complete
    month of both tiers (one row per month, so the fit is small whatever the
    data size). A month weighs half as much as one ``half_life_months`` later.
    """
    start = as_date(as_of).replace(day=1)
    history = _month_features(revenue_history(state, start), start)
    history = history.withColumn("weight", F.pow(F.lit(2.0), F.col("t") / half_life_months))
    spark = history.sparkSession
    future = spark.range(horizon).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("month_day"))
    future = _month_features(future, start)
    encoder = OneHotEncoder(inputCols=["month_of_year"], outputCols=["season"], dropLast=True)
    assembler = VectorAssembler(inputCols=["t", "season"], outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="revenue", weightCol="weight", regParam=0.0)
    model = Pipeline(stages=[encoder, assembler, regression]).fit(history)
    return model.transform(future).select(
        year_text(F.col("month_day")).alias("year"),
        month_text(F.col("month_day")).alias("month"),
        F.col("prediction").cast(MONEY_SUM).alias("forecast"),
    )
