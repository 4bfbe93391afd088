"""Approximate statistics within their stated error, and model quality on held-out data."""

from __future__ import annotations

import datetime as _dt

from ledgerwarden import jobs
from ledgerwarden.plans import analytics
from ledgerwarden.sources.tables import read_state

from compare import duck

IDENTITIES = """
WITH live_once AS (SELECT DISTINCT invoice_id, invoice_date, client_id FROM live_invoices),
ids AS (
  SELECT date_trunc('month', invoice_date) AS m, CAST(client_id AS VARCHAR) AS who FROM live_once l
  WHERE invoice_date IS NOT NULL AND client_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
  UNION ALL
  SELECT date_trunc('month', a.invoice_date), coalesce(CAST(c.client_id AS VARCHAR), a.anon_id)
  FROM archived_invoices a LEFT JOIN archived_clients c ON c.anon_id = a.anon_id WHERE a.invoice_date IS NOT NULL)
SELECT strftime(m, '%Y'), strftime(m, '%m'), count(DISTINCT who) FROM ids GROUP BY 1, 2
"""


def test_distinct_owners_within_five_percent(spark, sf001):
    exact = {(y, m): n for y, m, n in duck(sf001).execute(IDENTITIES).fetchall()}
    got = {(r.year, r.month): r.owners for r in jobs.approx_active_identities_per_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_amount_quantiles_are_present_values_near_their_rank(spark, sf001):
    con = duck(sf001)
    for r in jobs.approx_amount_quantiles_per_year(spark, sf001).collect():
        amounts = sorted(
            a for (a,) in con.execute(
                """WITH live_once AS (SELECT DISTINCT * FROM live_invoices)
                   SELECT amount FROM live_once l WHERE amount IS NOT NULL AND invoice_date IS NOT NULL
                     AND strftime(invoice_date, '%Y') = ? AND NOT EXISTS
                     (SELECT 1 FROM archived_invoices a WHERE a.invoice_id = l.invoice_id)
                   UNION ALL SELECT amount FROM archived_invoices WHERE strftime(invoice_date, '%Y') = ?""",
                [r.year, r.year],
            ).fetchall()
        )
        n = len(amounts)
        assert r.invoices == n
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert value in amounts
            ranks = [i for i, a in enumerate(amounts) if a == value]
            assert min(abs(i - q * n) for i in ranks + [ranks[0] + len(ranks)]) <= 0.01 * n + 1


def test_lapse_model_beats_chance_on_held_out_clients(spark, sf001):
    state = read_state(spark, sf001)
    scores, auc = analytics.lapse_risk(state, "2026-07-01")
    assert auc > 0.65
    assert scores.count() == state.live_clients.count()
    assert scores.where("lapse_probability < 0 OR lapse_probability > 1").count() == 0


def test_lapse_model_is_fitted_on_stored_rows(spark, sf0001, monkeypatch):
    pipeline, fitted = analytics.lapse_pipeline(), []
    fit = pipeline.fit
    monkeypatch.setattr(pipeline, "fit", lambda rows: fitted.append(rows) or fit(rows))
    monkeypatch.setattr(analytics, "lapse_pipeline", lambda: pipeline)
    analytics.lapse_risk(read_state(spark, sf0001), "2026-07-01")
    plan = fitted[0]._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_forecast_close_to_held_out_months(spark, sf001):
    state = read_state(spark, sf001)
    forecast = {(r.year, r.month): float(r.forecast) for r in analytics.forecast_revenue(state, "2025-07-01", 6).collect()}
    history = {
        (r.month_day.strftime("%Y"), r.month_day.strftime("%m")): r.revenue
        for r in analytics.revenue_history(state, _dt.date(2026, 1, 1)).collect()
    }
    assert len(forecast) == 6
    errors = [abs(forecast[k] - history[k]) / history[k] for k in forecast]
    assert sum(errors) / len(errors) < 0.35
