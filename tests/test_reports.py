"""Revenue reports on the worked example, report text and files, periods."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

import pytest

from ledgerwarden import schemas
from ledgerwarden.functions import periods
from ledgerwarden.plans import reports
from ledgerwarden.sources import store

from seed import client_rows, seed_state

D = _dt.date


@pytest.fixture(scope="module")
def seed(spark):
    return seed_state(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_single_month(seed):
    got = rows(reports.single_month_report(seed.live_invoices, seed.archived_invoices, "202502"))
    assert got == [("02", "2025", Decimal("340.80"))]


def test_previous_month(seed):
    got = rows(reports.previous_month_report(seed.live_invoices, seed.archived_invoices, "2026-02-01"))
    assert got == [("01", "2026", Decimal("425.60"))]


def test_month_without_invoices(seed):
    assert rows(reports.single_month_report(seed.live_invoices, seed.archived_invoices, "202512")) == []


def test_whole_year_covers_all_months(seed):
    got = rows(reports.annual_report(seed.live_invoices, seed.archived_invoices, 2025))
    assert [r[0] for r in got] == ["01", "02", "05", "09", "11"]
    assert sum(r[2] for r in got) == Decimal("1301.60")


def test_long_range_is_ordered(seed):
    got = rows(reports.revenue_report(seed.live_invoices, seed.archived_invoices, "2010-01", "2026-01"))
    assert len(got) == 21 and sum(r[2] for r in got) == Decimal("5898.34")
    assert got == sorted(got, key=lambda r: (r[1], r[0]))


def test_union_keeps_equal_invoices_and_sums_to_zero(spark):
    anon = "0f0e0d0c-0b0a-4908-8706-050403020100"
    state = seed_state(
        spark,
        invoices=[(1, 1, D(2025, 4, 2), "10.00"), (2, 1, D(2025, 4, 3), "-10.00"), (3, 1, D(2025, 5, 1), "7.00")],
        clients=client_rows([1]),
        archived_clients=[(2, anon, None)],
        archived_invoices=[(9, anon, Decimal("7.00"), D(2025, 5, 1), None)],
    )
    got = rows(reports.revenue_report(state.live_invoices, state.archived_invoices, "2025-04", "2025-05"))
    assert got == [("04", "2025", Decimal("0.00")), ("05", "2025", Decimal("14.00"))]


def test_month_bounds_and_year_order(spark):
    days = [D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 29), D(2024, 3, 1), D(2024, 12, 5), D(2025, 1, 5)]
    state = seed_state(spark, invoices=[(i, 1, d, "1.00") for i, d in enumerate(days, 1)], clients=client_rows([1]))
    feb = rows(reports.single_month_report(state.live_invoices, state.archived_invoices, "202402"))
    assert feb == [("02", "2024", Decimal("2.00"))]
    order = rows(reports.revenue_report(state.live_invoices, state.archived_invoices, "2024-12", "2025-01"))
    assert [(r[1], r[0]) for r in order] == [("2024", "12"), ("2025", "01")]


def test_reversed_range_is_empty(seed):
    assert rows(reports.revenue_report(seed.live_invoices, seed.archived_invoices, "2025-03", "2025-01")) == []


@pytest.mark.parametrize("bad", ["2025", "202513", "2025-3", " 202502", "abcdef"])
def test_bad_periods_raise(bad):
    with pytest.raises(ValueError):
        periods.single_month(bad) if "-" not in bad else periods.month_range(bad, bad)


def test_previous_month_from_month_ends():
    assert periods.previous_month("2026-03-31") == periods.Period(D(2026, 2, 1), D(2026, 2, 28))
    assert periods.previous_month("2026-01-15") == periods.Period(D(2025, 12, 1), D(2025, 12, 31))


GOLDEN = "Rapport généré le 15/01/26\nPériode : 01/25 au 03/25\nMois, année, CA TTC\n01 2025 125.00\n02 2025 340.80\n"


def test_golden_report_file_byte_for_byte(spark, seed):
    period = periods.month_range("2025-01", "2025-03")
    revenue = reports.revenue_for_period(seed.live_invoices, seed.archived_invoices, period)
    lines = reports.render_report(spark, revenue, period, "2026-01-15")
    folder = store.new_work_dir(spark, "report")
    path = reports.write_report(spark, lines, folder, period)
    assert os.path.basename(path) == "report-25-01-to-25-03.txt"
    local = path.removeprefix("file:")
    with open(local, encoding="utf-8") as handle:
        assert handle.read() == GOLDEN
    again = reports.write_report(spark, lines, folder, period)
    assert again == path
    assert [n for n in store.list_children(spark, folder) if not n.startswith(".")] == ["report-25-01-to-25-03.txt"]
    back = rows(reports.read_report(spark, path))
    assert back[0] == ("report-25-01-to-25-03.txt", 1, "Rapport généré le 15/01/26") and len(back) == 5


def test_request_batch_renders_each_request(spark, seed):
    requests = spark.createDataFrame(
        [
            (1, _dt.datetime(2026, 2, 1, 3, 0), []),
            (2, _dt.datetime(2026, 2, 2, 9, 0), ["202502"]),
            (3, _dt.datetime(2026, 2, 2, 9, 0), ["2025-03", "2025-01"]),
            (4, _dt.datetime(2026, 2, 2, 9, 0), ["2025-13", "2025-01"]),
            (5, _dt.datetime(2026, 2, 2, 9, 0), ["2025-01", "2025-02", "2025-03"]),
            (6, _dt.datetime(2026, 2, 2, 9, 0), [" 202502"]),
        ],
        schemas.REPORT_REQUESTS,
    )
    lines = reports.request_lines(requests, seed.live_invoices, seed.archived_invoices)
    by_request = {}
    for r in lines.orderBy("request_id", "line_no").collect():
        by_request.setdefault(r.request_id, []).append(r.line)
    assert by_request[1] == ["Rapport généré le 01/02/26", "Période : 01/26 au 01/26", "Mois, année, CA TTC", "01 2026 425.60"]
    assert by_request[2][-1] == "02 2025 340.80"
    assert len(by_request[3]) == 3
    assert set(by_request) == {1, 2, 3}
    rejected = {r.request_id: r.reason for r in reports.rejected_requests(requests).collect()}
    assert rejected == {4: "month", 5: "argument_count", 6: "format"}


def test_period_from_command_line_arguments():
    assert periods.from_args([], "2026-03-31") == periods.previous_month("2026-03-31")
    assert periods.from_args(["202502"], "2026-03-31") == periods.single_month("202502")
    assert periods.from_args(["2025-01", "2025-03"], "2026-03-31").label() == "01/25 au 03/25"
    with pytest.raises(ValueError):
        periods.from_args(["2025-01", "2025-02", "2025-03"], "2026-03-31")
