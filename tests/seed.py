"""The worked example: ten clients and 21 invoices, with results known by hand.

Names and emails are made up for the tests.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from ledgerwarden import schemas
from ledgerwarden.schemas import State

D = _dt.date

# invoice_id, client_id, invoice_date, amount
INVOICES = [
    (1, 1, D(2024, 1, 15), "150.50"),
    (2, 1, D(2024, 3, 22), "230.75"),
    (3, 2, D(2024, 6, 10), "89.99"),
    (4, 2, D(2024, 8, 5), "456.20"),
    (5, 3, D(2025, 1, 12), "125.00"),
    (6, 3, D(2025, 2, 28), "340.80"),
    (7, 4, D(2025, 5, 14), "78.50"),
    (8, 4, D(2025, 9, 20), "567.30"),
    (9, 5, D(2025, 11, 3), "190.00"),
    (10, 5, D(2026, 1, 8), "425.60"),
    (11, 6, D(2020, 3, 15), "200.00"),
    (12, 6, D(2020, 6, 22), "150.00"),
    (13, 7, D(2019, 11, 10), "300.50"),
    (14, 7, D(2020, 1, 18), "450.75"),
    (15, 8, D(2018, 8, 5), "180.00"),
    (16, 8, D(2019, 12, 20), "220.30"),
    (17, 9, D(2010, 5, 12), "500.00"),
    (18, 9, D(2011, 9, 18), "350.25"),
    (19, 10, D(2012, 3, 22), "280.60"),
    (20, 10, D(2013, 7, 14), "420.90"),
    (21, 1, D(2014, 11, 30), "190.40"),
]

AS_OF = "2026-01-15"


def client_rows(ids=range(1, 11)):
    created = _dt.datetime(2020, 1, 1)
    return [
        (i, f"Name{i}", f"First{i}", f"client{i}@example.com", f"{i} rue Test", f"hash{i}", created) for i in ids
    ]


def invoice_rows(rows=INVOICES):
    return [(i, Decimal(a) if a is not None else None, d, c) for i, c, d, a in rows]


def seed_state(spark, invoices=INVOICES, clients=None, archived_clients=(), archived_invoices=()) -> State:
    return State(
        spark.createDataFrame(clients if clients is not None else client_rows(), schemas.LIVE_CLIENTS),
        spark.createDataFrame(invoice_rows(invoices), schemas.LIVE_INVOICES),
        spark.createDataFrame(list(archived_clients), schemas.ARCHIVED_CLIENTS),
        spark.createDataFrame(list(archived_invoices), schemas.ARCHIVED_INVOICES),
    )


def totals(df):
    rows = df.collect()
    return len(rows), sum((r.amount for r in rows), Decimal("0.00"))
