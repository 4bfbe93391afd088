"""Declared schemas, constraints and column classes of the two tiers.

The live tier holds ``live_clients`` and ``live_invoices``; the archive tier
holds ``archived_clients`` and ``archived_invoices``. Every job reads these
with the schemas below, never by inference, so a landed file with a wrong
type fails at read time instead of silently changing meaning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)

LIVE_CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("password_hash", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LIVE_INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("client_id", T.LongType()),
    ]
)

ARCHIVED_CLIENTS = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("anon_id", T.StringType()),
        T.StructField("archived_at", T.TimestampType()),
    ]
)

ARCHIVED_INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("anon_id", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("archived_at", T.TimestampType()),
    ]
)

INVOICE_INTAKE = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("amount_text", T.StringType()),
        T.StructField("invoice_date_text", T.StringType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("args", T.ArrayType(T.StringType())),
    ]
)

# Intake ledgers: invoices accepted from the order feed, with the ids they
# were given, and refused messages with the first rule they break.
INTAKE_ACCEPTED = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

INTAKE_QUARANTINE = T.StructType(
    [
        T.StructField("intake_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("amount_text", T.StringType()),
        T.StructField("invoice_date_text", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Latest live invoice per owner, kept up to date by the jobs that add invoices.
CLIENT_ACTIVITY = T.StructType([T.StructField("client_id", T.LongType()), T.StructField("last_invoice_date", T.DateType())])

_SIGNUP_FORM = [field for field in LIVE_CLIENTS.fields if field.name != "client_id"]
CLIENT_SIGNUPS = T.StructType([T.StructField("signup_id", T.LongType()), *_SIGNUP_FORM])
SIGNUP_QUARANTINE = T.StructType([*CLIENT_SIGNUPS.fields, T.StructField("status", T.StringType())])
SIGNUP_LEDGER = T.StructType(
    [
        T.StructField("signup_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("client_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

TABLES = {
    "live_clients": LIVE_CLIENTS,
    "live_invoices": LIVE_INVOICES,
    "archived_clients": ARCHIVED_CLIENTS,
    "archived_invoices": ARCHIVED_INVOICES,
    "invoice_intake": INVOICE_INTAKE,
    "report_requests": REPORT_REQUESTS,
    "intake_accepted": INTAKE_ACCEPTED,
    "intake_quarantine": INTAKE_QUARANTINE,
    "client_activity": CLIENT_ACTIVITY,
    "client_signups": CLIENT_SIGNUPS,
    "signup_ledger": SIGNUP_LEDGER,
    "signup_quarantine": SIGNUP_QUARANTINE,
}

STATE_TABLES = ("live_clients", "live_invoices", "archived_clients", "archived_invoices")

# Primary key (first column) of each stored table.
PRIMARY_KEYS = {
    "live_clients": "client_id",
    "live_invoices": "invoice_id",
    "archived_clients": "client_id",
    "archived_invoices": "invoice_id",
}

# Required (NOT NULL) columns of the declared schema.
REQUIRED = {
    "live_clients": ("client_id", "last_name", "first_name", "email", "password_hash"),
    "live_invoices": ("invoice_id", "amount", "invoice_date", "client_id"),
    "archived_clients": ("client_id", "anon_id"),
    "archived_invoices": ("invoice_id", "anon_id", "amount", "invoice_date"),
}

# Declared maximum lengths, in characters, of bounded string columns.
MAX_LENGTH = {
    "live_clients": {"last_name": 100, "first_name": 100, "email": 255, "password_hash": 255},
    "live_invoices": {},
    "archived_clients": {"anon_id": 36},
    "archived_invoices": {"anon_id": 36},
}

# Sensitivity class of every column. Only key, pseudonym and non-personal
# columns may leave the live tier; personal and unclassified ones are dropped.
COLUMN_CLASSES = {
    "live_clients": {
        "client_id": "key",
        "last_name": "indirect",
        "first_name": "indirect",
        "email": "direct",
        "address": "location",
        "password_hash": "confidential",
        "created_at": "unclassified",
    },
    "live_invoices": {
        "invoice_id": "key",
        "amount": "non-personal",
        "invoice_date": "non-personal",
        "client_id": "indirect",
    },
    "archived_clients": {
        "client_id": "key",
        "anon_id": "pseudonym",
        "archived_at": "non-personal",
    },
    "archived_invoices": {
        "invoice_id": "key",
        "anon_id": "pseudonym",
        "amount": "non-personal",
        "invoice_date": "non-personal",
        "archived_at": "unclassified",
    },
}

KEPT_CLASSES = ("key", "pseudonym", "non-personal")

# Personal columns of a client: none of them may ever reach an archive table.
PERSONAL_COLUMNS = ("last_name", "first_name", "email", "address", "password_hash", "created_at")

# Retention policy: clients stay live 3 years after their last invoice,
# invoices stay live 10 years, the archive keeps everything 10 years in total.
INACTIVE_YEARS = 3
INVOICE_YEARS = 10
TOTAL_YEARS = 10

@dataclass(frozen=True)
class State:
    """The four tables of both tiers, as DataFrames."""

    live_clients: DataFrame
    live_invoices: DataFrame
    archived_clients: DataFrame
    archived_invoices: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **tables: DataFrame) -> "State":
        current = {name: self.table(name) for name in STATE_TABLES}
        current.update(tables)
        return State(**current)
