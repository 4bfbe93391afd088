"""Text expressions: pseudonyms, email keys and typed amounts and dates."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical lower- or upper-case UUID text: 8-4-4-4-12 hexadecimal digits.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# Typed amounts: optional minus, digits, then a point or a comma and one or
# two decimals, once the blank, no-break and narrow no-break spaces are gone.
AMOUNT_PATTERN = r"^-?[0-9]+([.,][0-9]{1,2})?\z"
AMOUNT_SPACES = r"[\x{0020}\x{00A0}\x{202F}]"
AMOUNT_LIMIT = 100_000_000

# Typed invoice dates: ISO or day/month/year.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DMY_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def random_uuid() -> Column:
    """A fresh random version-4 UUID, lower case, drawn from a secure source.

    Unlike ``uuid()``, it has no seed in the plan, so the values cannot be
    replayed. It changes on every evaluation: store the result before two
    tables rely on the same value.
    """
    return F.expr("reflect('java.util.UUID', 'randomUUID')")


def parse_amount(text: Column) -> Column:
    """The typed amount as decimal(10,2), or NULL when it is not valid."""
    compact = F.regexp_replace(text, AMOUNT_SPACES, "")
    number = F.regexp_replace(compact, ",", ".").try_cast(T.DecimalType(38, 2))
    valid = compact.rlike(AMOUNT_PATTERN) & (F.abs(number) < F.lit(AMOUNT_LIMIT))
    return F.when(valid, number.cast(T.DecimalType(10, 2)))


def parse_invoice_date(text: Column) -> Column:
    """The typed date, or NULL unless it is a real ``YYYY-MM-DD`` or ``DD/MM/YYYY`` date."""
    return (
        F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(DMY_DATE_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))
    )


def with_email_key(df: DataFrame, column: str = "email", out: str = "email_key") -> DataFrame:
    """Add the email compared without case or accents.

    The key is the text after Unicode case folding, canonical decomposition
    and removal of combining marks; white space is kept. Plain ASCII
    addresses, nearly all of them, are folded JVM-side with ``lower``; only
    the others go through an Arrow-batched Python function.
    """
    def fold(value: str | None) -> str | None:
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFD", value.casefold())
        return "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))

    def fold_batch(values: pd.Series) -> pd.Series:
        return values.map(fold)

    fold_udf = F.pandas_udf(fold_batch, T.StringType())
    ascii_only = F.col(column).rlike(r"^[\x00-\x7F]*\z")
    plain = df.where(ascii_only).withColumn(out, F.lower(F.col(column)))
    other = df.where(~ascii_only).withColumn(out, fold_udf(F.col(column)))
    return plain.unionByName(other)
