"""Pseudonymisation of identifying columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space.
OUTER_BLANKS = r"(?U)^\s+|\s+$"


def normalise_email(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, OUTER_BLANKS, ""))


def email_token(c: str | Column, secret: str) -> Column:
    """Lower-case hex SHA-256 of 'secret:' + the trimmed, lower-cased address; null stays null.

    The secret keeps tokens from being recomputed from a list of known addresses."""
    norm = normalise_email(c)
    return F.when(norm.isNotNull(), F.sha2(F.concat(F.lit(secret + ":"), norm), 256))
