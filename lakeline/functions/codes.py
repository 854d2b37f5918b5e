"""Checks and normal forms for postal codes, e-mail addresses and phone numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_well_formed_code(code: Column) -> Column:
    """True when the code is exactly eight ASCII digits."""
    return code.rlike(r"\A[0-9]{8}\z")


def normal_email(email: Column) -> Column:
    """Lower-cased e-mail without white space around it; null when empty."""
    e = F.lower(F.regexp_replace(email, r"\A\s+|\s+\z", ""))
    return F.when(e != "", e)


def normal_phone(phone: Column) -> Column:
    """Digits only; null when no digit is left."""
    p = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(p != "", p)
