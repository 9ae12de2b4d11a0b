"""Salary text to numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsift.functions.text import col_

# Currencies and units, tried in this order; the first one found anywhere in
# the upper-cased text wins.
CURRENCIES = ["PLN", "EUR", "USD", "GBP"]
UNITS = ["HOUR", "MONTH", "YEAR"]

# ASCII digits with one optional fraction; a comma is a decimal mark.
_NUMBER = r"([0-9]+(?:[.,][0-9]+)?)"


def _first_token(upper: Column, tokens: list[str]) -> Column:
    expr = None
    for t in tokens:
        cond = upper.contains(t)
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr


def salary_columns(salary: Column | str) -> dict[str, Column]:
    """``salary_min``, ``salary_max``, ``salary_avg``, ``currency``, ``unit``.

    Only ASCII spaces are removed first, so no-break spaces split numbers.
    The first two numbers in text order are min and max (not sorted); one
    number is both.  Null or empty text gives nulls everywhere.
    """
    raw = col_(salary)
    s = F.regexp_replace(raw, " ", "")
    upper = F.upper(s)
    nums = F.regexp_extract_all(s, F.lit(_NUMBER), 1)
    first = F.get(nums, 0)
    second = F.coalesce(F.get(nums, 1), first)
    lo = F.regexp_replace(first, ",", ".").cast("double")
    hi = F.regexp_replace(second, ",", ".").cast("double")
    absent = raw.isNull() | (raw == "")
    return {
        "salary_min": F.when(~absent, lo),
        "salary_max": F.when(~absent, hi),
        "salary_avg": F.when(~absent, (lo + hi) / 2),
        "currency": F.when(~absent, _first_token(upper, CURRENCIES)),
        "unit": F.when(~absent, _first_token(upper, UNITS)),
    }
