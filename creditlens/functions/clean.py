"""Value-cleaning column expressions. Each returns a ``Column`` so that many
of them fuse into one projection inside whole-stage code generation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as a true / false flag; matching is exact and case-sensitive.
TRUE_FLAGS = ["Y", "Yes", "True"]
FALSE_FLAGS = ["N", "No", "False"]

# Day offset the source uses for "not employed" / "no date".
DAYS_SENTINEL = 365243

# Credit types and statuses kept as they are; anything else becomes "Other".
KEPT_CREDIT_TYPES = ["Consumer credit", "Credit card", "Mortgage"]
KEPT_CREDIT_STATUSES = ["Active", "Closed"]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def flag_to_int(col, strict: bool = False) -> Column:
    """1 for Y/Yes/True, 0 for N/No/False. Other text and null give 0, or null
    with ``strict`` so that callers can reject them."""
    c = _c(col)
    other = F.lit(None).cast("bigint") if strict else F.lit(0).cast("bigint")
    return (F.when(c.isin(TRUE_FLAGS), F.lit(1).cast("bigint"))
            .when(c.isin(FALSE_FLAGS), F.lit(0).cast("bigint"))
            .otherwise(other))


def sentinel_to_null(col, sentinel: int = DAYS_SENTINEL) -> Column:
    """The sentinel day offset becomes null; the result is double."""
    c = _c(col).cast("double")
    return F.when(c == F.lit(float(sentinel)), F.lit(None).cast("double")).otherwise(c)


def keep_or_other(col, kept: list[str], other: str = "Other") -> Column:
    """The value if it is exactly one of ``kept``, else ``other`` (null too)."""
    c = _c(col)
    return F.when(c.isin(kept), c).otherwise(F.lit(other))


def collapse_credit_type(col="credit_type") -> Column:
    return keep_or_other(col, KEPT_CREDIT_TYPES)


def collapse_credit_status(col="credit_active") -> Column:
    return keep_or_other(col, KEPT_CREDIT_STATUSES)


def credit_usage(amount="amt_credit_sum", limit="amt_credit_sum_limit") -> Column:
    """Amount over limit; null when either is null or the limit is 0."""
    return F.try_divide(_c(amount).cast("double"), _c(limit).cast("double"))


def credit_duration(days_credit="days_credit", days_end="days_enddate_fact") -> Column:
    """Days from opening to actual end, sign kept (normally negative)."""
    return _c(days_credit).cast("double") - _c(days_end).cast("double")


def age_years(days_birth="days_birth") -> Column:
    """Age in years from a negative day offset, one decimal, half to even."""
    return F.bround(-_c(days_birth).cast("double") / F.lit(365.25), 1)


def clip(col, lo: Column, hi: Column) -> Column:
    """``min(max(v, lo), hi)`` that keeps null values null (``least`` and
    ``greatest`` would otherwise turn a null into a bound)."""
    c = _c(col).cast("double")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(c, lo), hi))


_NAME_DROP = re.compile(r"[^A-Za-z0-9_]+")


def clean_name(text: str) -> str:
    """Spaces become ``_``; other characters outside ``[A-Za-z0-9_]`` go."""
    return _NAME_DROP.sub("", str(text).replace(" ", "_"))


def clean_name_col(col) -> Column:
    """Column version of :func:`clean_name`."""
    return F.regexp_replace(F.replace(_c(col), F.lit(" "), F.lit("_")), r"[^A-Za-z0-9_]+", "")


def unique_names(names: list[str]) -> list[str]:
    """Make names unique ignoring case by adding ``_2``, ``_3``... in order."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = n.lower()
        if k in seen:
            seen[k] += 1
            cand = f"{n}_{seen[k]}"
            while cand.lower() in seen:
                seen[k] += 1
                cand = f"{n}_{seen[k]}"
            seen[cand.lower()] = 1
            out.append(cand)
        else:
            seen[k] = 1
            out.append(n)
    return out
