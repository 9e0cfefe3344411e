"""Business rules as Column -> Column functions.

Everything here compiles to JVM expressions inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

#: Debt age buckets by days overdue: upper bound (inclusive) and label; the
#: last bucket is open-ended.
BUCKET_LABELS = [
    (30, "0-30"),
    (60, "31-60"),
    (90, "61-90"),
    (180, "91-180"),
    (365, "181-365"),
    (None, "365+"),
]

#: Settlement discount bands, right-closed: (low, high] and label.
DISCOUNT_BANDS = [
    (0.0, 0.3, "0-30%"),
    (0.3, 0.5, "30-50%"),
    (0.5, 0.7, "50-70%"),
    (0.7, 1.0, "70%+"),
]

#: Contact outcomes that mean the debtor was reached (a right-party contact).
RIGHT_PARTY_OUTCOMES = [
    "promise_to_pay", "dispute", "refused_to_pay", "payment_made", "call_back_requested",
]

#: The reporting as-of date used when none is given.
DEFAULT_AS_OF = dt.date(2026, 6, 1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so it fails ``> 0`` and is skipped by aggregates."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def money(c) -> Column:
    """A double amount as decimal(18,2); NaN counts as missing."""
    return nan_to_null(c).cast(MONEY)


def round_half_even(c, places: int) -> Column:
    """Round a double half-to-even at ``places`` decimals: rint(x*10^n)/10^n.

    Scaling first and rounding to an integer matches NumPy's rounding of
    binary doubles, where ``bround`` would round the decimal expansion.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def pct(numerator, denominator, places: int = 2) -> Column:
    """numerator / denominator * 100 rounded half-to-even; null when the
    denominator is 0 or null."""
    ratio = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return round_half_even(ratio * F.lit(100.0), places)


def debt_age_bucket(days) -> Column:
    """Bucket label for days overdue; negatives fall in ``0-30``, null stays null."""
    days = _col(days)
    expr = None
    for upper, label in BUCKET_LABELS:
        cond = days <= F.lit(upper) if upper is not None else days > F.lit(365)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def discount_band(discount) -> Column:
    """Right-closed discount band label; 0, negatives, above 1, null and NaN get null."""
    d = nan_to_null(discount)
    expr = None
    for low, high, label in DISCOUNT_BANDS:
        cond = (d > F.lit(low)) & (d <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def month_key(date_col) -> Column:
    """Calendar month as ``yyyy-MM``; a null date gives a null month."""
    return F.date_format(_col(date_col), "yyyy-MM")


def norm_label(c) -> Column:
    """Trim surrounding spaces and lower-case; empty becomes null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v != F.lit(""), v)


def squash_label(c) -> Column:
    """Collapse runs of white space to one space, trim and lower-case."""
    v = F.lower(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))
    return F.when(v != F.lit(""), v)


def floored(c, floor: float) -> Column:
    """Raise a value to at least ``floor``; null stays null."""
    c = _col(c)
    return F.when(c < F.lit(floor), F.lit(floor).cast(MONEY)).otherwise(c)


def format_rand(c) -> Column:
    """'R' plus the amount with comma thousands separators and two decimals."""
    return F.concat(F.lit("R"), F.format_number(_col(c), 2))
