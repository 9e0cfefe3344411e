"""Column-level business rules, all built from native Spark expressions."""

from recoverlake.functions.rules import (
    BUCKET_LABELS,
    DISCOUNT_BANDS,
    RIGHT_PARTY_OUTCOMES,
    debt_age_bucket,
    discount_band,
    floored,
    format_rand,
    money,
    month_key,
    nan_to_null,
    norm_label,
    pct,
    round_half_even,
    squash_label,
)

__all__ = [
    "BUCKET_LABELS", "DISCOUNT_BANDS", "RIGHT_PARTY_OUTCOMES", "debt_age_bucket",
    "discount_band", "floored", "format_rand", "money", "month_key", "nan_to_null",
    "norm_label", "pct", "round_half_even", "squash_label",
]
