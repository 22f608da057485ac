"""Column expressions shared by the operators: text cleaning, timestamp
parsing, exact half-up rounding, price bands, risk tiers and seeded draws."""

from returnscope.functions.exprs import (
    clean_reason,
    floor_days_between,
    half_up,
    mean_half_up,
    norm_key,
    parse_ts,
    pct,
    price_band,
    risk_tier,
    title_words,
)

__all__ = [
    "clean_reason",
    "floor_days_between",
    "half_up",
    "mean_half_up",
    "norm_key",
    "parse_ts",
    "pct",
    "price_band",
    "risk_tier",
    "title_words",
]
