"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<name>.sql`` file is one SELECT over the raw feeds (registered as
views under their feed names) or over other named results. ``statement``
assembles a file with everything it depends on as a WITH clause, so a test
can run it with DuckDB over the same Parquet files and compare the rows with
the Spark job's output.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Named results each SQL file reads, besides the raw feeds.
DEPENDS: dict[str, list[str]] = {
    "first_review": [],
    "median_rating": ["first_review"],
    "order_details": ["first_review", "median_rating"],
    "fill_rating_median": ["first_review", "median_rating"],
    "monthly_refund_trend": ["revenue_leakage"],
    "high_risk_refund_quartiles": ["fraud_analysis"],
    "value_counts_fraud_flag": ["fraud_analysis"],
    "refund_quartiles": ["fraud_analysis"],
    "policy_recovery_estimate": ["order_details", "seller_performance"],
    "incremental_revenue_leakage": ["revenue_leakage"],
    "listing_review": ["order_details", "clean_category_names"],
    "load_marts": ["customer_profile", "product_analysis", "fraud_analysis", "revenue_leakage"],
    "export_marts_csv": ["customer_profile", "product_analysis", "fraud_analysis",
                         "revenue_leakage"],
}

# Results computed from the raw feeds alone.
RAW_ONLY = ["attach_return_fields", "clean_category_names", "days_to_return_range",
            "dedupe_payments", "dedupe_reviews", "dedupe_return_requests", "donor_reason_pool",
            "donor_refund_pool", "drop_incomplete_items", "join_orders_items",
            "late_delivery_flags", "normalize_order_status", "parse_order_dates",
            "refund_exceeds_payment", "repair_return_days", "stream_line_dedupe",
            "stream_return_refunds", "stream_review_ratings", "ingest_raw_sources",
            "profile_nulls", "order_time_risk_features", "refund_lag_distribution",
            "reconcile_refund_payouts"]
DEPENDS.update({name: [] for name in RAW_ONLY})


def _deps(name: str) -> list[str]:
    deps = DEPENDS.get(name, ["order_details"])
    if name in ("load_marts", "export_marts_csv"):
        deps = ["order_details", *deps]
    return deps


def text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip()


def _ordered(name: str, seen: list[str]) -> list[str]:
    for dep in _deps(name):
        if dep not in seen:
            _ordered(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def statement(name: str) -> str:
    """One SQL statement computing ``name`` from the raw feed views."""
    order = _ordered(name, [])
    ctes = ",\n".join(f"{dep} AS (\n{text(dep)}\n)" for dep in order[:-1])
    body = text(name)
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
