"""Load the raw feed into tables: individual transformations, merges and the batch loader."""

from shopwright.plans.loading.batches import load_batches, load_batches_twice
from shopwright.plans.loading.corrections import suggest_label_corrections
from shopwright.plans.loading.derivations import (
    apply_defaults,
    assign_ids,
    flag_primary_address,
    resolve_keys,
    snapshot_prices,
)
from shopwright.plans.loading.merges import insert_coupon_uses_if_absent, upsert_reviews
from shopwright.plans.loading.revenue_refresh import refresh_monthly_revenue

__all__ = [
    "load_batches",
    "load_batches_twice",
    "apply_defaults",
    "assign_ids",
    "resolve_keys",
    "suggest_label_corrections",
    "snapshot_prices",
    "flag_primary_address",
    "insert_coupon_uses_if_absent",
    "upsert_reviews",
    "refresh_monthly_revenue",
]
