"""Constraint checks and cascading deletes that a relational database provides but Parquet lacks."""

from shopwright.plans.integrity.deletes import (
    delete_customers_cascade,
    delete_orders_cascade,
)
from shopwright.plans.integrity.feed_checks import (
    check_primary_keys,
    check_required,
    check_types,
    check_unique,
)
from shopwright.plans.integrity.quarantine import quarantine_orphans
from shopwright.plans.integrity.table_checks import (
    check_coupon_kind,
    check_foreign_keys,
    check_value_ranges,
    validate_model,
)

__all__ = [
    "check_required",
    "check_types",
    "check_primary_keys",
    "check_unique",
    "check_foreign_keys",
    "check_value_ranges",
    "check_coupon_kind",
    "validate_model",
    "quarantine_orphans",
    "delete_customers_cascade",
    "delete_orders_cascade",
]
