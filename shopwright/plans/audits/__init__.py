"""Audits of the implicit business rules that the legacy database does not declare."""

from shopwright.plans.audits.customers import (
    duplicate_customer_groups,
    reviews_without_purchase,
)
from shopwright.plans.audits.findings import (
    audit_findings,
    audit_timeline,
    over_reserved_stock,
    snapshot_drift,
)
from shopwright.plans.audits.orders import (
    audit_coupon_uses,
    audit_delivery_addresses,
    order_totals,
    reconcile_payments,
)
from shopwright.plans.audits.prices import rebuild_price_history

__all__ = [
    "audit_findings",
    "audit_timeline",
    "snapshot_drift",
    "rebuild_price_history",
    "over_reserved_stock",
    "order_totals",
    "reconcile_payments",
    "audit_coupon_uses",
    "audit_delivery_addresses",
    "reviews_without_purchase",
    "duplicate_customer_groups",
]
