"""Migration to the normalized model: individual repairs, dry runs and the full migration."""

from shopwright.plans.migration.dry_runs import (
    compare_reports_after_migration,
    compare_revenue_after_migration,
    preview_rejections,
)
from shopwright.plans.migration.migrate import create_normalized_schema, migrate_model
from shopwright.plans.migration.repairs import (
    add_payment_recorded_at,
    backfill_orders,
    dedupe_reviews,
    extract_customer_status,
    standardize_names,
)
from shopwright.plans.migration.restructuring import (
    merge_duplicate_customers,
    normalize_addresses,
)

__all__ = [
    "create_normalized_schema",
    "migrate_model",
    "standardize_names",
    "extract_customer_status",
    "dedupe_reviews",
    "backfill_orders",
    "add_payment_recorded_at",
    "merge_duplicate_customers",
    "normalize_addresses",
    "preview_rejections",
    "compare_revenue_after_migration",
    "compare_reports_after_migration",
]
