"""The ten business reports, and the job that publishes them together."""

from shopwright.plans.reports.customers import churn_risk, product_ratings
from shopwright.plans.reports.operations import (
    cancellation_rate,
    coupon_effectiveness,
    critical_stock,
    payment_method_stats,
)
from shopwright.plans.reports.publishing import publish_reports
from shopwright.plans.reports.revenue import (
    abc_curve,
    category_revenue,
    monthly_revenue,
    top_products,
)

__all__ = [
    "monthly_revenue",
    "top_products",
    "cancellation_rate",
    "category_revenue",
    "churn_risk",
    "abc_curve",
    "product_ratings",
    "coupon_effectiveness",
    "critical_stock",
    "payment_method_stats",
    "publish_reports",
]
