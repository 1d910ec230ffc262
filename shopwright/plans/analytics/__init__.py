"""Customer, product and category hierarchy analytics that extend the ten reports."""

from shopwright.plans.analytics.categories import (
    category_best_sellers,
    category_roots,
    category_subtree_revenue,
)
from shopwright.plans.analytics.customers import (
    approx_active_customers,
    cohort_retention,
    customer_activity,
)
from shopwright.plans.analytics.payments import approx_ticket_quantiles
from shopwright.plans.analytics.products import (
    products_bought_together,
    rating_distribution,
    restock_priorities,
    supplier_margin,
)

__all__ = [
    "customer_activity",
    "cohort_retention",
    "approx_active_customers",
    "rating_distribution",
    "supplier_margin",
    "restock_priorities",
    "products_bought_together",
    "category_best_sellers",
    "category_roots",
    "category_subtree_revenue",
    "approx_ticket_quantiles",
]
