"""Models trained on the shop's historical data and evaluated on held-out rows.

Each job writes its ``predictions`` and a one-row ``quality`` table, and returns the predictions.
"""

from shopwright.plans.predictions.outcomes import (
    predict_churn,
    predict_payment_approval,
)
from shopwright.plans.predictions.products import predict_ratings, suggest_categories

__all__ = [
    "predict_churn",
    "predict_payment_approval",
    "predict_ratings",
    "suggest_categories",
]
