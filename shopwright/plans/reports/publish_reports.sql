SELECT report, row_count, coalesce(amount, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'monthly_revenue', count(*), sum(gross_revenue) FROM ($monthly_revenue)
    UNION ALL SELECT 'top_products', count(*), sum(revenue) FROM ($top_products)
    UNION ALL SELECT 'cancellation_rate', count(*), sum(cancelled_count)::BIGINT
        FROM ($cancellation_rate)
    UNION ALL SELECT 'category_revenue', count(*), sum(revenue) FROM ($category_revenue)
    UNION ALL SELECT 'churn_risk', count(*), sum(days_inactive)::BIGINT FROM ($churn_risk)
    UNION ALL SELECT 'abc_curve', count(*), sum(revenue) FROM ($abc_curve)
    UNION ALL SELECT 'product_ratings', count(*), sum(review_count)::BIGINT FROM ($product_ratings)
    UNION ALL SELECT 'coupon_effectiveness', count(*), sum(use_count)::BIGINT
        FROM ($coupon_effectiveness)
    UNION ALL SELECT 'critical_stock', count(*), sum(net_stock)::BIGINT FROM ($critical_stock)
    UNION ALL SELECT 'payment_method_stats', count(*), sum(txn_count)::BIGINT
        FROM ($payment_method_stats)
) AS totals (report, row_count, amount)
