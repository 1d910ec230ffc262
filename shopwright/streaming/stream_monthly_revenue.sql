SELECT * FROM ($monthly_revenue)
