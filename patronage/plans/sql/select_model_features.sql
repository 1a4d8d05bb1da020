SELECT CAST(position AS INTEGER) AS position, feature FROM (VALUES (1, 'net_revenue_obs'), (2, 'avg_revenue_per_line_obs'), (3, 'recency_days_obs'), (4, 'tenure_days_obs'), (5, 'invoice_count_30d'), (6, 'invoice_count_90d'), (7, 'txn_count_30d'), (8, 'net_revenue_30d'), (9, 'avg_days_between_invoices'), (10, 'return_ratio_obs')) v(position, feature)
