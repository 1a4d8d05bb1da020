WITH clean AS (
    SELECT *,
           Quantity * UnitPrice AS line_revenue,
           greatest(Quantity * UnitPrice, 0.0) AS gross_revenue,
           greatest(-(Quantity * UnitPrice), 0.0) AS return_revenue,
           Quantity * UnitPrice AS net_revenue,
           coalesce(starts_with(InvoiceNo, 'C'), false) AS is_cancelled
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND Quantity <> 0
      AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
),
b AS (SELECT CAST(min(InvoiceDate) AS DATE) AS d0, CAST(max(InvoiceDate) AS DATE) AS d1 FROM clean),
g AS (SELECT CAST(d0 + 180 + 30 * i AS DATE) AS c FROM b, (SELECT CAST(range AS INTEGER) AS i FROM range(0, 100000)) AS r WHERE d0 + 180 + 30 * i <= d1 - 104),
obs AS (
    SELECT g.c AS cutoff_date, t.* FROM g JOIN clean t
      ON t.InvoiceDate >= CAST(g.c - 180 AS TIMESTAMP) AND t.InvoiceDate < CAST(g.c AS TIMESTAMP)
),
base AS (
    SELECT cutoff_date, CustomerID,
           count(*) AS txn_count_obs,
           count(DISTINCT InvoiceNo) AS invoice_count_obs,
           sum(gross_revenue) AS gross_revenue_obs,
           sum(return_revenue) AS return_revenue_obs,
           sum(net_revenue) AS net_revenue_obs,
           avg(net_revenue) AS avg_revenue_per_line_obs,
           max(InvoiceDate) AS last_purchase_date_obs,
           min(InvoiceDate) AS first_purchase_date_obs,
           CAST(cutoff_date - CAST(max(InvoiceDate) AS DATE) AS BIGINT) AS recency_days_obs,
           CAST(cutoff_date - CAST(min(InvoiceDate) AS DATE) AS BIGINT) AS tenure_days_obs,
           count(DISTINCT CAST(InvoiceDate AS DATE)) AS active_days_obs,
           count(DISTINCT CASE WHEN InvoiceDate >= CAST(cutoff_date - 30 AS TIMESTAMP) THEN InvoiceNo END) AS invoice_count_30d,
           count(DISTINCT CASE WHEN InvoiceDate >= CAST(cutoff_date - 90 AS TIMESTAMP) THEN InvoiceNo END) AS invoice_count_90d,
           count(CASE WHEN InvoiceDate >= CAST(cutoff_date - 30 AS TIMESTAMP) THEN 1 END) AS txn_count_30d,
           count(CASE WHEN InvoiceDate >= CAST(cutoff_date - 90 AS TIMESTAMP) THEN 1 END) AS txn_count_90d,
           sum(CASE WHEN InvoiceDate >= CAST(cutoff_date - 30 AS TIMESTAMP) THEN net_revenue ELSE 0 END) AS net_revenue_30d,
           sum(CASE WHEN InvoiceDate >= CAST(cutoff_date - 90 AS TIMESTAMP) THEN net_revenue ELSE 0 END) AS net_revenue_90d
    FROM obs GROUP BY cutoff_date, CustomerID
),
invd AS (
    SELECT cutoff_date, CustomerID, InvoiceNo, CAST(min(InvoiceDate) AS DATE) AS invoice_day
    FROM obs GROUP BY cutoff_date, CustomerID, InvoiceNo
),
gaps AS (
    SELECT cutoff_date, CustomerID,
           invoice_day - lag(invoice_day) OVER (PARTITION BY cutoff_date, CustomerID ORDER BY invoice_day, InvoiceNo) AS gap
    FROM invd
),
cad AS (SELECT cutoff_date, CustomerID, avg(gap) AS avg_days_between_invoices FROM gaps GROUP BY cutoff_date, CustomerID),
fut AS (
    SELECT f.cutoff_date, f.CustomerID, count(t.InvoiceNo) AS future_line_count, sum(t.net_revenue) AS future_net_revenue
    FROM base f
    LEFT JOIN clean t ON f.CustomerID = t.CustomerID
        AND t.InvoiceDate >= CAST(f.cutoff_date + 14 AS TIMESTAMP) AND t.InvoiceDate < CAST(f.cutoff_date + 104 AS TIMESTAMP)
    GROUP BY f.cutoff_date, f.CustomerID
),
panel AS (
SELECT b.cutoff_date, b.CustomerID, txn_count_obs, invoice_count_obs, gross_revenue_obs, return_revenue_obs, net_revenue_obs,
       avg_revenue_per_line_obs, last_purchase_date_obs, first_purchase_date_obs, recency_days_obs, tenure_days_obs,
       active_days_obs, invoice_count_30d, invoice_count_90d, txn_count_30d, txn_count_90d, net_revenue_30d, net_revenue_90d,
       CAST(c.avg_days_between_invoices AS DOUBLE) AS avg_days_between_invoices,
       CASE WHEN gross_revenue_obs > 0 THEN return_revenue_obs / gross_revenue_obs ELSE 0.0 END AS return_ratio_obs,
       coalesce(u.future_net_revenue, 0.0) AS revenue_pred_window,
       CAST(CASE WHEN u.future_line_count > 0 THEN 0 ELSE 1 END AS INTEGER) AS churn_label
FROM base b JOIN cad c USING (cutoff_date, CustomerID) JOIN fut u USING (cutoff_date, CustomerID)
),
cuts AS (
    SELECT cutoff_date, row_number() OVER (ORDER BY cutoff_date) AS i, count(*) OVER () AS n
    FROM (SELECT DISTINCT cutoff_date FROM panel)
),
split AS (SELECT cutoff_date, CASE WHEN i <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM cuts),
rows AS (SELECT p.*, s.split FROM panel p JOIN split s USING (cutoff_date)),
t AS (
    SELECT cutoff_date, CustomerID, churn_label AS y, revenue_pred_window,
           CAST(recency_days_obs AS DOUBLE) / (CAST(recency_days_obs AS DOUBLE) + 60.0) AS churn_prob,
           CAST(recency_days_obs AS DOUBLE) / (CAST(recency_days_obs AS DOUBLE) + 60.0) * revenue_pred_window AS risk_score
    FROM rows WHERE split = 'test'
),
c AS (SELECT 'net_revenue_obs' AS feature_a, 'avg_revenue_per_line_obs' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'recency_days_obs' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'tenure_days_obs' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'invoice_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'invoice_count_90d' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_obs' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_obs AS DOUBLE)) OR isinf(CAST(net_revenue_obs AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_obs AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'recency_days_obs' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'tenure_days_obs' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'invoice_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'invoice_count_90d' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_revenue_per_line_obs' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(avg_revenue_per_line_obs AS DOUBLE)) OR isinf(CAST(avg_revenue_per_line_obs AS DOUBLE)) THEN NULL ELSE CAST(avg_revenue_per_line_obs AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'tenure_days_obs' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'invoice_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'invoice_count_90d' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'recency_days_obs' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(recency_days_obs AS DOUBLE)) OR isinf(CAST(recency_days_obs AS DOUBLE)) THEN NULL ELSE CAST(recency_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'invoice_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'invoice_count_90d' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'tenure_days_obs' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(tenure_days_obs AS DOUBLE)) OR isinf(CAST(tenure_days_obs AS DOUBLE)) THEN NULL ELSE CAST(tenure_days_obs AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_30d' AS feature_a, 'invoice_count_90d' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_30d' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_30d' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_30d' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_30d' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_30d AS DOUBLE)) OR isinf(CAST(invoice_count_30d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_90d' AS feature_a, 'txn_count_30d' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END, CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_90d' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_90d' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'invoice_count_90d' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(invoice_count_90d AS DOUBLE)) OR isinf(CAST(invoice_count_90d AS DOUBLE)) THEN NULL ELSE CAST(invoice_count_90d AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'txn_count_30d' AS feature_a, 'net_revenue_30d' AS feature_b, corr(CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'txn_count_30d' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'txn_count_30d' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(txn_count_30d AS DOUBLE)) OR isinf(CAST(txn_count_30d AS DOUBLE)) THEN NULL ELSE CAST(txn_count_30d AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_30d' AS feature_a, 'avg_days_between_invoices' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END, CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'net_revenue_30d' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(net_revenue_30d AS DOUBLE)) OR isinf(CAST(net_revenue_30d AS DOUBLE)) THEN NULL ELSE CAST(net_revenue_30d AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel UNION ALL SELECT 'avg_days_between_invoices' AS feature_a, 'return_ratio_obs' AS feature_b, corr(CASE WHEN isnan(CAST(avg_days_between_invoices AS DOUBLE)) OR isinf(CAST(avg_days_between_invoices AS DOUBLE)) THEN NULL ELSE CAST(avg_days_between_invoices AS DOUBLE) END, CASE WHEN isnan(CAST(return_ratio_obs AS DOUBLE)) OR isinf(CAST(return_ratio_obs AS DOUBLE)) THEN NULL ELSE CAST(return_ratio_obs AS DOUBLE) END) AS r FROM panel)
SELECT feature_a, feature_b, round(abs(r), 3) AS abs_corr FROM c WHERE r IS NOT NULL AND NOT isnan(r) AND abs(r) > 0.85
