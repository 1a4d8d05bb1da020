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
scored AS (
    SELECT run_id, cutoff_date, CustomerID, churn_prob, spend_prob, pred_revenue_if_spend,
           spend_prob * pred_revenue_if_spend AS expected_revenue,
           (1.0 - churn_prob) * (spend_prob * pred_revenue_if_spend) AS expected_clv,
           churn_prob * (spend_prob * pred_revenue_if_spend) AS expected_loss
    FROM (
        SELECT DISTINCT run_id, cutoff_date, CustomerID,
               CASE WHEN isnan(churn_prob) THEN NULL ELSE churn_prob END AS churn_prob,
               CASE WHEN isnan(spend_prob) THEN NULL ELSE spend_prob END AS spend_prob,
               CASE WHEN isnan(pred_revenue_if_spend) THEN NULL ELSE pred_revenue_if_spend END AS pred_revenue_if_spend
        FROM score_snapshots
    )
),
store AS (
    SELECT s.* FROM scored s
    JOIN (SELECT cutoff_date, max(run_id) AS run_id FROM scored GROUP BY cutoff_date) m USING (cutoff_date, run_id)
),
long AS (
    SELECT cutoff_date, 'net_revenue_obs' AS variable, CAST(net_revenue_obs AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'avg_revenue_per_line_obs' AS variable, CAST(avg_revenue_per_line_obs AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'recency_days_obs' AS variable, CAST(recency_days_obs AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'tenure_days_obs' AS variable, CAST(tenure_days_obs AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'invoice_count_30d' AS variable, CAST(invoice_count_30d AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'invoice_count_90d' AS variable, CAST(invoice_count_90d AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'txn_count_30d' AS variable, CAST(txn_count_30d AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'net_revenue_30d' AS variable, CAST(net_revenue_30d AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'avg_days_between_invoices' AS variable, CAST(avg_days_between_invoices AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'return_ratio_obs' AS variable, CAST(return_ratio_obs AS DOUBLE) AS v FROM panel
    UNION ALL SELECT cutoff_date, 'churn_prob', churn_prob FROM store
),
vals AS (SELECT cutoff_date, variable, CASE WHEN isfinite(v) THEN v END AS v, coalesce(split = 'train', false) AS base FROM long LEFT JOIN split USING (cutoff_date)),
points AS (SELECT DISTINCT variable, round(v, 6) AS x FROM vals WHERE v IS NOT NULL),
cells AS (SELECT DISTINCT cutoff_date, variable FROM vals),
own AS (SELECT cutoff_date, variable, round(v, 6) AS x, count(*) AS n FROM vals WHERE v IS NOT NULL GROUP BY ALL),
pooled AS (SELECT variable, round(v, 6) AS x, count(*) AS n FROM vals WHERE v IS NOT NULL AND base GROUP BY ALL),
base_share AS (
    SELECT variable, x, sum(coalesce(n, 0)) OVER (PARTITION BY variable ORDER BY x) / nullif(sum(n) OVER (PARTITION BY variable), 0) AS f
    FROM points LEFT JOIN pooled USING (variable, x)
),
own_share AS (
    SELECT cutoff_date, variable, x, sum(coalesce(n, 0)) OVER (PARTITION BY cutoff_date, variable ORDER BY x) / nullif(sum(n) OVER (PARTITION BY cutoff_date, variable), 0) AS f
    FROM points JOIN cells USING (variable) LEFT JOIN own USING (cutoff_date, variable, x)
),
distance AS (SELECT o.cutoff_date, variable, max(abs(o.f - b.f)) AS drift FROM own_share o JOIN base_share b USING (variable, x) GROUP BY ALL)
SELECT cutoff_date, variable, count(*) AS row_count, count(*) - count(v) AS missing_count, avg(v) AS mean_value,
       any_value(baseline_mean) AS baseline_mean, any_value(drift) AS drift
FROM vals LEFT JOIN (SELECT variable, avg(v) AS baseline_mean FROM vals WHERE base GROUP BY variable) USING (variable)
LEFT JOIN distance USING (cutoff_date, variable) GROUP BY cutoff_date, variable
