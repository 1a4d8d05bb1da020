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
w AS (
    SELECT CAST(max(InvoiceDate) AS DATE) - 104 AS e FROM clean
),
obs AS (
    SELECT c.*, w.e FROM clean c, w
    WHERE c.InvoiceDate >= CAST(w.e - 180 AS TIMESTAMP) AND c.InvoiceDate < CAST(w.e AS TIMESTAMP)
),
base AS (
    SELECT CustomerID,
           count(*) AS txn_count_obs,
           count(DISTINCT InvoiceNo) AS invoice_count_obs,
           sum(gross_revenue) AS gross_revenue_obs,
           sum(return_revenue) AS return_revenue_obs,
           sum(net_revenue) AS net_revenue_obs,
           avg(net_revenue) AS avg_revenue_per_line_obs,
           max(InvoiceDate) AS last_purchase_date_obs,
           min(InvoiceDate) AS first_purchase_date_obs,
           CAST(any_value(e) - CAST(max(InvoiceDate) AS DATE) AS BIGINT) AS recency_days_obs,
           CAST(any_value(e) - CAST(min(InvoiceDate) AS DATE) AS BIGINT) AS tenure_days_obs,
           count(DISTINCT CAST(InvoiceDate AS DATE)) AS active_days_obs,
           count(DISTINCT CASE WHEN InvoiceDate >= CAST(e - 30 AS TIMESTAMP) THEN InvoiceNo END) AS invoice_count_30d,
           count(DISTINCT CASE WHEN InvoiceDate >= CAST(e - 90 AS TIMESTAMP) THEN InvoiceNo END) AS invoice_count_90d,
           count(CASE WHEN InvoiceDate >= CAST(e - 30 AS TIMESTAMP) THEN 1 END) AS txn_count_30d,
           count(CASE WHEN InvoiceDate >= CAST(e - 90 AS TIMESTAMP) THEN 1 END) AS txn_count_90d,
           sum(CASE WHEN InvoiceDate >= CAST(e - 30 AS TIMESTAMP) THEN net_revenue ELSE 0 END) AS net_revenue_30d,
           sum(CASE WHEN InvoiceDate >= CAST(e - 90 AS TIMESTAMP) THEN net_revenue ELSE 0 END) AS net_revenue_90d
    FROM obs GROUP BY CustomerID
),
invd AS (SELECT CustomerID, InvoiceNo, CAST(min(InvoiceDate) AS DATE) AS invoice_day FROM obs GROUP BY CustomerID, InvoiceNo),
gaps AS (
    SELECT CustomerID, invoice_day - lag(invoice_day) OVER (PARTITION BY CustomerID ORDER BY invoice_day, InvoiceNo) AS gap
    FROM invd
),
cad AS (SELECT CustomerID, avg(gap) AS avg_days_between_invoices FROM gaps GROUP BY CustomerID),
features AS (
    SELECT b.*, CAST(c.avg_days_between_invoices AS DOUBLE) AS avg_days_between_invoices,
           CASE WHEN b.gross_revenue_obs > 0 THEN b.return_revenue_obs / b.gross_revenue_obs ELSE 0.0 END AS return_ratio_obs
    FROM base b JOIN cad c USING (CustomerID)
)
SELECT CustomerID, txn_count_obs, invoice_count_obs, gross_revenue_obs, return_revenue_obs, net_revenue_obs, avg_revenue_per_line_obs, first_purchase_date_obs, last_purchase_date_obs, recency_days_obs, tenure_days_obs, active_days_obs FROM features
