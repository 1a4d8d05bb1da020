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
fut AS (
    SELECT f.CustomerID, count(t.InvoiceNo) AS future_line_count, sum(t.net_revenue) AS future_net_revenue
    FROM (SELECT DISTINCT CustomerID, e FROM obs) f
    LEFT JOIN clean t ON f.CustomerID = t.CustomerID
        AND t.InvoiceDate >= CAST(f.e + 14 AS TIMESTAMP) AND t.InvoiceDate < CAST(f.e + 104 AS TIMESTAMP)
    GROUP BY f.CustomerID
)
SELECT CustomerID, coalesce(future_net_revenue, 0.0) AS revenue_pred_window,
       CAST(CASE WHEN future_line_count > 0 THEN 0 ELSE 1 END AS INTEGER) AS churn_label FROM fut
