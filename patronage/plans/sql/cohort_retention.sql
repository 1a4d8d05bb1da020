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
active AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month FROM clean WHERE InvoiceDate IS NOT NULL),
first AS (SELECT CustomerID, min(month) AS cohort_month FROM active GROUP BY CustomerID),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM first GROUP BY cohort_month)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       any_value(s.cohort_customers) AS cohort_customers, count(*) AS active_customers,
       count(*) / any_value(s.cohort_customers) AS retention
FROM active a JOIN first f USING (CustomerID) JOIN sizes s USING (cohort_month)
GROUP BY f.cohort_month, a.month
