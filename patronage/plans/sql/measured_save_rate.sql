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
members AS (
    SELECT campaign_id, CustomerID, assigned_at, is_control FROM (
        SELECT *, row_number() OVER (PARTITION BY campaign_id, CustomerID ORDER BY assigned_at, assignment_id) AS nth FROM campaign_contacts
    ) WHERE nth = 1
),
judged AS (
    SELECT campaign_id, is_control, CASE WHEN EXISTS (
        SELECT 1 FROM clean c WHERE c.CustomerID = m.CustomerID AND InvoiceNo IS NOT NULL
           AND CAST(InvoiceDate AS DATE) BETWEEN CAST(assigned_at AS DATE) + 14 AND CAST(assigned_at AS DATE) + 103) THEN 0 ELSE 1 END AS churned
    FROM members m
    WHERE CAST(assigned_at AS DATE) + 104 <= (SELECT CAST(max(InvoiceDate) AS DATE) FROM clean) AND EXISTS (
        SELECT 1 FROM clean c WHERE c.CustomerID = m.CustomerID
           AND CAST(InvoiceDate AS DATE) BETWEEN CAST(assigned_at AS DATE) - 180 AND CAST(assigned_at AS DATE) - 1)
),
rates AS (
    SELECT campaign_id, count(*) FILTER (NOT is_control) AS contacted_customers, count(*) FILTER (is_control) AS control_customers,
           avg(churned) FILTER (NOT is_control) AS contacted_churn_rate, avg(churned) FILTER (is_control) AS control_churn_rate
    FROM judged GROUP BY campaign_id
),
pooled AS (
    SELECT a.campaign_id, sum(b.contacted_customers * b.contacted_churn_rate) AS churned, sum(b.contacted_customers * b.control_churn_rate) AS expected
    FROM rates a JOIN rates b ON b.campaign_id <= a.campaign_id AND b.contacted_customers > 0 AND b.control_customers > 0 GROUP BY a.campaign_id
)
SELECT rates.*, 1 - contacted_churn_rate / nullif(control_churn_rate, 0) AS save_rate, 1 - churned / nullif(expected, 0) AS save_rate_to_date
FROM rates LEFT JOIN pooled USING (campaign_id)
