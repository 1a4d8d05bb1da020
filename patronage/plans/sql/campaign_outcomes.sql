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
revenue AS (
    SELECT campaign_id, m.CustomerID, is_control, coalesce(sum(net_revenue), 0) AS revenue
    FROM members m LEFT JOIN clean c ON c.CustomerID = m.CustomerID AND c.InvoiceDate >= assigned_at AND c.InvoiceDate < assigned_at + INTERVAL 90 DAY
    GROUP BY ALL
),
groups AS (
    SELECT campaign_id, count(*) FILTER (NOT is_control) AS contacted_customers, count(*) FILTER (is_control) AS control_customers,
           coalesce(sum(revenue) FILTER (NOT is_control), 0.0) AS contacted_revenue, coalesce(sum(revenue) FILTER (is_control), 0.0) AS control_revenue,
           avg(revenue) FILTER (NOT is_control) AS contacted_mean, avg(revenue) FILTER (is_control) AS control_mean
    FROM revenue GROUP BY campaign_id
)
SELECT *, contacted_customers * (contacted_mean - control_mean) AS incremental_revenue FROM groups
