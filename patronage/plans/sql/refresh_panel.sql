WITH clean AS (
    SELECT CAST(date_trunc('month', ingested_at) AS DATE) AS delivery_month, CustomerID, CAST(InvoiceDate AS DATE) AS day
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND Quantity IS NOT NULL AND Quantity <> 0 AND InvoiceDate IS NOT NULL
      AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice) AND UnitPrice > 0
),
delivered AS (SELECT DISTINCT * FROM clean),
months AS (
    SELECT delivery_month, lag(delivery_month) OVER (ORDER BY delivery_month) AS previous_month,
           min(min(day)) OVER (ORDER BY delivery_month) AS d0, max(max(day)) OVER (ORDER BY delivery_month) AS d1
    FROM delivered GROUP BY delivery_month
),
grid AS (
    SELECT delivery_month, CAST(d0 + 180 + 30 * i AS DATE) AS cutoff_date
    FROM months, (SELECT CAST(range AS INTEGER) AS i FROM range(0, 10000)) AS r WHERE d0 + 180 + 30 * i <= d1 - 104
),
panel AS (
    SELECT DISTINCT g.delivery_month, g.cutoff_date, d.CustomerID FROM grid g JOIN delivered d
      ON d.delivery_month <= g.delivery_month AND d.day >= g.cutoff_date - 180 AND d.day < g.cutoff_date
),
earlier AS (SELECT m.delivery_month, p.cutoff_date, p.CustomerID FROM panel p JOIN months m ON m.previous_month = p.delivery_month),
members AS (
    SELECT delivery_month, cutoff_date, CustomerID, bool_or(is_new) AS after, bool_or(NOT is_new) AS before
    FROM (SELECT *, true AS is_new FROM panel UNION ALL SELECT *, false FROM earlier) AS both_panels GROUP BY ALL
),
revised AS (
    SELECT m.delivery_month, m.cutoff_date, m.CustomerID, m.after, m.before,
           coalesce(bool_or(d.day >= m.cutoff_date - 180 AND d.day < m.cutoff_date), false) AS features,
           coalesce(bool_or(d.day >= m.cutoff_date + 14 AND d.day < m.cutoff_date + 104), false) AS labels
    FROM members m LEFT JOIN delivered d USING (delivery_month, CustomerID) GROUP BY ALL
)
SELECT delivery_month, cutoff_date,
       count(*) FILTER (WHERE after AND NOT before) AS added_rows,
       count(*) FILTER (WHERE before AND NOT after) AS removed_rows,
       count(*) FILTER (WHERE after AND before AND features) AS feature_revisions,
       count(*) FILTER (WHERE after AND before AND labels) AS label_revisions
FROM revised GROUP BY ALL
HAVING count(*) FILTER (WHERE after <> before OR features OR labels) > 0
