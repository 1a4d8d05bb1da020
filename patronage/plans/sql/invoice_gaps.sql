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
d AS (SELECT CustomerID, InvoiceNo, CAST(min(InvoiceDate) AS DATE) AS invoice_day FROM obs GROUP BY CustomerID, InvoiceNo),
l AS (SELECT *, lag(invoice_day) OVER (PARTITION BY CustomerID ORDER BY invoice_day, InvoiceNo NULLS LAST) AS previous_invoice_day FROM d)
SELECT CustomerID, InvoiceNo, invoice_day, previous_invoice_day,
       CAST(invoice_day - previous_invoice_day AS BIGINT) AS gap_days
FROM l WHERE previous_invoice_day IS NOT NULL
