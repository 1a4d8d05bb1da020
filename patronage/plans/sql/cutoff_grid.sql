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
b AS (SELECT CAST(min(InvoiceDate) AS DATE) AS d0, CAST(max(InvoiceDate) AS DATE) AS d1 FROM clean)
SELECT CAST(i AS INTEGER) AS cutoff_index, CAST(d0 + 180 + 30 * i AS DATE) AS cutoff_date
FROM b, (SELECT CAST(range AS INTEGER) AS i FROM range(0, 100000)) AS r
WHERE d0 + 180 + 30 * i <= d1 - 104
