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
m AS (SELECT CAST(max(InvoiceDate) AS DATE) AS d FROM clean)
SELECT CAST(d - 284 AS DATE) AS observation_start, CAST(d - 104 AS DATE) AS observation_end,
       CAST(d - 104 AS DATE) AS gap_start, CAST(d - 90 AS DATE) AS gap_end,
       CAST(d - 90 AS DATE) AS prediction_start, CAST(d AS DATE) AS prediction_end
FROM m
