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
days AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS d FROM clean WHERE InvoiceDate IS NOT NULL),
spells AS (
    SELECT lead(d) OVER (PARTITION BY CustomerID ORDER BY d) AS back, coalesce(back, (SELECT max(d) FROM days)) - d AS silent_days FROM days
),
counts AS (
    SELECT t.silent_days, count(*) AS at_risk, count(*) FILTER (s.silent_days = t.silent_days AND back IS NOT NULL) AS returned
    FROM (SELECT DISTINCT silent_days FROM spells WHERE back IS NOT NULL) t JOIN spells s ON s.silent_days >= t.silent_days GROUP BY t.silent_days
),
curve AS (
    SELECT a.silent_days, any_value(a.at_risk) AS at_risk, any_value(a.returned) AS returned, product(1 - b.returned / b.at_risk) AS still_away
    FROM counts a JOIN counts b ON b.silent_days <= a.silent_days GROUP BY a.silent_days
)
SELECT silent_days, at_risk, returned, still_away,
       CASE WHEN still_away > 0 AND silent_days + 90 <= (SELECT max(silent_days) FROM spells)
            THEN 1 - (SELECT min(b.still_away) FROM curve b WHERE b.silent_days <= a.silent_days + 90) / still_away END AS return_chance
FROM curve a
