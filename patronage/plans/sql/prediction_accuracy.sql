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
scored AS (
    SELECT run_id, cutoff_date, CustomerID, churn_prob, spend_prob, pred_revenue_if_spend,
           spend_prob * pred_revenue_if_spend AS expected_revenue,
           (1.0 - churn_prob) * (spend_prob * pred_revenue_if_spend) AS expected_clv,
           churn_prob * (spend_prob * pred_revenue_if_spend) AS expected_loss
    FROM (
        SELECT DISTINCT run_id, cutoff_date, CustomerID,
               CASE WHEN isnan(churn_prob) THEN NULL ELSE churn_prob END AS churn_prob,
               CASE WHEN isnan(spend_prob) THEN NULL ELSE spend_prob END AS spend_prob,
               CASE WHEN isnan(pred_revenue_if_spend) THEN NULL ELSE pred_revenue_if_spend END AS pred_revenue_if_spend
        FROM score_snapshots
    )
),
store AS (
    SELECT s.* FROM scored s
    JOIN (SELECT cutoff_date, max(run_id) AS run_id FROM scored GROUP BY cutoff_date) m USING (cutoff_date, run_id)
),
last AS (SELECT CAST(max(InvoiceDate) AS DATE) AS d FROM clean),
judged AS (
    SELECT s.cutoff_date, s.CustomerID, churn_prob, expected_revenue, CASE WHEN count(c.net_revenue) = 0 THEN 1 ELSE 0 END AS churned,
           greatest(coalesce(sum(net_revenue), 0), 0) AS revenue
    FROM store s CROSS JOIN last LEFT JOIN clean c ON c.CustomerID = s.CustomerID
      AND c.InvoiceDate >= CAST(s.cutoff_date + 14 AS TIMESTAMP) AND c.InvoiceDate < CAST(s.cutoff_date + 104 AS TIMESTAMP)
    WHERE s.cutoff_date + 104 <= d AND churn_prob IS NOT NULL AND expected_revenue IS NOT NULL
    GROUP BY ALL
),
ranks AS (SELECT *, rank() OVER (PARTITION BY cutoff_date ORDER BY churn_prob) + (count(*) OVER (PARTITION BY cutoff_date, churn_prob) - 1) / 2.0 AS r FROM judged),
figures AS (
    SELECT cutoff_date, count(*) AS judged, avg(churn_prob) AS mean_churn_prob, avg(churned) AS churn_rate,
           (sum(r * churned) - sum(churned) * (sum(churned) + 1) / 2.0) / nullif(sum(churned) * (count(*) - sum(churned)), 0) AS auc,
           sum(expected_revenue) AS predicted_revenue, sum(revenue) AS actual_revenue
    FROM ranks GROUP BY cutoff_date
),
sizes AS (SELECT cutoff_date, count(*) AS scored_customers FROM store GROUP BY cutoff_date)
SELECT cutoff_date, scored_customers, CASE WHEN cutoff_date + 104 <= d THEN coalesce(judged, 0) END AS judged_customers,
       mean_churn_prob, churn_rate, auc, predicted_revenue, actual_revenue
FROM sizes CROSS JOIN last LEFT JOIN figures USING (cutoff_date)
