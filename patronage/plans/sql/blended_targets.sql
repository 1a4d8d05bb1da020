WITH scored AS (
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
latest AS (SELECT * FROM store WHERE cutoff_date = (SELECT max(cutoff_date) FROM store)),
loss_ranks AS (
    SELECT expected_loss,
           (rank() OVER (ORDER BY expected_loss) - 1 + (count(*) OVER (PARTITION BY expected_loss) + 1) / 2.0)
             / count(*) OVER () AS loss_rank
    FROM latest WHERE expected_loss IS NOT NULL
),
clv_ranks AS (
    SELECT expected_clv,
           (rank() OVER (ORDER BY expected_clv) - 1 + (count(*) OVER (PARTITION BY expected_clv) + 1) / 2.0)
             / count(*) OVER () AS clv_rank
    FROM latest WHERE expected_clv IS NOT NULL
),
ranked AS (
    SELECT l.*, lr.loss_rank, cr.clv_rank
    FROM latest l
    LEFT JOIN (SELECT DISTINCT * FROM loss_ranks) lr USING (expected_loss)
    LEFT JOIN (SELECT DISTINCT * FROM clv_ranks) cr USING (expected_clv)
),
loss_list AS (
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY expected_loss DESC NULLS LAST, CustomerID) AS target_rank,
               CustomerID, cutoff_date, churn_prob, spend_prob, expected_revenue, expected_clv, expected_loss
        FROM ranked) WHERE target_rank <= 500
),
blended_list AS (
    SELECT * FROM (
        SELECT row_number() OVER (ORDER BY 0.7 * loss_rank + 0.3 * clv_rank DESC NULLS LAST, CustomerID) AS target_rank,
               CustomerID, cutoff_date, churn_prob, spend_prob, expected_revenue, expected_clv, expected_loss,
               loss_rank, clv_rank, 0.7 * loss_rank + 0.3 * clv_rank AS blended_score
        FROM ranked) WHERE target_rank <= 500
)
SELECT * FROM blended_list
