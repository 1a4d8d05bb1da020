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
weights AS (SELECT * FROM (VALUES (1.0::DOUBLE), (0.9), (0.8), (0.7), (0.6), (0.5), (0.0)) t(w_loss)),
loss_list AS (
    SELECT CustomerID FROM (
        SELECT CustomerID, row_number() OVER (ORDER BY expected_loss DESC NULLS LAST, CustomerID) AS r FROM ranked) WHERE r <= 500
),
lists AS (
    SELECT * FROM (
        SELECT w.w_loss, 1.0 - w.w_loss AS w_clv, r.CustomerID, r.expected_clv, r.expected_loss,
               row_number() OVER (PARTITION BY w.w_loss
                                  ORDER BY w.w_loss * r.loss_rank + (1.0 - w.w_loss) * r.clv_rank DESC NULLS LAST, r.CustomerID) AS rn
        FROM weights w, ranked r) WHERE rn <= 500
),
s AS (
    SELECT w.w_loss, 1.0 - w.w_loss AS w_clv, count(l.CustomerID) AS targeted,
           0.15 * coalesce(sum(l.expected_loss), 0.0) AS expected_prevented_loss,
           CASE WHEN count(l.CustomerID) > 0
                THEN (0.15 * coalesce(sum(l.expected_loss), 0.0) - count(l.CustomerID) * 1.0) / (count(l.CustomerID) * 1.0) END AS roi,
           avg(l.expected_clv) AS avg_expected_clv_targeted, avg(l.expected_loss) AS avg_expected_loss_targeted,
           CAST(count(CASE WHEN l.CustomerID IN (SELECT CustomerID FROM loss_list) THEN 1 END) AS DOUBLE)
             / greatest(count(l.CustomerID), 1) AS overlap_vs_loss_only
    FROM weights w LEFT JOIN lists l USING (w_loss) GROUP BY w.w_loss
)
SELECT *, CAST(row_number() OVER (ORDER BY round(roi, 9) DESC NULLS LAST, w_loss DESC) AS INTEGER) AS roi_rank FROM s
