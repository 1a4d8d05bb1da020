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
plans AS (
    SELECT *,
           cost_per_customer > 0 AND budget_eur >= 0 AND max_customers > 0 AND save_rate BETWEEN 0 AND 1
             AND w_loss IS NOT NULL AND w_clv IS NOT NULL AS is_valid
    FROM campaign_plans
),
valid AS (
    -- floor division of doubles as Python does it: (a - fmod(a, b)) / b, rounded to the nearest whole number
    SELECT plan_id, save_rate, cost_per_customer, w_loss, w_clv,
           greatest(0, least(max_customers,
               CAST(CASE WHEN (budget_eur - fmod(budget_eur, cost_per_customer)) / cost_per_customer
                              - floor((budget_eur - fmod(budget_eur, cost_per_customer)) / cost_per_customer) > 0.5
                         THEN floor((budget_eur - fmod(budget_eur, cost_per_customer)) / cost_per_customer) + 1
                         ELSE floor((budget_eur - fmod(budget_eur, cost_per_customer)) / cost_per_customer) END AS BIGINT))) AS k
    FROM plans WHERE is_valid
),
loss_lists AS (
    SELECT * FROM (
        SELECT v.plan_id, r.CustomerID, r.expected_loss,
               row_number() OVER (PARTITION BY v.plan_id ORDER BY r.expected_loss DESC NULLS LAST, r.CustomerID) AS rn, v.k
        FROM valid v, ranked r) WHERE rn <= k
),
blended_lists AS (
    SELECT * FROM (
        SELECT v.plan_id, r.CustomerID, r.expected_loss,
               row_number() OVER (PARTITION BY v.plan_id
                                  ORDER BY v.w_loss * r.loss_rank + v.w_clv * r.clv_rank DESC NULLS LAST, r.CustomerID) AS rn, v.k
        FROM valid v, ranked r) WHERE rn <= k
),
loss_sum AS (SELECT plan_id, count(*) AS n, sum(expected_loss) AS s FROM loss_lists GROUP BY plan_id),
blend_sum AS (
    SELECT b.plan_id, count(*) AS n, sum(b.expected_loss) AS s, count(l.CustomerID) AS shared
    FROM blended_lists b LEFT JOIN loss_lists l ON b.plan_id = l.plan_id AND b.CustomerID = l.CustomerID
    GROUP BY b.plan_id
),
metrics AS (
    SELECT v.plan_id, coalesce(ls.n, 0) AS targeted_customers,
           v.save_rate * coalesce(ls.s, 0.0) AS loss_prevented,
           CASE WHEN coalesce(ls.n, 0) > 0
                THEN (v.save_rate * coalesce(ls.s, 0.0) - ls.n * v.cost_per_customer) / (ls.n * v.cost_per_customer) END AS loss_roi,
           v.save_rate * coalesce(bs.s, 0.0) AS blended_prevented,
           CASE WHEN coalesce(bs.n, 0) > 0
                THEN (v.save_rate * coalesce(bs.s, 0.0) - bs.n * v.cost_per_customer) / (bs.n * v.cost_per_customer) END AS blended_roi,
           CAST(coalesce(bs.shared, 0) AS DOUBLE) / greatest(coalesce(bs.n, 0), 1) AS overlap_pct
    FROM valid v LEFT JOIN loss_sum ls USING (plan_id) LEFT JOIN blend_sum bs USING (plan_id)
)
SELECT p.plan_id, p.plan_name, p.is_valid, m.targeted_customers, m.loss_prevented, m.loss_roi,
       m.blended_prevented, m.blended_roi, m.overlap_pct
FROM plans p LEFT JOIN metrics m USING (plan_id)
