SELECT DISTINCT s.* FROM score_snapshots s
JOIN (SELECT cutoff_date, CustomerID, max(run_id) AS run_id FROM score_snapshots GROUP BY ALL) m
  USING (cutoff_date, CustomerID, run_id)
