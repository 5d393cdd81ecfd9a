-- Consecutive failures per company after each visit, flagged at three.
WITH s AS (
  SELECT *, sum(CASE WHEN outcome IN ('success', 'no_data') THEN 1 ELSE 0 END)
    OVER (PARTITION BY company_id ORDER BY started_at, outcome_id ROWS UNBOUNDED PRECEDING) AS seg
  FROM run_outcomes
), t AS (
  SELECT outcome_id, company_id, started_at,
    CAST(sum(CASE WHEN outcome IN ('failed', 'timeout') THEN 1 ELSE 0 END)
      OVER (PARTITION BY company_id, seg ORDER BY started_at, outcome_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS streak
  FROM s
)
SELECT *, streak >= 3 AS flagged FROM t
