-- Failure percentage over listed companies per run, with severity at threshold 50.
WITH r AS (
  SELECT run_id, count(DISTINCT company_id) AS listed,
    count(DISTINCT CASE WHEN outcome IN ('failed', 'timeout') THEN company_id END) AS failed
  FROM run_outcomes GROUP BY run_id
), p AS (
  SELECT *, CASE WHEN listed > 0 THEN 100.0 * failed / listed ELSE 0.0 END AS failure_pct FROM r
)
SELECT run_id, listed, failed, failure_pct,
  CASE WHEN failure_pct >= 50 THEN 2 WHEN failure_pct >= 25 THEN 1 ELSE 0 END AS severity,
  failure_pct >= 20 AS alert_20, failure_pct >= 50 AS alert_50
FROM p
