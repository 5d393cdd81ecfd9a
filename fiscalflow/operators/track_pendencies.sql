-- Current manifest retry record per scope, replaying failures and clears in order.
WITH f AS (
  SELECT * FROM state_log WHERE action IN ('failure', 'success', 'empty')
), clears AS (
  SELECT company_id, month, doc_type, max(struct_pack(a := "at", b := change_id)) AS mark
  FROM f WHERE action <> 'failure' GROUP BY company_id, month, doc_type
), fails AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.company_id, f.month, f.doc_type ORDER BY f."at", f.change_id) AS rn
  FROM f LEFT JOIN clears c USING (company_id, month, doc_type)
  WHERE f.action = 'failure' AND (c.mark IS NULL OR struct_pack(a := f."at", b := f.change_id) > c.mark)
), counted AS (SELECT * FROM fails WHERE rn <= 10)
SELECT company_id, month, doc_type,
  CASE WHEN count(*) >= 10 THEN 'max_attempts_reached' ELSE arg_max(status, rn) END AS status,
  CAST(count(*) AS INTEGER) AS attempts, min("at") AS first_failure_at, max("at") AS last_attempt_at
FROM counted GROUP BY company_id, month, doc_type
