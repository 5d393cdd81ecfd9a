-- Documents consumed per scope and role: positive batch sizes after the scope's last reset.
WITH resets AS (
  SELECT company_id, month, doc_type, max(struct_pack(a := "at", b := change_id)) AS mark
  FROM state_log WHERE action = 'reset' GROUP BY company_id, month, doc_type
), b AS (
  SELECT s.*, r.mark FROM state_log s LEFT JOIN resets r USING (company_id, month, doc_type)
  WHERE s.action = 'batch'
)
SELECT company_id, month, doc_type, role,
  coalesce(sum(n) FILTER (WHERE n > 0 AND (mark IS NULL OR struct_pack(a := "at", b := change_id) > mark)), 0) AS consumed
FROM b GROUP BY company_id, month, doc_type, role
