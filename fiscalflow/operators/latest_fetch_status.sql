-- Last manifest fetch action per scope; the last write wins.
WITH r AS (
  SELECT company_id, month, doc_type, action, status, message, "at",
    row_number() OVER (PARTITION BY company_id, month, doc_type ORDER BY "at" DESC, change_id DESC) AS rn
  FROM state_log WHERE action IN ('failure', 'success', 'empty')
)
SELECT company_id, month, doc_type, action, status, message, "at" FROM r WHERE rn = 1
