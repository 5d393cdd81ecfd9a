-- Rows of the newest manifest snapshot per company, month and type.
WITH reports AS (
  SELECT company_id, month, doc_type, report_id, max(received_at) AS received_at
  FROM manifest_rows GROUP BY company_id, month, doc_type, report_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY company_id, month, doc_type ORDER BY received_at DESC, report_id DESC) AS rn
  FROM reports
)
SELECT m.line_id, m.report_id, m.company_id, m.month, m.doc_type, m.row_no, m.doc_key, m.issued_text
FROM manifest_rows m JOIN ranked r ON m.report_id = r.report_id AND r.rn = 1
