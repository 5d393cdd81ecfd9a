-- Ordered manifest retries: current retry records that are still pending with
-- fewer than ten attempts, for valid registry companies; pending_processing
-- first, then fewer attempts, then company, month and type.
WITH f AS (
  SELECT * FROM state_log WHERE action IN ('failure', 'success', 'empty')
), clears AS (
  SELECT company_id, month, doc_type, max(struct_pack(a := "at", b := change_id)) AS mark
  FROM f WHERE action <> 'failure' GROUP BY company_id, month, doc_type
), fails AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.company_id, f.month, f.doc_type ORDER BY f."at", f.change_id) AS rn
  FROM f LEFT JOIN clears c USING (company_id, month, doc_type)
  WHERE f.action = 'failure' AND (c.mark IS NULL OR struct_pack(a := f."at", b := f.change_id) > c.mark)
), counted AS (SELECT * FROM fails WHERE rn <= 10), pend AS (
  SELECT company_id, month, doc_type,
  CASE WHEN count(*) >= 10 THEN 'max_attempts_reached' ELSE arg_max(status, rn) END AS status,
  CAST(count(*) AS INTEGER) AS attempts, min("at") AS first_failure_at, max("at") AS last_attempt_at
FROM counted GROUP BY company_id, month, doc_type
), d AS (
  SELECT row_no, cnpj_cpf, nome_tratado,
    regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg
  FROM registry
), c AS (
  SELECT *, CASE WHEN length(dg) = 13 THEN '0' || dg WHEN length(dg) IN (11, 14) THEN dg END AS company_id FROM d
), companies AS (
  SELECT DISTINCT company_id FROM c
  WHERE company_id IS NOT NULL
  AND regexp_matches(cnpj_cpf, '\S') AND nome_tratado IS NOT NULL AND regexp_matches(nome_tratado, '\S')
)
SELECT CAST(row_number() OVER (
         ORDER BY CASE WHEN status = 'pending_processing' THEN 0 ELSE 1 END, attempts, company_id, month, doc_type
       ) AS INTEGER) AS position,
       company_id, month, doc_type, status, attempts
FROM pend
WHERE status IN ('pending_processing', 'pending_api_response') AND attempts < 10
  AND company_id IN (SELECT company_id FROM companies)
