-- Registered companies last processed more than two days before 2026-01-05.
WITH d AS (
  SELECT row_no, cnpj_cpf, nome_tratado,
    regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg
  FROM registry
), c AS (
  SELECT DISTINCT CASE WHEN length(dg) = 13 THEN '0' || dg WHEN length(dg) IN (11, 14) THEN dg END AS company_id
  FROM d WHERE regexp_matches(cnpj_cpf, '\S') AND nome_tratado IS NOT NULL AND regexp_matches(nome_tratado, '\S')
), l AS (
  SELECT c.company_id, max(o.started_at) AS last_processed
  FROM c LEFT JOIN run_outcomes o USING (company_id) WHERE c.company_id IS NOT NULL GROUP BY c.company_id
), x AS (
  SELECT *, CAST(date_diff('day', CAST(last_processed AS DATE), DATE '2026-01-05') AS INTEGER) AS days_since FROM l
)
SELECT * FROM x WHERE last_processed IS NULL OR days_since > 2
