-- Ledger size per company, month and type: every valid registry company for
-- each month of 2025 and both document types (0 when the ledger has none),
-- plus the scopes of ledger companies outside the registry.
WITH parsed AS (
  SELECT CASE WHEN json_valid(body) THEN json_transform(body,
           '{"processed_xml_keys": "MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, VARCHAR[])))"}') END AS s
  FROM state_files
), by_company AS (
  SELECT unnest(map_entries(s.processed_xml_keys)) AS e FROM parsed
), months AS (
  SELECT e.key AS company_id, unnest(map_entries(e.value)) AS m FROM by_company
), types AS (
  SELECT company_id, m.key AS label, unnest(map_entries(m.value)) AS t FROM months
), keys AS (
  SELECT company_id, label, t.key AS doc_type, unnest(t.value) AS doc_key FROM types
), labelled AS (
  SELECT *,
    CASE WHEN regexp_full_match(label, '\d{2}-\d{4}') AND CAST(label[1:2] AS INTEGER) BETWEEN 1 AND 12
           THEN make_date(CAST(label[4:7] AS INTEGER), CAST(label[1:2] AS INTEGER), 1)
         WHEN regexp_full_match(label, '\d{4}-\d{2}') AND CAST(label[6:7] AS INTEGER) BETWEEN 1 AND 12
           THEN make_date(CAST(label[1:4] AS INTEGER), CAST(label[6:7] AS INTEGER), 1) END AS month
  FROM keys
), ledger AS (
  SELECT DISTINCT company_id, month, doc_type, doc_key
FROM labelled
WHERE month IS NOT NULL AND doc_key IS NOT NULL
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
), scopes AS (
  SELECT company_id, CAST(m AS DATE) AS month, t AS doc_type
  FROM companies
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)
  CROSS JOIN (VALUES ('NFe'), ('CTe')) AS v(t)
), sizes AS (
  SELECT company_id, month, doc_type, count(DISTINCT doc_key) AS delivered
  FROM ledger GROUP BY company_id, month, doc_type
)
SELECT company_id, month, doc_type, coalesce(delivered, 0) AS delivered
FROM scopes FULL OUTER JOIN sizes USING (company_id, month, doc_type)
