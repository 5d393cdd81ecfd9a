-- Ledger repair: every scope with primary archived keys gets exactly its
-- archive key set as ledger, other scopes keep theirs. Per scope of either:
-- the new size, keys newly marked and keys dropped. Archive folders belong to
-- the valid registry company whose first row names them.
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
), p AS (
  SELECT
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 1) AS y,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 2) AS folder,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 3) AS m,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 4) AS carry,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 5) AS doc_type,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 6) AS direction,
    regexp_extract(path, '^(\d{4})/([^/]+)/(\d{2})/(?:(Mês_anterior)/)?(NFe|CTe)/(?:(Entrada|Saída)/)?([^/]+)$', 7) AS name
  FROM archive_files
), k AS (
  SELECT folder, make_date(CAST(y AS INT), CAST(m AS INT), 1) AS month, doc_type,
    CASE WHEN carry <> '' THEN 'carry_back' ELSE 'primary' END AS area,
    nullif(direction, '') AS direction,
    regexp_extract(name, '^(.*?)(_[Pp][Rr][Oo][Cc])?\.[xX][mM][lL]$', 1) AS doc_key
  FROM p
  WHERE doc_type <> '' AND CAST(m AS INT) BETWEEN 1 AND 12
    AND NOT regexp_matches(name, '_[Cc][Aa][Nn][Cc]\.[xX][mM][lL]$')
), archived AS (
  SELECT DISTINCT folder, month, doc_type, doc_key
  FROM k WHERE area = 'primary' AND regexp_matches(doc_key, '^\d{44}$')
), d AS (
  SELECT row_no, cnpj_cpf, nome_tratado,
    regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg
  FROM registry
), c AS (
  SELECT *, CASE WHEN length(dg) = 13 THEN '0' || dg WHEN length(dg) IN (11, 14) THEN dg END AS company_id FROM d
), firsts AS (
  SELECT company_id, arg_min(regexp_replace(
    regexp_replace(translate(nome_tratado, '<>:"/\|?*', '_________'), '^\s+|\s+$', '', 'g'),
    '[. ]+$', ''), row_no) AS folder
  FROM c
  WHERE company_id IS NOT NULL
  AND regexp_matches(cnpj_cpf, '\S') AND nome_tratado IS NOT NULL AND regexp_matches(nome_tratado, '\S')
  GROUP BY company_id
), arch AS (
  SELECT DISTINCT f.company_id, a.month, a.doc_type, a.doc_key
  FROM archived a JOIN firsts f USING (folder)
), arch_scopes AS (
  SELECT DISTINCT company_id, month, doc_type FROM arch
), both_sides AS (
  SELECT company_id, month, doc_type, doc_key, bool_or(src = 'old') AS in_old, bool_or(src = 'arch') AS in_arch
  FROM (SELECT *, 'old' AS src FROM ledger UNION ALL SELECT *, 'arch' AS src FROM arch)
  GROUP BY company_id, month, doc_type, doc_key
), marked AS (
  SELECT b.*, CASE WHEN s.company_id IS NOT NULL THEN in_arch ELSE in_old END AS in_new
  FROM both_sides b LEFT JOIN arch_scopes s USING (company_id, month, doc_type)
)
SELECT company_id, month, doc_type,
       count(*) FILTER (WHERE in_new) AS keys,
       count(*) FILTER (WHERE in_new AND NOT in_old) AS newly_marked,
       count(*) FILTER (WHERE in_old AND NOT in_new) AS dropped
FROM marked
GROUP BY company_id, month, doc_type
