-- Delivery audit per registry company: archived primary documents named
-- exactly <44 digits>.xml in the company's folder, distinct ledger keys and
-- archived keys missing from the ledger, per type, plus whether the logs show
-- a single-key recovery run. Company ids are digits padded to 14, any length.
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
), files AS (
  SELECT folder, doc_type, name[1:44] AS doc_key FROM p
  WHERE doc_type <> '' AND CAST(m AS INT) BETWEEN 1 AND 12 AND carry = ''
    AND regexp_full_match(name, '\d{44}\.xml')
), reg AS (
  SELECT row_no, regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg,
    regexp_replace(
    regexp_replace(translate(nome_tratado, '<>:"/\|?*', '_________'), '^\s+|\s+$', '', 'g'),
    '[. ]+$', '') AS folder
  FROM registry
), companies AS (
  SELECT CASE WHEN length(dg) < 14 THEN lpad(dg, 14, '0') ELSE dg END AS company_id,
    first(folder ORDER BY row_no) AS folder
  FROM reg WHERE length(dg) > 0
  GROUP BY 1
), local AS (
  SELECT DISTINCT c.company_id, f.doc_type, f.doc_key FROM files f JOIN companies c USING (folder)
), led AS (
  SELECT DISTINCT company_id, doc_type, doc_key FROM ledger
  WHERE company_id IN (SELECT company_id FROM companies)
), gaps AS (
  SELECT * FROM local l WHERE NOT EXISTS (
    SELECT 1 FROM led d WHERE d.company_id = l.company_id AND d.doc_type = l.doc_type AND d.doc_key = l.doc_key)
), l AS (SELECT DISTINCT log_file, line_no, line FROM run_log),
h AS (
  SELECT regexp_extract(line, '\[([^\]\s]+)\] Iniciando download individual', 1) AS company_id,
    strptime(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})', 1), '%Y-%m-%d %H:%M:%S.%g') AS "at"
  FROM l
  WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
), flags AS (
  SELECT DISTINCT company_id FROM h WHERE company_id <> ''
)
SELECT c.company_id AS cnpj, c.folder AS pasta,
       CASE WHEN c.company_id IN (SELECT company_id FROM flags) THEN 'SIM' ELSE 'NAO' END AS download_individual,
       (SELECT count(*) FROM local x WHERE x.company_id = c.company_id AND x.doc_type = 'NFe') AS local_nfe,
       (SELECT count(*) FROM led x WHERE x.company_id = c.company_id AND x.doc_type = 'NFe') AS state_imported_nfe,
       (SELECT count(*) FROM gaps x WHERE x.company_id = c.company_id AND x.doc_type = 'NFe') AS gap_nfe,
       (SELECT count(*) FROM local x WHERE x.company_id = c.company_id AND x.doc_type = 'CTe') AS local_cte,
       (SELECT count(*) FROM led x WHERE x.company_id = c.company_id AND x.doc_type = 'CTe') AS state_imported_cte,
       (SELECT count(*) FROM gaps x WHERE x.company_id = c.company_id AND x.doc_type = 'CTe') AS gap_cte
FROM companies c
