-- Expected and missing manifest keys per company, day, type and role for the
-- last three days of every month of 2025: valid keys of the newest manifests
-- with a company role, present when any archive file of the company's folder
-- (cancellation files included) has the key as its stem.
WITH reports AS (
  SELECT company_id, month, doc_type, report_id, max(received_at) AS received_at
  FROM manifest_rows GROUP BY company_id, month, doc_type, report_id
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY company_id, month, doc_type ORDER BY received_at DESC, report_id DESC) AS rn
  FROM reports
), latest AS (
  SELECT m.* FROM manifest_rows m JOIN ranked r ON m.report_id = r.report_id AND r.rn = 1
), ids AS (
  SELECT *,
    regexp_replace(regexp_replace(company_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS c_d,
    regexp_replace(regexp_replace(issuer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS i_d,
    regexp_replace(regexp_replace(recipient_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS r_d,
    regexp_replace(regexp_replace(payer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS p_d,
    regexp_replace(regexp_replace(other_payer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS o_d,
    coalesce(
      try_strptime(trim(issued_text, E' \t\n\r'), '%d/%m/%Y %H:%M:%S'),
      try_strptime(trim(issued_text, E' \t\n\r'), '%d/%m/%Y'),
      try_strptime(trim(issued_text, E' \t\n\r'), '%Y-%m-%d %H:%M:%S')) AS issued_at
  FROM latest
), padded AS (
  SELECT *,
    CASE WHEN c_d = '' THEN NULL WHEN length(c_d) < 14 THEN lpad(c_d, 14, '0') ELSE c_d END AS c14,
    CASE WHEN i_d = '' THEN NULL WHEN length(i_d) < 14 THEN lpad(i_d, 14, '0') ELSE i_d END AS i14,
    CASE WHEN r_d = '' THEN NULL WHEN length(r_d) < 14 THEN lpad(r_d, 14, '0') ELSE r_d END AS r14,
    CASE WHEN p_d = '' THEN NULL WHEN length(p_d) < 14 THEN lpad(p_d, 14, '0') ELSE p_d END AS p14,
    CASE WHEN o_d = '' THEN NULL WHEN length(o_d) < 14 THEN lpad(o_d, 14, '0') ELSE o_d END AS o14
  FROM ids
), cleaned AS (
  SELECT line_id, company_id, month, doc_type, row_no,
  regexp_replace(doc_key, '[^0-9]', '', 'g') AS doc_key_clean,
  length(regexp_replace(doc_key, '[^0-9]', '', 'g')) = 44 AS key_valid,
  issued_at,
  coalesce(issued_at >= month AND issued_at < month + INTERVAL 1 MONTH, false) AS in_period,
  CASE WHEN i14 = c14 THEN 'Emitente' WHEN r14 = c14 THEN 'Destinatario'
       WHEN p14 = c14 THEN 'Tomador' WHEN o14 = c14 THEN 'Tomador' END AS role
FROM padded
), d AS (
  SELECT row_no, cnpj_cpf, nome_tratado,
    regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg
  FROM registry
), c AS (
  SELECT *, CASE WHEN length(dg) = 13 THEN '0' || dg WHEN length(dg) IN (11, 14) THEN dg END AS company_id FROM d
), folders AS (
  SELECT company_id, arg_min(regexp_replace(
    regexp_replace(translate(nome_tratado, '<>:"/\|?*', '_________'), '^\s+|\s+$', '', 'g'),
    '[. ]+$', ''), row_no) AS folder
  FROM c
  WHERE company_id IS NOT NULL
  AND regexp_matches(cnpj_cpf, '\S') AND nome_tratado IS NOT NULL AND regexp_matches(nome_tratado, '\S')
  GROUP BY company_id
), days AS (
  SELECT CAST(last_day(CAST(m AS DATE)) - k AS DATE) AS day
  FROM (SELECT unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)
  CROSS JOIN (VALUES (0), (1), (2)) AS o(k)
), stems AS (
  SELECT regexp_extract(path, '^\d{4}/([^/]+)/', 1) AS folder,
         regexp_extract(path, '(?i)([^/]+?)(_CANC|_PROC)?\.xml$', 1) AS doc_key
  FROM archive_files
), present AS (
  SELECT DISTINCT f.company_id, s.doc_key
  FROM stems s JOIN folders f USING (folder)
  WHERE s.folder <> '' AND s.doc_key <> ''
), wanted AS (
  SELECT company_id, CAST(issued_at AS DATE) AS day, doc_type, role, doc_key_clean AS doc_key
  FROM cleaned
  WHERE key_valid AND role IS NOT NULL AND CAST(issued_at AS DATE) IN (SELECT day FROM days)
)
SELECT w.company_id, w.day, w.doc_type, w.role,
       count(DISTINCT w.doc_key) AS expected,
       count(DISTINCT w.doc_key) FILTER (WHERE p.doc_key IS NULL) AS missing
FROM wanted w LEFT JOIN present p ON p.company_id = w.company_id AND p.doc_key = w.doc_key
GROUP BY w.company_id, w.day, w.doc_type, w.role
