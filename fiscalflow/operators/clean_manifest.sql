-- Cleaned rows of the newest manifests: key, date, period flag and company role.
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
)
SELECT line_id, company_id, month, doc_type, row_no,
  regexp_replace(doc_key, '[^0-9]', '', 'g') AS doc_key_clean,
  length(regexp_replace(doc_key, '[^0-9]', '', 'g')) = 44 AS key_valid,
  issued_at,
  coalesce(issued_at >= month AND issued_at < month + INTERVAL 1 MONTH, false) AS in_period,
  CASE WHEN i14 = c14 THEN 'Emitente' WHEN r14 = c14 THEN 'Destinatario'
       WHEN p14 = c14 THEN 'Tomador' WHEN o14 = c14 THEN 'Tomador' END AS role
FROM padded
