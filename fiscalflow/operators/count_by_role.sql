-- Distinct valid keys per company role over the unfiltered newest manifests.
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
    regexp_replace(doc_key, '[^0-9]', '', 'g') AS k,
    regexp_replace(regexp_replace(company_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS c_d,
    regexp_replace(regexp_replace(issuer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS i_d,
    regexp_replace(regexp_replace(recipient_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS r_d,
    regexp_replace(regexp_replace(payer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS p_d,
    regexp_replace(regexp_replace(other_payer_id, '\.0\s*$', ''), '[^0-9]', '', 'g') AS o_d
  FROM latest
), roles AS (
  SELECT company_id, month, doc_type, k,
    CASE WHEN i_d <> '' AND lpad(i_d, CAST(greatest(14, length(i_d)) AS INTEGER), '0') = lpad(c_d, CAST(greatest(14, length(c_d)) AS INTEGER), '0') THEN 'Emitente'
         WHEN r_d <> '' AND lpad(r_d, CAST(greatest(14, length(r_d)) AS INTEGER), '0') = lpad(c_d, CAST(greatest(14, length(c_d)) AS INTEGER), '0') THEN 'Destinatario'
         WHEN p_d <> '' AND lpad(p_d, CAST(greatest(14, length(p_d)) AS INTEGER), '0') = lpad(c_d, CAST(greatest(14, length(c_d)) AS INTEGER), '0') THEN 'Tomador'
         WHEN o_d <> '' AND lpad(o_d, CAST(greatest(14, length(o_d)) AS INTEGER), '0') = lpad(c_d, CAST(greatest(14, length(c_d)) AS INTEGER), '0') THEN 'Tomador' END AS role
  FROM ids WHERE length(k) = 44
)
SELECT company_id, month, doc_type, role, count(DISTINCT k) AS keys
FROM roles WHERE role IS NOT NULL GROUP BY company_id, month, doc_type, role
