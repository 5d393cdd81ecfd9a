-- Manifest responses labelled error (non-200), empty (the no-data sentence or a
-- blank RelatorioBase64), data (a RelatorioBase64 value, or a plain body of at
-- least 200 characters) or error; data rows carry the decoded workbook bytes.
WITH r AS (
  SELECT response_id, company_id, month, doc_type, http_status, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS v
  FROM responses WHERE kind = 'manifest'
), fields AS (
  SELECT *,
    coalesce(json_type(v) = 'OBJECT', false) AS is_obj,
    CASE WHEN json_type(v) = 'OBJECT' THEN v ->> '$.RelatorioBase64' END AS b64,
    plain,
    lower(trim(plain, E' \t\n\r')) AS sentence
  FROM (SELECT *, CASE WHEN v IS NULL THEN body WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END AS plain FROM r)
), labelled AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'error'
         WHEN sentence = 'nenhum arquivo xml encontrado'
              OR (is_obj AND (json_type(v, '$.RelatorioBase64') = 'NULL' OR regexp_replace(b64, '\s', '', 'g') = '')) THEN 'empty'
         WHEN is_obj AND b64 IS NOT NULL THEN 'data'
         WHEN length(plain) >= 200 THEN 'data'
         ELSE 'error' END AS label,
    regexp_replace(CASE WHEN is_obj THEN b64 ELSE plain END, '[^A-Za-z0-9+/=]', '', 'g') AS clean
  FROM fields
)
SELECT response_id, company_id, month, doc_type, label,
       CASE WHEN label = 'data' AND length(clean) % 4 = 0 THEN try(from_base64(clean)) END AS workbook
FROM labelled
