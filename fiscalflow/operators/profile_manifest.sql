-- Per manifest snapshot: rows, distinct valid keys overall and in period, unreadable dates.
WITH c AS (
  SELECT report_id, company_id, month, doc_type,
    regexp_replace(doc_key, '[^0-9]', '', 'g') AS k,
    coalesce(
      try_strptime(trim(issued_text, E' \t\n\r'), '%d/%m/%Y %H:%M:%S'),
      try_strptime(trim(issued_text, E' \t\n\r'), '%d/%m/%Y'),
      try_strptime(trim(issued_text, E' \t\n\r'), '%Y-%m-%d %H:%M:%S')) AS issued_at
  FROM manifest_rows
)
SELECT report_id, company_id, month, doc_type,
  count(*) AS rows,
  count(DISTINCT CASE WHEN length(k) = 44 THEN k END) AS valid_keys,
  count(DISTINCT CASE WHEN length(k) = 44 AND issued_at >= month AND issued_at < month + INTERVAL 1 MONTH THEN k END) AS in_period_keys,
  count(*) FILTER (WHERE issued_at IS NULL) AS bad_dates
FROM c GROUP BY report_id, company_id, month, doc_type
