-- Companies whose log shows a single-key recovery run: line count and first line time.
WITH l AS (SELECT DISTINCT log_file, line_no, line FROM run_log),
h AS (
  SELECT regexp_extract(line, '\[([^\]\s]+)\] Iniciando download individual', 1) AS company_id,
    strptime(regexp_extract(line, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3})', 1), '%Y-%m-%d %H:%M:%S.%g') AS "at"
  FROM l
  WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
)
SELECT company_id, count(*) AS "lines", min("at") AS first_at FROM h WHERE company_id <> '' GROUP BY company_id
