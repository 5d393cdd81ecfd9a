-- Ledger companies with no write journal of any status, with their distinct
-- ledger keys; a journal's company sits between batch_ and its timestamp.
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
), journal_companies AS (
  SELECT DISTINCT regexp_extract(journal_id, '^batch_(.+)_\d{8}_\d{6}_\d{6}$', 1) AS company_id
  FROM journals
), per AS (
  SELECT company_id, count(DISTINCT doc_key) AS ledger_keys FROM ledger GROUP BY company_id
)
SELECT company_id, ledger_keys
FROM per
WHERE company_id NOT IN (SELECT company_id FROM journal_companies WHERE company_id <> '')
