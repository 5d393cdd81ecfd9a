-- Kept registry rows with clean company id and archive folder, in row order.
WITH d AS (
  SELECT row_no, cnpj_cpf, nome_tratado,
    regexp_replace(regexp_replace(cnpj_cpf, '\.0\s*$', ''), '[^0-9]', '', 'g') AS dg
  FROM registry
), c AS (
  SELECT *, CASE WHEN length(dg) = 13 THEN '0' || dg WHEN length(dg) IN (11, 14) THEN dg END AS company_id FROM d
)
SELECT row_no, company_id,
  regexp_replace(
    regexp_replace(translate(nome_tratado, '<>:"/\|?*', '_________'), '^\s+|\s+$', '', 'g'),
    '[. ]+$', '') AS folder
FROM c
WHERE company_id IS NOT NULL
  AND regexp_matches(cnpj_cpf, '\S') AND nome_tratado IS NOT NULL AND regexp_matches(nome_tratado, '\S')
ORDER BY row_no
