-- One outcome per landed batch or event response: ok (string elements),
-- empty (no events, an empty array or an object without a Status list) or error.
WITH r AS (
  SELECT response_id, kind, http_status, body,
         CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS v0
  FROM responses WHERE kind IN ('batch', 'events')
), unwrapped AS (
  SELECT *,
    CASE WHEN json_type(v0) = 'VARCHAR' AND json_valid(v0 ->> '$') THEN CAST(v0 ->> '$' AS JSON) ELSE v0 END AS v
  FROM r
), graded AS (
  SELECT response_id,
    CASE WHEN kind = 'events' AND (http_status = 404 OR trim(body, E' \t\n\r') = 'Eventos não encontrados!') THEN 'empty'
         WHEN http_status <> 200 THEN 'error'
         WHEN v IS NULL THEN 'error'
         WHEN json_type(v) = 'OBJECT' AND json_type(v, '$.Status') = 'ARRAY'
              AND json_array_length(v, '$.Status') > 0 THEN 'error'
         WHEN json_type(v) = 'ARRAY' AND json_array_length(v) > 0
              AND list_bool_and(list_transform(json_extract(v, '$[*]'), lambda e: json_type(e) = 'VARCHAR')) THEN 'ok'
         WHEN json_type(v) IN ('ARRAY', 'OBJECT') THEN 'empty'
         ELSE 'error' END AS outcome,
    CASE WHEN json_type(v) = 'ARRAY' THEN list_transform(json_extract(v, '$[*]'), lambda e: e ->> '$') END AS items
  FROM unwrapped
)
SELECT response_id, outcome FROM graded
