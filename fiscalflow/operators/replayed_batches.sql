-- Batches whose distinct (seq, payload) set equals that of another batch of
-- the same company; the original is the batch with the earliest first
-- arrival, ties by batch id. Contents are compared as whole sorted lists.
WITH content AS (
    SELECT company_id, batch_id, count(*) AS payloads,
           list((seq, payload_b64) ORDER BY seq, payload_b64) AS body
    FROM (SELECT DISTINCT company_id, batch_id, seq, payload_b64 FROM payloads)
    GROUP BY company_id, batch_id
),
firsts AS (
    SELECT company_id, batch_id, min(received_at) AS first_at
    FROM payloads
    GROUP BY company_id, batch_id
),
ranked AS (
    SELECT c.company_id, c.batch_id, c.payloads,
           first_value(c.batch_id) OVER (
               PARTITION BY c.company_id, c.body ORDER BY f.first_at, c.batch_id
           ) AS original_batch_id
    FROM content c JOIN firsts f USING (company_id, batch_id)
)
SELECT batch_id, company_id, original_batch_id, payloads
FROM ranked
WHERE batch_id <> original_batch_id
