-- Requests without a usable answer, the reason, and their place in new batches of 50.
WITH sent AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, slot) * FROM api_requests WHERE kind IN ('place', 'event')
), status AS (
  SELECT cityid, 'place' AS kind, batch_no, slot, status FROM {parse_place_ids}
  UNION ALL
  SELECT cityid, 'event', batch_no, slot, status FROM {response_attendance}
), judged AS (
  SELECT s.*, CASE
    WHEN (s.cityid, s.kind, s.batch_no) IN (SELECT (cityid, kind, batch_no) FROM {retries_owed}) THEN 'owed'
    WHEN (s.cityid, s.kind, s.batch_no) NOT IN (SELECT (cityid, kind, batch_no) FROM {resolve_retries}) THEN 'no_response'
    WHEN t.status IS NULL THEN 'no_body'
    WHEN t.status IN ('error', 'malformed') THEN t.status END AS reason
  FROM sent s LEFT JOIN status t USING (cityid, kind, batch_no, slot)
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY cityid, kind ORDER BY batch_no, slot) - 1 AS i FROM judged WHERE reason IS NOT NULL
)
SELECT cityid, kind, batch_no, slot, keyword, chunk_no, params, reason,
       CAST(i // 50 AS INTEGER) AS resend_batch, CAST(i % 50 AS INTEGER) AS resend_slot
FROM placed
