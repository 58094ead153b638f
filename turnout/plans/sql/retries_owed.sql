-- Flagged batches whose second attempt never landed.
WITH a AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, attempt) cityid, kind, batch_no, attempt, bodies, received_at
  FROM api_responses
), one AS (
  SELECT cityid, kind, batch_no, received_at,
    CAST(len(list_filter(bodies, lambda b: contains(b, '"type":"OAuthException","code":2401,"'))) AS INTEGER) AS marker_bodies
  FROM a WHERE attempt = 1
)
SELECT cityid, kind, batch_no, marker_bodies, received_at AS first_received_at FROM one o
WHERE marker_bodies > 0 AND NOT EXISTS (
  SELECT 1 FROM a WHERE a.attempt = 2 AND a.cityid = o.cityid AND a.kind = o.kind AND a.batch_no = o.batch_no)
