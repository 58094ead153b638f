-- Each resolved body with the request at the same batch and position.
WITH a AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, attempt) cityid, kind, batch_no, attempt, bodies FROM api_responses
), f AS (
  SELECT cityid, kind, batch_no,
    bool_or(attempt = 1 AND len(list_filter(bodies, lambda b: contains(b, '"type":"OAuthException","code":2401,"'))) > 0) AS flagged,
    bool_or(attempt = 1) AS has1
  FROM a GROUP BY 1, 2, 3
), r AS (
  SELECT a.* FROM a JOIN f ON f.cityid = a.cityid AND f.kind = a.kind AND f.batch_no = a.batch_no
  WHERE f.has1 AND ((NOT f.flagged AND a.attempt = 1) OR (f.flagged AND a.attempt = 2))
), b AS (
  SELECT cityid, kind, batch_no, CAST(unnest(range(len(bodies))) AS INTEGER) AS slot, unnest(bodies) AS body FROM r
), q AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, slot) cityid, kind, batch_no, slot, keyword, chunk_no FROM api_requests
)
SELECT b.cityid, b.kind, b.batch_no, b.slot, q.keyword, q.chunk_no, b.body
FROM b JOIN q ON q.cityid = b.cityid AND q.kind = b.kind AND q.batch_no = b.batch_no AND q.slot = b.slot
