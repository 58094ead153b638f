-- Bodies to use per batch: attempt 1 unless it holds the retry marker, then attempt 2.
WITH a AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, attempt) cityid, kind, batch_no, attempt, bodies
  FROM api_responses
), f AS (
  SELECT cityid, kind, batch_no,
    bool_or(attempt = 1 AND len(list_filter(bodies, lambda b: contains(b, '"type":"OAuthException","code":2401,"'))) > 0) AS flagged,
    bool_or(attempt = 1) AS has1
  FROM a GROUP BY cityid, kind, batch_no
)
SELECT a.cityid, a.kind, a.batch_no, a.attempt, a.bodies
FROM a JOIN f ON f.cityid = a.cityid AND f.kind = a.kind AND f.batch_no = a.batch_no
WHERE f.has1 AND ((NOT f.flagged AND a.attempt = 1) OR (f.flagged AND a.attempt = 2))
