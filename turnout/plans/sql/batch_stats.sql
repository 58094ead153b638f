-- Batches executed, retried and owing a retry per city and kind.
WITH a AS (
  SELECT DISTINCT ON (cityid, kind, batch_no, attempt) cityid, kind, batch_no, attempt, bodies FROM api_responses
), b AS (
  SELECT cityid, kind, batch_no,
    bool_or(attempt = 1 AND len(list_filter(bodies, lambda x: contains(x, '"type":"OAuthException","code":2401,"'))) > 0) AS flagged,
    bool_or(attempt = 1) AS has1, bool_or(attempt = 2) AS has2
  FROM a GROUP BY 1, 2, 3
)
SELECT cityid, kind, count(*) AS batches,
  count(*) FILTER (WHERE flagged AND has2) AS retried,
  count(*) FILTER (WHERE flagged AND NOT has2) AS owed
FROM b WHERE has1 GROUP BY 1, 2
