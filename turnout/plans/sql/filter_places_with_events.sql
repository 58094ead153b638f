-- Venues in event bodies that carry an events member, with their event counts.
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
), p AS (
  SELECT b.cityid, b.kind, b.batch_no, b.slot, q.keyword, q.chunk_no, b.body,
    CASE WHEN json_valid(b.body) THEN json_type(b.body) = 'OBJECT' ELSE false END AS is_object
  FROM b JOIN q ON q.cityid = b.cityid AND q.kind = b.kind AND q.batch_no = b.batch_no AND q.slot = b.slot
), s AS (
  SELECT *, CASE WHEN is_object THEN list_contains(json_keys(body), 'error') ELSE false END AS is_error FROM p
), v AS (
  SELECT cityid, batch_no, slot, keyword, chunk_no, member, json_extract(body, '$."' || member || '"') AS venue
  FROM (SELECT *, unnest(json_keys(body)) AS member FROM s WHERE kind = 'event' AND is_object AND NOT is_error)
), ve AS (
  SELECT *, json_extract(venue, '$.events') AS events FROM v
  WHERE json_type(venue) = 'OBJECT' AND json_type(venue, '$.events') = 'OBJECT'
), e AS (
  SELECT cityid, batch_no, slot, keyword, chunk_no, member, unnest(json_extract(events, '$.data[*]')) AS ev FROM ve
)
SELECT cityid, batch_no, slot, CAST(member AS BIGINT) AS place_id,
  CAST(coalesce(json_array_length(events, '$.data'), 0) AS INTEGER) AS event_count
FROM ve
