-- The flagship report with attendance from the landed service responses.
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
), sums AS (
  SELECT cityid, batch_no, slot, sum(coalesce(TRY_CAST(ev -> '$.attending_count' AS BIGINT), 0)) AS att,
    bool_or(TRY_CAST(ev -> '$.attending_count' AS BIGINT) IS NULL) AS missing
  FROM e GROUP BY 1, 2, 3
), ra AS (
  SELECT s.cityid, s.batch_no, s.slot,
    CAST(CASE WHEN s.is_object AND NOT s.is_error THEN coalesce(sums.att, 0) ELSE 0 END AS BIGINT) AS attendance
  FROM s LEFT JOIN sums ON sums.cityid = s.cityid AND sums.batch_no = s.batch_no AND sums.slot = s.slot
  WHERE s.kind = 'event'
), rka AS (
  SELECT rq.cityid, rq.keyword, CAST(sum(coalesce(ra.attendance, 0)) AS BIGINT) AS attendance
  FROM (SELECT DISTINCT ON (cityid, kind, batch_no, slot) * FROM api_requests WHERE kind = 'event') rq
  JOIN (SELECT DISTINCT cityid, kind, batch_no FROM r) res
    ON res.cityid = rq.cityid AND res.kind = rq.kind AND res.batch_no = rq.batch_no
  LEFT JOIN ra ON ra.cityid = rq.cityid AND ra.batch_no = rq.batch_no AND ra.slot = rq.slot
  GROUP BY 1, 2
), pairs AS (
  SELECT k.rid, k.keyword,
    CASE WHEN k.cityid IN (SELECT id FROM cur_cities) THEN coalesce(x.attendance, 0) ELSE 0 END AS att
  FROM row_kw k LEFT JOIN rka x ON x.cityid = k.cityid AND x.keyword = k.keyword
), g AS (
  SELECT rid, CAST(sum(att) AS BIGINT) AS total,
         list({'keyword': keyword, 'attendance': CAST(att AS BIGINT)} ORDER BY att DESC, keyword ASC) AS lst
  FROM pairs GROUP BY rid
)
SELECT rr.cityid, rr.date, coalesce(g.total, 0) AS total_attendance, coalesce(g.lst, []) AS attendance
FROM resolved rr LEFT JOIN g ON g.rid = rr.rid
