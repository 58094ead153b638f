-- The first event on or after the date at the kept venues of each keyword.
WITH e AS (
  SELECT k.cityid, k.keyword, e.*, CAST(epoch(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d')) AS BIGINT) AS day
  FROM kept k JOIN cur_events e ON e.place_id = k.place_id WHERE length(start_time) >= 10
), keys AS (SELECT DISTINCT cityid, date, keyword FROM row_kw)
SELECT k.cityid, k.date, k.keyword, e.event_id, e.place_id, e.name AS event_name, e.day, e.attending_count,
  CAST(floor((e.day - k.date) / 86400) AS BIGINT) AS days_until
FROM keys k JOIN e ON e.cityid = k.cityid AND e.keyword = k.keyword AND e.day >= k.date
QUALIFY row_number() OVER (PARTITION BY k.cityid, k.date, k.keyword ORDER BY e.day, e.attending_count DESC NULLS LAST, e.event_id) = 1
