-- Attendance per city keyword and written event day over the events of its kept venues.
SELECT k.cityid, k.keyword, d.day, CAST(sum(coalesce(e.attending_count, 0)) AS BIGINT) AS attendance
FROM kept k JOIN cur_events e ON e.place_id = k.place_id,
LATERAL (SELECT CASE WHEN length(e.start_time) >= 10
  THEN CAST(epoch(try_strptime(substr(e.start_time, 1, 10), '%Y-%m-%d')) AS BIGINT) END AS day) d
WHERE d.day IS NOT NULL
GROUP BY 1, 2, 3
