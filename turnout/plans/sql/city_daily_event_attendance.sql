-- Attendance and events per city and local event day over venues in range.
WITH e AS (
  SELECT event_id, place_id, attending_count,
    CASE WHEN length(start_time) >= 10
         THEN CAST(epoch(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d')) AS BIGINT) END AS day
  FROM cur_events
)
SELECT r.cityid, e.day, CAST(sum(coalesce(e.attending_count, 0)) AS BIGINT) AS attendance,
       count(DISTINCT e.event_id) AS events
FROM in_range r JOIN e ON e.place_id = r.place_id
WHERE e.day IS NOT NULL GROUP BY 1, 2
