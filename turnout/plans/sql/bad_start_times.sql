-- Current events whose start time is not a full local time with offset, with the reason.
WITH e AS (
  SELECT event_id, start_time,
    CASE WHEN length(start_time) >= 10
         THEN epoch(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d')) END AS day,
    CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$')
         THEN epoch(try_strptime(start_time, '%Y-%m-%dT%H:%M:%S%z')) END AS inst
  FROM cur_events
)
SELECT event_id, start_time,
  CASE WHEN start_time IS NULL THEN 'null' WHEN day IS NULL THEN 'no_day' ELSE 'no_time' END AS reason
FROM e WHERE inst IS NULL
