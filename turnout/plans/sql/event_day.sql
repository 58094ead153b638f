-- Local day and exact start instant of every current event.
SELECT event_id,
  CASE WHEN length(start_time) >= 10
       THEN CAST(epoch(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d')) AS BIGINT) END AS day,
  CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$')
       THEN CAST(epoch(try_strptime(start_time, '%Y-%m-%dT%H:%M:%S%z')) AS BIGINT) END AS start_instant
FROM cur_events
