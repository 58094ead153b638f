-- Attendance per local day at city 1's 500 nearest venues, events starting within the range.
WITH v AS (
  SELECT place_id FROM in_range WHERE cityid = 1
  QUALIFY row_number() OVER (ORDER BY distance_m, place_id) <= 500
), e AS (
  SELECT place_id, attending_count,
    CASE WHEN length(start_time) >= 10
         THEN CAST(epoch(try_strptime(substr(start_time, 1, 10), '%Y-%m-%d')) AS BIGINT) END AS day,
    CASE WHEN regexp_matches(start_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$')
         THEN CAST(epoch(try_strptime(start_time, '%Y-%m-%dT%H:%M:%S%z')) AS BIGINT) END AS inst
  FROM cur_events
)
SELECT day, CAST(sum(coalesce(attending_count, 0)) AS BIGINT) AS attendance
FROM e WHERE place_id IN (SELECT place_id FROM v) AND inst BETWEEN 1443657600 AND 1446335999
GROUP BY day
