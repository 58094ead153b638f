-- Venues of current events missing from the venue directory.
SELECT place_id, count(*) AS events, CAST(sum(coalesce(attending_count, 0)) AS BIGINT) AS attendance
FROM cur_events WHERE place_id NOT IN (SELECT place_id FROM places) GROUP BY place_id
