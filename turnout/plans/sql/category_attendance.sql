-- Venues and attendance per city and venue category over venues in range.
WITH v AS (SELECT place_id, sum(coalesce(attending_count, 0)) AS attendance FROM cur_events GROUP BY place_id)
SELECT r.cityid, p.category, count(*) AS venues, CAST(coalesce(sum(v.attendance), 0) AS BIGINT) AS attendance
FROM in_range r JOIN cur_places p ON p.place_id = r.place_id LEFT JOIN v ON v.place_id = r.place_id
GROUP BY 1, 2
