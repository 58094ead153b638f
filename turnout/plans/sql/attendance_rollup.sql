-- Events of dated events by area and period; a venue belongs to its nearest city in range.
WITH e AS (
  SELECT event_id, place_id, coalesce(attending_count, 0) AS n, try_strptime(substr(start_time, 1, 10), '%Y-%m-%d') AS d
  FROM cur_events WHERE length(start_time) >= 10
), home AS (
  SELECT r.place_id, r.cityid, c.state FROM in_range r JOIN cur_cities c ON c.id = r.cityid
  QUALIFY row_number() OVER (PARTITION BY r.place_id ORDER BY r.distance_m, r.cityid) = 1
), x AS (
  SELECT e.*, h.cityid, h.state, strftime(d, '%Y-%m') AS m FROM e LEFT JOIN home h ON h.place_id = e.place_id WHERE d IS NOT NULL
), levels AS (
  SELECT * FROM (VALUES ('nation'), ('state'), ('city')) a(area_level), (VALUES ('all'), ('month')) t(time_level)
)
SELECT area_level, time_level, CASE WHEN area_level <> 'nation' THEN state END AS state,
  CASE WHEN area_level = 'city' THEN cityid END AS cityid, CASE WHEN time_level = 'month' THEN m END AS month,
  count(DISTINCT event_id) AS events, count(DISTINCT place_id) AS venues, CAST(sum(n) AS BIGINT) AS attendance
FROM x, levels WHERE area_level = 'nation' OR cityid IS NOT NULL GROUP BY 1, 2, 3, 4, 5
