-- City keywords by arrival day: attendance, first day that needed them, and later days that did.
WITH runs AS (
  SELECT CAST(floor(epoch_us(loaded_at) / 86400000000) AS BIGINT) * 86400 AS run, cityid, date,
         arg_max(tagids, struct_pack(a := loaded_at, b := tagids)) AS tagids
  FROM activity GROUP BY ALL
), needed AS (
  SELECT DISTINCT r.run, r.cityid, unnest(c.kws) AS keyword
  FROM (SELECT run, cityid, unnest(tagids) AS tag_id FROM runs) r JOIN clean c ON c.id = r.tag_id
  WHERE r.cityid IN (SELECT id FROM cur_cities)
), used AS (
  SELECT cityid, keyword, min(run) AS first_run, count(*) - 1 AS reuses FROM needed GROUP BY ALL
), nearest AS (
  SELECT u.cityid, u.keyword, r.place_id FROM used u JOIN in_range r USING (cityid)
  WHERE u.keyword = '*' OR contains(lower(r.name), lower(u.keyword))
  QUALIFY row_number() OVER (PARTITION BY u.cityid, u.keyword ORDER BY r.distance_m, r.place_id) <= 50
), sums AS (
  SELECT n.cityid, n.keyword, sum(e.attending_count) AS attendance
  FROM nearest n JOIN cur_events e USING (place_id) GROUP BY ALL
)
SELECT cityid, keyword, CAST(coalesce(attendance, 0) AS BIGINT) AS attendance, first_run, reuses
FROM used LEFT JOIN sums USING (cityid, keyword)
