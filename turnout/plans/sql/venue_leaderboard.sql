-- Ten venues per city with the highest event attendance, among venues in range.
WITH v AS (SELECT place_id, sum(coalesce(attending_count, 0)) AS attendance FROM cur_events GROUP BY place_id)
SELECT r.cityid, r.place_id, CAST(v.attendance AS BIGINT) AS attendance,
  CAST(row_number() OVER (PARTITION BY r.cityid ORDER BY v.attendance DESC, r.place_id) AS INTEGER) AS rank
FROM in_range r JOIN v ON v.place_id = r.place_id
QUALIFY rank <= 10
