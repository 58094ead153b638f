-- Shared definitions (prepended as CTEs): current dictionaries, clean keywords,
-- resolved activity, current venues and events, venues in range and matches.
cur_tags AS (
  SELECT id, coalesce(keywords, '') AS k FROM tags
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
clean AS (
  SELECT id, list_filter(
    CASE WHEN regexp_matches(k, '^,+$') THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(k, ',+$', ''), ',') END,
    lambda x: x = '*' OR (length(x) >= 3 AND NOT regexp_matches(x, '[0-9]'))) AS kws
  FROM cur_tags
),
cur_cities AS (
  SELECT id, name, state, latitude, longitude, area,
         CASE WHEN area IS NULL THEN NULL WHEN isnan(area) OR area < 1 THEN 0
              ELSE CAST(floor(sqrt(area)) * 1000 AS INTEGER) END AS radius_m
  FROM cities
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
),
resolved AS (
  SELECT row_number() OVER () AS rid, cityid, date, loaded_at,
         first_value(tagids) OVER (
           PARTITION BY cityid, date ORDER BY loaded_at DESC, tagids DESC NULLS LAST
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS tagids
  FROM activity
),
row_tag AS (
  SELECT DISTINCT rid, cityid, date, unnest(tagids) AS tag_id FROM resolved
),
row_kw AS (
  SELECT DISTINCT r.rid, r.cityid, r.date, unnest(c.kws) AS keyword
  FROM row_tag r JOIN clean c ON c.id = r.tag_id
),
city_kw AS (SELECT DISTINCT cityid, keyword FROM row_kw),
known_kw AS (SELECT * FROM city_kw WHERE cityid IN (SELECT id FROM cur_cities)),
cur_places AS (
  SELECT place_id, name, category, latitude, longitude FROM places
  QUALIFY row_number() OVER (PARTITION BY place_id
    ORDER BY fetched_at DESC, latitude ASC NULLS LAST, longitude ASC NULLS LAST, name DESC NULLS LAST, category DESC NULLS LAST) = 1
),
cur_events AS (
  SELECT event_id, place_id, name, attending_count, start_time, fetched_at FROM place_events
  QUALIFY row_number() OVER (PARTITION BY event_id
    ORDER BY fetched_at DESC, attending_count DESC NULLS LAST, place_id DESC, name DESC NULLS LAST, start_time DESC NULLS LAST) = 1
),
in_range AS (
  SELECT c.id AS cityid, p.place_id, p.name, d.distance_m
  FROM cur_cities c CROSS JOIN cur_places p,
  LATERAL (SELECT CAST(round(2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin(radians(p.latitude - c.latitude) / 2), 2)
      + cos(radians(c.latitude)) * cos(radians(p.latitude))
        * pow(sin(radians(p.longitude - c.longitude) / 2), 2))))) AS BIGINT) AS distance_m) d
  WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.radius_m IS NOT NULL
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL AND d.distance_m <= c.radius_m
),
matches AS (
  SELECT k.cityid, k.keyword, r.place_id, r.distance_m
  FROM known_kw k JOIN in_range r ON r.cityid = k.cityid
  WHERE k.keyword = '*' OR contains(lower(r.name), lower(k.keyword))
),
kept AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cityid, keyword ORDER BY distance_m, place_id) AS INTEGER) AS rank
  FROM matches QUALIFY rank <= 50
),
kw_att AS (
  SELECT k.cityid, k.keyword, CAST(sum(coalesce(e.attending_count, 0)) AS BIGINT) AS attendance
  FROM kept k LEFT JOIN cur_events e ON e.place_id = k.place_id
  GROUP BY k.cityid, k.keyword
)
