-- Per tag its cities, and the distinct venues and events behind its keywords there.
WITH ct AS (SELECT DISTINCT cityid, tag_id FROM row_tag),
tk AS (SELECT id AS tag_id, unnest(kws) AS keyword FROM clean),
tv AS (
  SELECT DISTINCT tk.tag_id, k.place_id FROM ct JOIN tk ON tk.tag_id = ct.tag_id
  JOIN kept k ON k.cityid = ct.cityid AND k.keyword = tk.keyword
)
SELECT t.id AS tag_id,
  (SELECT count(*) FROM ct WHERE ct.tag_id = t.id) AS cities,
  (SELECT count(*) FROM tv WHERE tv.tag_id = t.id) AS venues,
  (SELECT count(*) FROM tv JOIN cur_events e ON e.place_id = tv.place_id WHERE tv.tag_id = t.id) AS events,
  (SELECT CAST(coalesce(sum(e.attending_count), 0) AS BIGINT) FROM tv JOIN cur_events e ON e.place_id = tv.place_id WHERE tv.tag_id = t.id) AS attendance
FROM cur_tags t
