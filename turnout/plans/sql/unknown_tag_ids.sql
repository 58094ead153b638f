-- Tag ids used by activity that the dictionary lacks.
WITH rows AS (SELECT row_number() OVER () AS rid, cityid, tagids FROM activity),
ids AS (SELECT DISTINCT rid, cityid, unnest(tagids) AS tag_id FROM rows)
SELECT tag_id, count(*) AS row_count, count(DISTINCT cityid) AS city_count
FROM ids WHERE tag_id IS NOT NULL AND tag_id NOT IN (SELECT id FROM tags)
GROUP BY tag_id
