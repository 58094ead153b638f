-- Activity rows and cities referencing each dictionary tag id.
WITH rows AS (SELECT row_number() OVER () AS rid, cityid, tagids FROM activity),
ids AS (SELECT DISTINCT rid, cityid, unnest(tagids) AS tag_id FROM rows),
usage AS (SELECT tag_id, count(*) AS row_count, count(DISTINCT cityid) AS city_count FROM ids GROUP BY tag_id)
SELECT t.id AS tag_id, coalesce(u.row_count, 0) AS row_count, coalesce(u.city_count, 0) AS city_count
FROM (SELECT DISTINCT id FROM tags) t LEFT JOIN usage u ON u.tag_id = t.id
