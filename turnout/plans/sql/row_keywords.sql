-- Per activity row, the sorted distinct clean keywords of its own tag ids.
WITH rows AS (SELECT row_number() OVER () AS rid, cityid, date, loaded_at, tagids FROM activity),
t AS (SELECT DISTINCT rid, unnest(tagids) AS tag_id FROM rows),
k AS (SELECT DISTINCT t.rid, unnest(c.kws) AS keyword FROM t JOIN clean c ON c.id = t.tag_id),
g AS (SELECT rid, list(keyword ORDER BY keyword) AS keywords FROM k GROUP BY rid)
SELECT r.cityid, r.date, r.loaded_at, coalesce(g.keywords, []::VARCHAR[]) AS keywords
FROM rows r LEFT JOIN g ON g.rid = r.rid
