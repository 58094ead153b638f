-- Tag ids on several dictionary lines and whether their keyword strings differ.
SELECT id, count(*) AS lines,
       count(DISTINCT coalesce(keywords, chr(0) || 'null')) > 1 AS changed,
       max(line_no) AS winner_line
FROM tags GROUP BY id HAVING count(*) >= 2
