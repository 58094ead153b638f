-- Status of every activity row: the first failing rule, else ok.
SELECT cityid, date, loaded_at,
  CASE WHEN cityid NOT IN (SELECT id FROM cities) THEN 'unknown_city'
       WHEN tagids IS NULL THEN 'null_tagids'
       WHEN len(tagids) = 0 THEN 'empty_tagids'
       WHEN NOT list_has_any(tagids, (SELECT list(DISTINCT id) FROM tags)) THEN 'no_known_tag'
       WHEN len(list_distinct(list_transform(tagids, lambda x: coalesce(x, -9223372036854775808))))
            < len(tagids) THEN 'repeated_tag'
       ELSE 'ok' END AS status
FROM activity
