-- One row per tag id occurrence with its current keyword string.
WITH x AS (
  SELECT cityid, date, loaded_at, unnest(CASE WHEN tagids IS NULL OR len(tagids) = 0 THEN [NULL::BIGINT] ELSE tagids END) AS tag_id
  FROM activity
)
SELECT x.cityid, x.date, x.loaded_at, x.tag_id, coalesce(t.k, '') AS keywords
FROM x LEFT JOIN cur_tags t ON t.id = x.tag_id
