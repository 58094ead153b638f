-- Current tag dictionary: the latest line per id, null keywords as ''.
SELECT id, coalesce(keywords, '') AS keywords
FROM tags
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
