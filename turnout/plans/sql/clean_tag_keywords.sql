-- Valid keywords per current tag id: '*' or 3+ code points without an ASCII digit.
WITH cur AS (
  SELECT id, coalesce(keywords, '') AS k FROM tags
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
), parts AS (
  SELECT id, CASE WHEN regexp_matches(k, '^,+$') THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(k, ',+$', ''), ',') END AS p
  FROM cur
)
SELECT id, list_filter(p, lambda x: x = '*' OR (length(x) >= 3 AND NOT regexp_matches(x, '[0-9]'))) AS keywords
FROM parts
