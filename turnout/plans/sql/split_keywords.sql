-- Raw comma split of every dictionary line: inner empties kept, trailing empties dropped.
SELECT line_no, id,
       CASE WHEN regexp_matches(coalesce(keywords, ''), '^,+$') THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(coalesce(keywords, ''), ',+$', ''), ',') END AS parts
FROM tags
