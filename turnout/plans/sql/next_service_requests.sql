-- Requests never sent, numbered on from the log.
WITH sent AS (
  SELECT cityid, keyword, CAST(unnest(string_split(params['ids'], ',')) AS BIGINT) AS place_id FROM api_requests WHERE kind = 'event'
), venues AS (
  SELECT DISTINCT cityid, keyword, unnest(place_ids) AS place_id FROM {parse_place_ids} EXCEPT SELECT * FROM sent
), ranked AS (
  SELECT *, (row_number() OVER (PARTITION BY cityid, keyword ORDER BY place_id) - 1) // 50 AS c FROM venues
), new AS (
  SELECT cityid, 'place' AS kind, keyword, 0 AS chunk_no, params FROM {place_requests} p
  WHERE NOT EXISTS (SELECT 1 FROM api_requests r WHERE r.kind = 'place' AND r.cityid = p.cityid AND r.keyword = p.keyword)
  UNION ALL
  SELECT cityid, 'event', keyword, CAST(c AS INTEGER),
    MAP {'ids': array_to_string(list(place_id ORDER BY place_id), ','), 'fields': 'events.fields(id,name,attending_count,start_time)'}
  FROM ranked GROUP BY cityid, keyword, c
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY cityid, kind ORDER BY keyword, chunk_no) - 1 AS i FROM new
)
SELECT p.cityid, p.kind,
  CAST(coalesce((SELECT max(batch_no) + 1 FROM api_requests r WHERE r.cityid = p.cityid AND r.kind = p.kind), 0) + i // 50 AS BIGINT) AS batch_no,
  CAST(i % 50 AS INTEGER) AS slot, keyword, chunk_no, params
FROM placed p
