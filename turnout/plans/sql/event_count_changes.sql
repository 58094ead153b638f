-- First and latest attendance of events fetched more than once.
SELECT event_id, count(*) AS fetches,
  first(attending_count ORDER BY fetched_at ASC, attending_count DESC NULLS LAST) AS first_count,
  first(attending_count ORDER BY fetched_at DESC, attending_count DESC NULLS LAST) AS last_count,
  first(attending_count ORDER BY fetched_at DESC, attending_count DESC NULLS LAST)
    - first(attending_count ORDER BY fetched_at ASC, attending_count DESC NULLS LAST) AS change
FROM place_events GROUP BY event_id HAVING count(*) >= 2
