-- Current events: the newest fetch per event id, ties by larger count (null lowest).
SELECT event_id, place_id, name, attending_count, start_time, fetched_at
FROM place_events
QUALIFY row_number() OVER (PARTITION BY event_id
  ORDER BY fetched_at DESC, attending_count DESC NULLS LAST, place_id DESC, name DESC NULLS LAST, start_time DESC NULLS LAST) = 1
