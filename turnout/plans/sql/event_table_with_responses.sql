-- The newest fetch per event over direct fetches and the events in service responses.
WITH received AS (
  SELECT DISTINCT r.cityid, r.batch_no, a.received_at
  FROM {resolve_retries} r JOIN api_responses a USING (cityid, kind, batch_no, attempt)
  WHERE r.kind = 'event'
), fetches AS (
  SELECT event_id, place_id, name, attending_count, start_time, fetched_at FROM place_events
  UNION ALL
  SELECT e.event_id, e.place_id, e.name, e.attending_count, e.start_time, t.received_at
  FROM {parse_events} e JOIN received t USING (cityid, batch_no)
  WHERE e.place_id IS NOT NULL AND e.event_id IS NOT NULL
)
SELECT * FROM fetches
QUALIFY row_number() OVER (PARTITION BY event_id
  ORDER BY fetched_at DESC, attending_count DESC NULLS LAST, place_id DESC, name DESC NULLS LAST, start_time DESC NULLS LAST) = 1
