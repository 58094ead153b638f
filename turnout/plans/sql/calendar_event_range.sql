-- The same events as a search of all fetches gives.
SELECT * FROM {filter_event_range}
